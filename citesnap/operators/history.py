"""Run history: merging stored run metrics with new runs; per-citation history across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.functions import strip_ws
from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.schemas import TOTAL

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_run_date(c: F.Column) -> F.Column:
    """A run date written as yyyy-MM-dd or MM/dd/yyyy; anything else (or an impossible day) is null."""
    s = strip_ws(c)

    def make(y: F.Column, m: F.Column, d: F.Column) -> F.Column:
        midnight = F.try_make_timestamp_ntz(
            y.try_cast("int"), m.try_cast("int"), d.try_cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")
        )
        return F.to_date(midnight)

    iso = make(F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2))
    us = make(F.substring(s, 7, 4), F.substring(s, 1, 2), F.substring(s, 4, 2))
    return F.when(s.rlike(ISO_DATE), iso).when(s.rlike(US_DATE), us)


def stored_run_history(log: DataFrame) -> DataFrame:
    """The stored log reduced to one row per valid report date: the newest write wins."""
    parsed = log.select(
        parse_run_date(F.col("report_date")).alias("report_date"),
        "written_at",
        "entry_id",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.round(F.col("total_amount_due"), 2), F.lit(0)).cast(TOTAL).alias("total_amount_due"),
        F.coalesce(F.col("camera_records"), F.lit(0)).cast("long").alias("camera_records"),
    ).filter(F.col("report_date").isNotNull())
    newest = F.max(F.struct("written_at", "entry_id", "records", "total_amount_due", "camera_records")).alias("w")
    return parsed.groupBy("report_date").agg(newest).select(
        "report_date", "w.records", "w.total_amount_due", "w.camera_records"
    )


def upsert_run_metrics(stored: DataFrame, new_runs: DataFrame) -> DataFrame:
    """History after adding ``new_runs``: a new row replaces the stored row of its date.

    Output carries ``origin`` ('log' for stored rows kept, 'feed' for new
    rows). ``stored`` may already carry an ``origin`` (a history written by
    earlier runs); otherwise its rows count as 'log'. Both inputs are read
    once: they are stacked and one per-date aggregate keeps the new row.
    """
    cols = ["report_date", "records", "total_amount_due", "camera_records"]
    old_origin = F.col("origin") if "origin" in stored.columns else F.lit("log")
    old = stored.select(*cols, old_origin.alias("origin"), F.lit(0).alias("_new"))
    new = new_runs.select(
        "report_date",
        F.col("records").cast("long").alias("records"),
        F.col("total_amount_due").cast(TOTAL).alias("total_amount_due"),
        F.col("camera_records").cast("long").alias("camera_records"),
        F.lit("feed").alias("origin"),
        F.lit(1).alias("_new"),
    )
    latest = F.max(F.struct("_new", "records", "total_amount_due", "camera_records", "origin")).alias("w")
    return old.unionByName(new).groupBy("report_date").agg(latest).select(
        "report_date", "w.records", "w.total_amount_due", "w.camera_records", "w.origin"
    )


def citation_lifecycle(snapshot: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Per non-null key: first and last listing, number of listings, first and last amount due.

    ``latest`` is the greatest report date (default: of the snapshot itself;
    pass a cheaper source, such as the raw feed's date column, when there is one).
    """
    keyed = snapshot.filter(F.col("summons_number").isNotNull())
    latest = latest if latest is not None else snapshot.select(F.max("report_date")).scalar()
    per_key = keyed.groupBy("summons_number").agg(
        F.min(F.struct("report_date", "amount_due")).alias("_first"),
        F.max(F.struct("report_date", "amount_due")).alias("_last"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return per_key.select(
        "summons_number",
        F.col("_first.report_date").alias("first_report_date"),
        F.col("_last.report_date").alias("last_report_date"),
        "snapshots",
        F.col("_first.amount_due").alias("first_amount_due"),
        F.col("_last.amount_due").alias("last_amount_due"),
        (F.col("_last.report_date") == latest).alias("still_listed"),
    )


TRACKED = [
    "issue_date",
    "violation",
    "fine_amount",
    "penalty_amount",
    "interest_amount",
    "payment_amount",
    "amount_due",
    "county",
    "issuing_agency",
]


def citation_versions(snapshot: DataFrame, latest: F.Column | None = None) -> DataFrame:
    """Per key, maximal runs of consecutive appearances with equal tracked values.

    A version starts where the tracked values differ (null-safe) from the key's
    previous appearance. The window is partitioned by key, so its size is the
    number of snapshots listing one citation.
    """
    keyed = snapshot.filter(F.col("summons_number").isNotNull())
    latest = latest if latest is not None else snapshot.select(F.max("report_date")).scalar()
    w = Window.partitionBy("summons_number").orderBy("report_date")
    prev_vals = F.lag(F.struct(*TRACKED)).over(w)
    changed = F.when(prev_vals.isNull(), F.lit(1)).when(
        ~prev_vals.eqNullSafe(F.struct(*TRACKED)), F.lit(1)
    ).otherwise(F.lit(0))
    marked = keyed.select("summons_number", "report_date", *TRACKED, changed.alias("_start"))
    numbered = marked.withColumn(
        "version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    )
    versions = numbered.groupBy("summons_number", "version").agg(
        F.min("report_date").alias("valid_from"),
        F.max("report_date").alias("valid_to"),
        *[F.first(c, ignorenulls=False).alias(c) for c in TRACKED],
    )
    return versions.select(
        "summons_number", "version", "valid_from", "valid_to",
        (F.col("valid_to") == latest).alias("is_current"),
        *TRACKED,
    )


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

CITATION_LIFECYCLE_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT summons_number, min(report_date) AS first_report_date, max(report_date) AS last_report_date,
  count(*) AS snapshots, arg_min(amount_due, report_date) AS first_amount_due,
  arg_max(amount_due, report_date) AS last_amount_due,
  max(report_date) = (SELECT max(report_date) FROM violation_feed) AS still_listed
FROM snap WHERE summons_number IS NOT NULL GROUP BY summons_number"""


def extend_versions(last: DataFrame, fresh: DataFrame) -> DataFrame:
    """The versions that each key's ``last`` one and its later appearances make together.

    ``last`` has one row per key at most. It counts as one appearance on its
    valid_to date, so an equal one continues it and another one opens the next
    version. Everything is partitioned by key: one shuffle.
    """
    seeds = last.select(
        "summons_number", F.col("valid_to").alias("report_date"), *TRACKED,
        F.col("version").alias("_base"), F.col("valid_from").alias("_from"),
    )
    rows = seeds.unionByName(fresh.select("summons_number", "report_date", *TRACKED), allowMissingColumns=True)
    w = Window.partitionBy("summons_number").orderBy("report_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    values = F.struct(*TRACKED)
    starts = rows.withColumn("_start", F.when(F.lag(values).over(w).eqNullSafe(values), 0).otherwise(1))
    # A seed is the earliest row of its key, so the first base is the key's stored version number.
    numbered = starts.withColumn(
        "version", (F.coalesce(F.first("_base").over(so_far), F.lit(1)) - 1 + F.sum("_start").over(so_far)).cast("long")
    )
    return numbered.groupBy("summons_number", "version").agg(
        F.coalesce(F.min("_from"), F.min("report_date")).alias("valid_from"),
        F.max("report_date").alias("valid_to"),
        *[F.first(c).alias(c) for c in TRACKED],
    )


def merge_citation_versions(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The version table after merging one or more later snapshots, oldest date first.

    ``stored`` is a version table as :func:`citation_versions` returns it.
    Snapshot dates at or before the newest stored date are replays and change
    nothing. Each newer date either extends a key's last version (same
    tracked values) or opens the next version; is_current is recomputed.
    """
    keyed = snapshot.filter(F.col("summons_number").isNotNull()).select("summons_number", "report_date", *TRACKED)
    newest = stored.select(F.max("valid_to")).scalar()
    fresh = keyed.filter(newest.isNull() | (F.col("report_date") > newest))
    last = stored.groupBy("summons_number").agg(F.max(F.struct("version", "valid_from", "valid_to", *TRACKED)).alias("v"))
    touched = extend_versions(last.select("summons_number", "v.*"), fresh)
    untouched = stored.join(touched.select("summons_number", "version"), ["summons_number", "version"], "left_anti")
    latest = F.greatest(F.coalesce(newest, F.lit(None).cast("date")),
                        fresh.select(F.max("report_date")).scalar())
    merged = untouched.select("summons_number", "version", "valid_from", "valid_to", *TRACKED).unionByName(
        touched.select("summons_number", "version", "valid_from", "valid_to", *TRACKED)
    )
    return merged.select("summons_number", "version", "valid_from", "valid_to",
                         (F.col("valid_to") == F.coalesce(latest, newest)).alias("is_current"), *TRACKED)


_TRACKED_SQL = ", ".join(TRACKED)

CITATION_VERSIONS_SQL = f"""WITH {SNAPSHOT_CTE},
k AS (SELECT * FROM snap WHERE summons_number IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(struct_pack({_TRACKED_SQL})) OVER w IS NOT DISTINCT FROM struct_pack({_TRACKED_SQL})
                     THEN 0 ELSE 1 END AS start
      FROM k WINDOW w AS (PARTITION BY summons_number ORDER BY report_date)),
v AS (SELECT *, CAST(sum(start) OVER (PARTITION BY summons_number ORDER BY report_date
                                      ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version FROM m)
SELECT summons_number, version, min(report_date) AS valid_from, max(report_date) AS valid_to,
  max(report_date) = (SELECT max(report_date) FROM violation_feed) AS is_current,
  {", ".join(f"any_value({c}) AS {c}" for c in TRACKED)}
FROM v GROUP BY summons_number, version"""
