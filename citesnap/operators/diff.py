"""Comparing each snapshot with the previous one.

The previous snapshot of report date d is the one of p, the greatest report
date strictly before d. Rather than joining two full snapshots per date, each
snapshot row is emitted twice in one pass - under its own date (current
side) and under the date that compares with it (previous side) - and both go
through one keyed aggregate. That is a single shuffle on (report_date, key),
with map-side combining, and it yields row counts and amounts for every date at
once. New, resolved and changed keys need less: each row is compared with its
key's rows before and after it. The date-pair table has one row per report date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.operators.ordering import top_n_per_group
from citesnap.schemas import TOTAL


def previous_snapshot_dates(dates: DataFrame) -> DataFrame:
    """(report_date, previous_report_date, gap_days) for every distinct report date.

    The window runs over distinct dates only (one row per run day).
    """
    distinct = dates.select("report_date").distinct()
    prev = F.lag("report_date").over(Window.orderBy("report_date"))
    return distinct.select("report_date", prev.alias("previous_report_date")).select(
        "report_date",
        "previous_report_date",
        F.datediff("report_date", "previous_report_date").cast("long").alias("gap_days"),
    )


def both_sides(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each row twice: under its own date (``_cur`` true) and under the date that compares with it.

    One pass over ``rows``: the next-date lookup has one row per report date,
    and ``inline`` emits both tags, so the caller's aggregate sees the current
    and previous sides without reading the snapshot twice. The output date
    column is ``_d``; rows of the last date have no previous-side copy.
    """
    following = pairs.filter(F.col("previous_report_date").isNotNull()).select(
        F.col("previous_report_date").alias("report_date"), F.col("report_date").alias("_next")
    )
    others = [c for c in rows.columns if c != "report_date"]
    sides = F.array(
        F.struct(F.col("report_date").alias("_d"), F.lit(True).alias("_cur")),
        F.struct(F.col("_next").alias("_d"), F.lit(False).alias("_cur")),
    )
    tagged = rows.join(F.broadcast(following), "report_date", "left").select(*others, F.inline(sides))
    return tagged.filter(F.col("_d").isNotNull())


def key_presence(snapshot: DataFrame, pairs: DataFrame | None = None, include_null_key: bool = False) -> DataFrame:
    """Per (report_date, key): in current, in previous, and both amounts.

    Null keys are left out unless ``include_null_key`` (then the null key is
    one group per date, as in the snapshot). Keys are unique within a
    snapshot, so no key has more rows than there are dates. Each row is
    compared with its key's rows before and after it: a task sorts its rows
    once and holds no table of keys.
    """
    pairs = pairs if pairs is not None else previous_snapshot_dates(snapshot)
    rows = snapshot.select("report_date", "summons_number", "amount_due")
    if not include_null_key:
        rows = rows.filter(F.col("summons_number").isNotNull())
    following = pairs.filter(F.col("previous_report_date").isNotNull()).select(
        F.col("previous_report_date").alias("report_date"), F.col("report_date").alias("_next")
    )
    of_key = Window.partitionBy("summons_number").orderBy("report_date")
    listed = rows.join(F.broadcast(following), "report_date", "left").select(
        "*",
        F.coalesce(F.lag("_next").over(of_key) == F.col("report_date"), F.lit(False)).alias("_before"),
        F.lag("amount_due").over(of_key).alias("_amount_before"),
        F.coalesce(F.lead("report_date").over(of_key) == F.col("_next"), F.lit(False)).alias("_after"),
    )

    # Amounts stay out of the arrays, so that callers that need none don't read them.
    own, gone = (
        F.struct(F.col(date).alias("_d"), F.lit(current).alias("in_current"), previous.alias("in_previous"))
        for date, current, previous in (("report_date", True, F.col("_before")), ("_next", False, F.lit(True)))
    )
    sides = F.when(F.col("_after") | F.col("_next").isNull(), F.array(own)).otherwise(F.array(own, gone))
    current = F.col("in_current")
    return listed.select("summons_number", "amount_due", "_amount_before", F.inline(sides)).select(
        F.col("_d").alias("report_date"), "summons_number", "in_current", "in_previous",
        F.when(current, F.col("amount_due")).alias("amount_due"),
        F.when(~current, F.col("amount_due")).when(F.col("in_previous"), F.col("_amount_before")).alias("previous_amount_due"),
    )


def new_citation_keys(presence: DataFrame) -> DataFrame:
    return presence.filter(F.col("in_current") & ~F.col("in_previous")).select("report_date", "summons_number")


def resolved_citation_keys(presence: DataFrame) -> DataFrame:
    return presence.filter(~F.col("in_current") & F.col("in_previous")).select("report_date", "summons_number")


def amount_changed_keys(presence: DataFrame) -> DataFrame:
    both = presence.filter(
        F.col("in_current") & F.col("in_previous") & (F.col("amount_due") != F.col("previous_amount_due"))
    )
    return both.select(
        "report_date",
        "summons_number",
        "previous_amount_due",
        "amount_due",
        (F.col("amount_due") - F.col("previous_amount_due")).cast("decimal(18,2)").alias("change"),
    )


def _diff_columns() -> list:
    """Diff fields from per-date rows, prev_rows, amount, prev_amount, new_keys and resolved_keys."""
    first = F.col("prev_rows") == 0
    return [
        F.when(first, F.col("rows")).otherwise(F.col("new_keys")).cast("long").alias("new_records_pulled"),
        F.when(first, F.lit(0)).otherwise(F.col("resolved_keys")).cast("long")
        .alias("resolved_or_missing_since_yesterday"),
        (F.col("rows") - F.col("prev_rows")).cast("long").alias("net_record_change"),
        F.col("prev_rows").cast("long").alias("previous_record_count"),
        F.col("prev_amount").alias("previous_open_amount_due"),
        (F.col("amount") - F.col("prev_amount")).cast(TOTAL).alias("open_amount_due_change"),
    ]


def _side_totals(cur: F.Column, prev: F.Column) -> list:
    keyed = F.col("summons_number").isNotNull()
    return [
        F.count_if(cur).alias("rows"),
        F.coalesce(F.sum(F.when(cur, F.col("amount_due"))), F.lit(0)).cast(TOTAL).alias("amount"),
        F.count_if(prev).alias("prev_rows"),
        F.coalesce(F.sum(F.when(prev, F.col("previous_amount_due"))), F.lit(0)).cast(TOTAL).alias("prev_amount"),
        F.count_if(cur & ~prev & keyed).alias("new_keys"),
        F.count_if(~cur & prev & keyed).alias("resolved_keys"),
    ]


def snapshot_diff(snapshot: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """New and resolved key counts, row and amount change against the previous snapshot, per date.

    Everything comes from one keyed aggregate that includes the null key:
    row counts and amounts of both sides, and the new and resolved keys.
    """
    pairs = pairs if pairs is not None else previous_snapshot_dates(snapshot)
    presence = key_presence(snapshot, pairs, include_null_key=True)
    per_date = presence.groupBy("report_date").agg(
        *_side_totals(F.col("in_current"), F.col("in_previous"))
    ).filter(F.col("rows") > 0)
    return per_date.select("report_date", *_diff_columns())


def run_summary_one_pass(snapshot: DataFrame, pairs: DataFrame | None = None, empty_dates: bool = False) -> DataFrame:
    """The run summary of every date from a single keyed aggregate over the snapshot.

    With ``empty_dates``, each date of ``pairs`` gets a row, also one whose snapshot is empty.

    The keyed aggregate that lines up current and previous keys also carries
    the current row's amounts, camera flag and date flag, so the KPIs, the
    check counts and the diff all come from it: one read of the snapshot and
    one shuffle on (report_date, key), however many consumers there are.
    """
    from citesnap.operators.quality import verdict_columns
    from citesnap.schemas import AMOUNT_COLUMNS, SNAPSHOT_SCHEMA

    pairs = pairs if pairs is not None else previous_snapshot_dates(snapshot)
    rows = snapshot.select(
        "report_date", "summons_number", *AMOUNT_COLUMNS, "is_camera_violation",
        F.col("issue_date").isNull().alias("no_date"),
    )
    cur = F.col("_cur")
    carried = [c for c in AMOUNT_COLUMNS if c != "amount_due"] + ["is_camera_violation", "no_date"]
    per_key = both_sides(rows, pairs).groupBy(F.col("_d").alias("report_date"), "summons_number").agg(
        F.max(cur).alias("in_current"),
        F.max(~cur).alias("in_previous"),
        F.max(F.when(cur, F.col("amount_due"))).alias("amount_due"),
        F.max(F.when(~cur, F.col("amount_due"))).alias("previous_amount_due"),
        *[F.max(F.when(cur, F.col(c))).alias(c) for c in carried],
    )
    if empty_dates:
        nothing = pairs.select("report_date", F.lit(False).alias("in_current"), F.lit(False).alias("in_previous"))
        per_key = per_key.unionByName(nothing, allowMissingColumns=True)
    now = F.col("in_current")

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(F.when(now, F.col(c))), F.lit(0)).cast(TOTAL)

    per_date = per_key.groupBy("report_date").agg(
        *_side_totals(now, F.col("in_previous")),
        *[total(c).alias(f"_{c}") for c in AMOUNT_COLUMNS if c != "amount_due"],
        F.count_if(now & F.col("is_camera_violation")).alias("_camera"),
        F.count_if(now & ~F.col("is_camera_violation")).alias("_non_camera"),
        F.count_if(now & (F.col("amount_due") < 0)).alias("neg"),
        F.count_if(now & F.col("no_date")).alias("nd"),
        F.count_if(now & F.col("summons_number").isNull()).alias("nk"),
    )
    if not empty_dates:
        per_date = per_date.filter(F.col("rows") > 0)
    return per_date.withColumn("n", F.col("rows")).select(
        "report_date",
        F.col("rows").cast("long").alias("total_records_pulled"),
        F.col("amount").alias("total_open_amount_due"),
        F.col("_fine_amount").alias("total_fine_amount"),
        F.col("_penalty_amount").alias("total_penalty_amount"),
        F.col("_interest_amount").alias("total_interest_amount"),
        F.col("_payment_amount").alias("total_payment_amount"),
        F.col("_camera").alias("total_camera_violations"),
        F.col("_non_camera").alias("total_non_camera_parking_violations"),
        *_diff_columns(),
        *verdict_columns(SNAPSHOT_SCHEMA),
    )


def category_changes(snapshot: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Count and amount per violation now and in the previous snapshot, with the changes.

    The snapshot is aggregated per (report_date, violation) once; each
    aggregate row is then tagged for its own date and for the date that
    compares with it, and a second (small) aggregate lines the sides up.
    """
    pairs = pairs if pairs is not None else previous_snapshot_dates(snapshot)
    per_label = snapshot.groupBy("report_date", "violation").agg(
        F.count("summons_number").alias("count"),
        F.coalesce(F.sum("amount_due"), F.lit(0)).cast(TOTAL).alias("amount"),
    )
    cur = F.col("_cur")
    sides = both_sides(per_label, pairs).groupBy(F.col("_d").alias("report_date"), "violation").agg(
        F.sum(F.when(cur, F.col("count"))).alias("cur_c"),
        F.sum(F.when(cur, F.col("amount"))).alias("cur_a"),
        F.sum(F.when(~cur, F.col("count"))).alias("prev_c"),
        F.sum(F.when(~cur, F.col("amount"))).alias("prev_a"),
    )
    cur_c = F.coalesce(F.col("cur_c"), F.lit(0)).cast("long")
    prev_c = F.coalesce(F.col("prev_c"), F.lit(0)).cast("long")
    cur_a = F.coalesce(F.col("cur_a"), F.lit(0)).cast(TOTAL)
    prev_a = F.coalesce(F.col("prev_a"), F.lit(0)).cast(TOTAL)
    return sides.select(
        "report_date",
        "violation",
        cur_c.alias("current_count"),
        cur_a.alias("current_amount_due"),
        prev_c.alias("previous_count"),
        prev_a.alias("previous_amount_due"),
        (cur_c - prev_c).alias("count_change"),
        (cur_a - prev_a).cast(TOTAL).alias("amount_due_change"),
    )


def biggest_category_changes(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` violations per date with the largest absolute count change."""
    order = [
        F.abs(F.col("count_change")).desc(),
        F.col("count_change").desc(),
        F.col("amount_due_change").desc(),
        F.col("violation").asc(),
    ]
    return top_n_per_group(changes, ("report_date",), order, n, position="rank").select(
        "report_date", "rank", "violation", "current_count", "previous_count", "count_change",
        "current_amount_due", "previous_amount_due", "amount_due_change",
    )


def run_summary(kpis: DataFrame, diff: DataFrame, verdict: DataFrame) -> DataFrame:
    """One row per report date: KPIs, then the diff, then passed and failed check counts."""
    return kpis.join(diff, "report_date").join(
        verdict.select("report_date", "checks_passed", "checks_failed"), "report_date"
    )


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

_PAIRS_CTE = """dates AS (SELECT DISTINCT report_date FROM violation_feed),
pairs AS (SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS previous_report_date FROM dates)"""

PREVIOUS_SNAPSHOT_DATES_SQL = f"""WITH {_PAIRS_CTE}
SELECT report_date, previous_report_date, CAST(report_date - previous_report_date AS BIGINT) AS gap_days FROM pairs"""

_NEW_KEYS = """SELECT DISTINCT c.report_date, c.summons_number FROM snap c JOIN pairs p USING (report_date)
WHERE c.summons_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM snap o WHERE o.report_date = p.previous_report_date AND o.summons_number = c.summons_number)"""
NEW_CITATION_KEYS_SQL = f"WITH {SNAPSHOT_CTE}, {_PAIRS_CTE}\n{_NEW_KEYS}"

_RESOLVED_KEYS = """SELECT DISTINCT p.report_date, o.summons_number FROM pairs p JOIN snap o ON o.report_date = p.previous_report_date
WHERE o.summons_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM snap c WHERE c.report_date = p.report_date AND c.summons_number = o.summons_number)"""
RESOLVED_CITATION_KEYS_SQL = f"WITH {SNAPSHOT_CTE}, {_PAIRS_CTE}\n{_RESOLVED_KEYS}"

SNAPSHOT_DIFF_SQL = f"""WITH {SNAPSHOT_CTE}, {_PAIRS_CTE},
tot AS (SELECT report_date, count(*) AS n, sum(amount_due) AS amt FROM snap GROUP BY report_date),
new_k AS ({_NEW_KEYS}),
res_k AS ({_RESOLVED_KEYS})
SELECT p.report_date,
  CAST(CASE WHEN pt.n IS NULL OR pt.n = 0 THEN t.n
       ELSE (SELECT count(*) FROM new_k WHERE new_k.report_date = p.report_date) END AS BIGINT) AS new_records_pulled,
  CAST(CASE WHEN pt.n IS NULL OR pt.n = 0 THEN 0
       ELSE (SELECT count(*) FROM res_k WHERE res_k.report_date = p.report_date) END AS BIGINT)
    AS resolved_or_missing_since_yesterday,
  CAST(t.n - COALESCE(pt.n, 0) AS BIGINT) AS net_record_change,
  CAST(COALESCE(pt.n, 0) AS BIGINT) AS previous_record_count,
  CAST(COALESCE(pt.amt, 0) AS DECIMAL(28,2)) AS previous_open_amount_due,
  CAST(t.amt - COALESCE(pt.amt, 0) AS DECIMAL(28,2)) AS open_amount_due_change
FROM pairs p JOIN tot t ON t.report_date = p.report_date LEFT JOIN tot pt ON pt.report_date = p.previous_report_date"""

CATEGORY_CHANGES_SQL = f"""WITH {SNAPSHOT_CTE}, {_PAIRS_CTE},
agg AS (SELECT report_date, violation, count(summons_number) AS c, sum(amount_due) AS a FROM snap GROUP BY ALL),
cur AS (SELECT a.* FROM agg a),
prev AS (SELECT p.report_date, a.violation, a.c, a.a FROM agg a JOIN pairs p ON a.report_date = p.previous_report_date)
SELECT COALESCE(cur.report_date, prev.report_date) AS report_date, COALESCE(cur.violation, prev.violation) AS violation,
  CAST(COALESCE(cur.c, 0) AS BIGINT) AS current_count, CAST(COALESCE(cur.a, 0) AS DECIMAL(28,2)) AS current_amount_due,
  CAST(COALESCE(prev.c, 0) AS BIGINT) AS previous_count, CAST(COALESCE(prev.a, 0) AS DECIMAL(28,2)) AS previous_amount_due,
  CAST(COALESCE(cur.c, 0) - COALESCE(prev.c, 0) AS BIGINT) AS count_change,
  CAST(COALESCE(cur.a, 0) - COALESCE(prev.a, 0) AS DECIMAL(28,2)) AS amount_due_change
FROM cur FULL OUTER JOIN prev ON cur.report_date = prev.report_date AND cur.violation = prev.violation"""

AMOUNT_CHANGED_KEYS_SQL = f"""WITH {SNAPSHOT_CTE}, {_PAIRS_CTE}
SELECT c.report_date, c.summons_number, o.amount_due AS previous_amount_due, c.amount_due,
  CAST(c.amount_due - o.amount_due AS DECIMAL(18,2)) AS change
FROM snap c JOIN pairs p USING (report_date)
JOIN snap o ON o.report_date = p.previous_report_date AND o.summons_number = c.summons_number
WHERE c.amount_due <> o.amount_due"""

BIGGEST_CATEGORY_CHANGES_SQL = f"""WITH changes AS ({CATEGORY_CHANGES_SQL})
SELECT report_date, rank, violation, current_count, previous_count, count_change, current_amount_due,
  previous_amount_due, amount_due_change FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date
    ORDER BY abs(count_change) DESC, count_change DESC, amount_due_change DESC, violation) AS rank FROM changes
) WHERE rank <= 10"""
