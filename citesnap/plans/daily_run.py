"""The daily job: raw rows to snapshot, checks, diff, trends, anomalies, alerts and published tables.

Layout under ``store`` (each a table folder):

    raw_archive/            JSON by report_date, untouched deliveries
    snapshots/              clean snapshots by report_date
    quality_checks/         check rows by report_date
    trends/<name>/          the seven trend tables of the latest run, overwritten
    issue_days/             clean snapshots by calendar day of issue (on request)
    run_history/            merged run metrics (origin 'log' or 'feed'), rewritten whole
    deliveries/             how many rows each report date had when its metrics were computed
    metric_anomalies/       the whole history rescored, rewritten whole
    alert_log/seed/         the alert log as found before the first run, never rewritten
    alert_log/runs/         alerts this job appended, by report_date
    summaries/              run-summary rows by report_date
    latest/snapshot, latest/summary   published last

:func:`run_dates` processes a set of report dates in one pass. Every output
of a date depends only on that date's snapshot, the previous date's
snapshot and the history before it, so one vectorised pass leaves the store
exactly as running the dates one at a time, oldest first. Writes are
partition overwrites of the dates run, whole rewrites of small derived
tables, or per-date replacement of this job's own alert rows, so running a
date again never duplicates anything. A failed quality check never stops
publishing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citesnap.operators import alerts as al
from citesnap.operators import anomalies as an
from citesnap.operators import cleaning as cl
from citesnap.operators import diff as compare
from citesnap.operators import history as hi
from citesnap.operators import kpis as kp
from citesnap.operators import quality as qa
from citesnap.operators import trends as tr
from citesnap.operators.filters import RunFilters
from citesnap.plans.store import archive_raw, read_snapshots, store_issue_days, store_snapshots
from citesnap.schemas import ALERT_LOG_SCHEMA, RUN_LOG_SCHEMA, RUN_METRICS_SCHEMA
from citesnap.session import ensure_checkpoint_dir
from citesnap.sinks.storage import empty_partitions, read_stored, run_concurrently, write_partitioned, write_table

ALERT_COLUMNS = ALERT_LOG_SCHEMA.fieldNames()
DELIVERIES_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("delivered", T.LongType())])
HISTORY_SCHEMA = T.StructType([*RUN_METRICS_SCHEMA.fields, T.StructField("origin", T.StringType())])


def table(store: str, name: str) -> str:
    return os.path.join(store, name)


def alert_log(spark: SparkSession, store: str) -> DataFrame:
    """The stored alert log: the seed as found, plus every alert this job appended."""
    seed = read_stored(spark, table(store, "alert_log/seed"), ALERT_LOG_SCHEMA)
    runs = read_stored(spark, table(store, "alert_log/runs"), ALERT_LOG_SCHEMA).filter(F.col("type").isNotNull())
    return seed.select(*ALERT_COLUMNS).unionByName(runs.select(*ALERT_COLUMNS))


def summaries(spark: SparkSession, store: str) -> DataFrame:
    """Run-summary rows of every date run so far."""
    return read_stored(spark, table(store, "summaries"))


def _seed_once(spark: SparkSession, store: str, run_log: DataFrame | None, existing_alerts: DataFrame | None) -> None:
    """On first use, record the run history and alert log the job starts from (none: both start empty)."""
    run_log = spark.createDataFrame([], RUN_LOG_SCHEMA) if run_log is None else run_log
    existing_alerts = spark.createDataFrame([], ALERT_LOG_SCHEMA) if existing_alerts is None else existing_alerts

    def seed_history() -> None:
        if not read_stored(spark, table(store, "run_history"), HISTORY_SCHEMA).take(1):
            write_table(hi.stored_run_history(run_log).withColumn("origin", F.lit("log")), table(store, "run_history"))

    def seed_alerts() -> None:
        if not read_stored(spark, table(store, "alert_log/seed"), ALERT_LOG_SCHEMA).take(1):
            write_table(existing_alerts.select(*ALERT_COLUMNS), table(store, "alert_log/seed"))

    run_concurrently([seed_history, seed_alerts])


def run_dates(spark: SparkSession, feed: DataFrame, run_log: DataFrame | None, existing_alerts: DataFrame | None, store: str,
              dates: Sequence[dt.date], run_time: Column | None = None,
              thresholds: al.Thresholds = al.Thresholds(), csv_copies: bool = False, stored_is_current: bool = False,
              filters: RunFilters = RunFilters(), calendar: DataFrame | None = None, by_issue_day: bool = False,
              rows_by_date: bool = False) -> None:
    """Run the daily job for each of ``dates`` (as if oldest first) over ``feed``.

    ``feed`` holds the delivered rows known at run time. ``run_time`` is the
    run's UTC timestamp text per report date; by default the report date at
    07:00:00, so a retry reuses the same stamp. With ``csv_copies`` the
    snapshots, trend tables, run history, anomalies and "latest" tables are also published as CSV
    (with a header) under ``<store>/csv/``, for spreadsheet readers. The
    previous snapshots are built from ``feed`` again, as rows may have arrived
    since they were stored; a caller that reruns every date with new rows passes
    ``stored_is_current`` to read them from the store.

    ``filters`` decide which rows take part, before the first row of each key is
    kept. ``calendar`` lists the report dates that are runs, with or without
    rows (default: the dates of ``feed``): a run that finds nothing has an empty snapshot, fails
    its first check, and is what the next date compares with. ``by_issue_day`` also stores the
    snapshots by calendar day of issue. ``rows_by_date`` says that ``feed`` is a stored table by report
    date that has each row once.
    """
    if not dates:
        return
    ensure_checkpoint_dir(spark)
    _seed_once(spark, store, run_log, existing_alerts)
    run_set = sorted(set(dates))
    last = run_set[-1]
    in_run = F.col("report_date").isin(run_set)

    up_to_now = F.col("report_date") <= F.lit(last)
    known = filters.keep(feed.filter(up_to_now))
    runs = (feed if calendar is None else calendar).filter(up_to_now).select("report_date")
    pairs = compare.previous_snapshot_dates(runs).checkpoint(eager=True)
    previous_of = {r["report_date"]: r["previous_report_date"] for r in pairs.collect()}  # one row per run
    needed_dates = sorted({*run_set, *(previous_of[d] for d in run_set if previous_of[d])})

    # Dates whose metrics the history lacks, or that have more or fewer rows than when they were
    # computed: a first run records the dates before it, and late rows correct old dates.
    history = read_stored(spark, table(store, "run_history"), HISTORY_SCHEMA).checkpoint(eager=True)
    counted = read_stored(spark, table(store, "deliveries"), DELIVERIES_SCHEMA).checkpoint(eager=True)
    delivered = (
        pairs.select("report_date").join(known.groupBy("report_date").agg(F.count("*").alias("delivered")), "report_date", "left")
        .fillna(0, ["delivered"]).checkpoint(eager=True)
    )
    outdated = delivered.join(counted, ["report_date", "delivered"], "left_anti")
    old_dates = [] if stored_is_current else sorted({r["report_date"] for r in outdated.collect()}.difference(needed_dates))

    # One deduplication pass for every snapshot this run needs, materialised
    # with a reliable checkpoint; later steps never recompute it.
    # The needed dates are a handful (bounded by calendar days); a literal
    # list lets the scan prune the feed's report_date partitions statically.
    stored = read_snapshots(spark, table(store, "snapshots"))
    stored_dates = {r[0] for r in stored.select("report_date").distinct().collect()} if stored_is_current else set()
    reuse = [d for d in needed_dates if d not in run_set and d in stored_dates]
    fresh = [d for d in needed_dates if d not in reuse]
    snaps = (
        cl.snapshots(known.filter(F.col("report_date").isin(fresh)))
        .unionByName(stored.filter(F.col("report_date").isin(reuse)))
        .checkpoint(eager=True)
    )
    run_snaps = snaps.filter(in_run)

    run_days = pairs.filter(in_run).select("report_date")
    without_rows = sorted(set(run_set) - {r[0] for r in run_snaps.select("report_date").distinct().collect()})

    checks = qa.quality_checks(run_snaps, dates=run_days)
    latest_snap = snaps.filter(F.col("report_date") == F.lit(last))
    daily = tr.daily_issue_trend(latest_snap)
    trend_tables = {
        "daily_issue_trend": daily,
        "weekday_trend": tr.weekday_trend(latest_snap),
        "monthly_trend": tr.monthly_trend(latest_snap),
        "hourly_issue_trend": tr.hourly_issue_trend(latest_snap),
        "rolling_daily_metrics": tr.rolling_daily_metrics(daily),
        "violation_time_series": tr.violation_time_series(latest_snap),
        "agency_daily_trend": tr.agency_daily_trend(latest_snap),
    }
    def history_and_anomalies() -> None:
        # Upsert: a recomputed date replaces its stored row; every other row
        # (from the log or from earlier runs) keeps its origin. The history
        # was checkpointed above, so rewriting its table does not read it back.
        older = cl.snapshots(known.filter(F.col("report_date").isin(old_dates)), columns=["amount_due", "is_camera_violation"])
        new_metrics = kp.daily_run_metrics(snaps).unionByName(kp.daily_run_metrics(older))
        nothing = pairs.filter(F.col("report_date").isin(needed_dates + old_dates)).join(new_metrics, "report_date", "left_anti")
        new_metrics = new_metrics.unionByName(
            nothing.select("report_date", *[F.lit(0).alias(c) for c in ("records", "total_amount_due", "camera_records")]))
        merged = hi.upsert_run_metrics(history, new_metrics).select(*HISTORY_SCHEMA.fieldNames())
        write_table(merged, table(store, "run_history"))
        write_table(counted.join(delivered, "report_date", "left_anti").unionByName(delivered), table(store, "deliveries"))
        stored_history = read_stored(spark, table(store, "run_history"), HISTORY_SCHEMA)
        write_table(an.metric_anomalies(an.metric_baselines(stored_history)), table(store, "metric_anomalies"))
        if csv_copies:
            for name in ("run_history", "metric_anomalies"):
                write_table(read_stored(spark, table(store, name)), table(store, f"csv/{name}"), "csv")

    def summary_and_alerts() -> None:
        summary = compare.run_summary_one_pass(snaps, pairs, empty_dates=True).filter(in_run)
        write_partitioned(summary, table(store, "summaries"), ["report_date"])
        stored_summary = summaries(spark, store).filter(in_run)
        alerts = al.alert_log_rows(al.significant_changes(stored_summary, thresholds), run_time)
        seed = read_stored(spark, table(store, "alert_log/seed"), ALERT_LOG_SCHEMA)
        appended = alerts.join(
            seed.select("timestamp_utc", "report_date", "type"), ["timestamp_utc", "report_date", "type"], "left_anti"
        ).select(*ALERT_COLUMNS)
        # Each run date also writes one marker row (null type), so its
        # partition is always replaced: a date run again swaps the alerts this
        # job appended for it, and only those, even when it now has none.
        # Readers drop the markers.
        stamp = run_time if run_time is not None else al.default_run_time()
        markers = pairs.filter(in_run).select(
            stamp.alias("timestamp_utc"), "report_date",
            *[F.lit(None).cast("string").alias(c) for c in ("type", "severity", "message")],
        )
        write_partitioned(appended.unionByName(markers), table(store, "alert_log/runs"), ["report_date"])

    # The stored outputs are independent of each other (the two chains above
    # are ordered inside); overlapping them keeps the cluster busy while each
    # small job finishes.
    def raw_and_snapshots() -> None:
        archive_raw(known.filter(in_run), table(store, "raw_archive"), rows_by_date)
        store_snapshots(run_snaps, table(store, "snapshots"))
        empty_partitions(feed, table(store, "raw_archive"), "report_date", without_rows, "json")
        empty_partitions(run_snaps, table(store, "snapshots"), "report_date", without_rows)

    writes = [
        raw_and_snapshots,
        lambda: write_partitioned(checks, table(store, "quality_checks"), ["report_date"]),
        *[
            (lambda frame=frame, name=name: write_table(frame, table(store, os.path.join("trends", name))))
            for name, frame in trend_tables.items()
        ],
        history_and_anomalies,
        summary_and_alerts,
    ]
    if by_issue_day:
        writes.append(lambda: store_issue_days(run_snaps, table(store, "issue_days")))
    if csv_copies:
        writes.append(lambda: write_partitioned(run_snaps, table(store, "csv/snapshots"), ["report_date"], fmt="csv"))
        writes += [
            (lambda frame=frame, name=name: write_table(frame, table(store, os.path.join("csv/trends", name)), "csv"))
            for name, frame in trend_tables.items()
        ]
    run_concurrently(writes)

    # Publish "latest" last, so readers never see a half-finished run.
    newest = summaries(spark, store).agg(F.max("report_date")).first()[0]
    if newest == last:
        write_table(latest_snap, table(store, "latest/snapshot"))
        latest_summary = summaries(spark, store).filter(F.col("report_date") == F.lit(last))
        write_table(latest_summary, table(store, "latest/summary"))
        if csv_copies:
            write_table(latest_snap, table(store, "csv/latest/snapshot"), "csv")
            write_table(latest_summary, table(store, "csv/latest/summary"), "csv")


def latest_feed_date(feed: DataFrame) -> dt.date:
    """The greatest report date of the feed (one aggregate row)."""
    return feed.agg(F.max("report_date")).first()[0]
