"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns a lazy DataFrame (jobs that
store tables write them under a fresh folder of the output root first).
These are the entry points a scheduler or notebook calls; the operators
they compose live in :mod:`citesnap.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citesnap.functions import clean_key, clean_label
from citesnap.operators import alerts as al
from citesnap.operators import anomalies as an
from citesnap.operators import approx as ap
from citesnap.operators import cleaning as cl
from citesnap.operators import diff as compare
from citesnap.operators import history as hi
from citesnap.operators import kpis as kp
from citesnap.operators import leaderboards as lb
from citesnap.operators import listings as li
from citesnap.operators import profile as pr
from citesnap.operators import quality as qa
from citesnap.operators import trends as tr
from citesnap.operators.field_drift import payload_field_drift
from citesnap.operators.filters import RunFilters
from citesnap.operators.label_aliases import label_aliases
from citesnap.operators.nowcast import issue_day_nowcast
from citesnap.operators.ordering import global_positions, top_n_per_group
from citesnap.plans import backfill as bf
from citesnap.plans import daily_run as dr
from citesnap.plans import pulled_runs as pulled
from citesnap.plans import restatement as rs
from citesnap.plans import run_outputs as ro
from citesnap.plans import store as st
from citesnap.plans import version_store as vs
from citesnap.schemas import AMOUNT_COLUMNS, SNAPSHOT_SCHEMA
from citesnap.session import configure, ensure_checkpoint_dir, new_run_dir
from citesnap.sinks.storage import read_stored, write_table
from citesnap.sources import pages as pg
from citesnap.sources.tables import read_alert_log, read_feed, read_pages, read_run_log, table_path
from citesnap.streaming import incremental as inc
from citesnap.streaming import landing as ld
from citesnap.streaming import live_kpis as lk
from citesnap.streaming import reopened as reopened

# Facet filters used by the dashboard views (an empty list means no filter).
FACET_VIOLATIONS = ["NO STANDING-SWEEPER ROUTE", "BUS LANE VIOLATION"]
FACET_COUNTIES = ["NTH", "STH"]


# ------------------------------------------------------------------ shared inputs

def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_feed(spark, tables_dir)


# Snapshot columns each family of jobs reads (the key and report date are always kept).
KPI_COLUMNS_IN = ["fine_amount", "penalty_amount", "interest_amount", "payment_amount", "amount_due",
                  "is_camera_violation"]
RUN_METRIC_COLUMNS_IN = ["amount_due", "is_camera_violation"]


def snapshot(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """S(d) for every report date of the feed, restricted to ``columns`` when given."""
    return cl.snapshots(feed(spark, tables_dir), columns=columns)


def latest_date(spark: SparkSession, tables_dir: str) -> F.Column:
    """The greatest report date of the feed, as a scalar subquery over its date column alone."""
    return feed(spark, tables_dir).select(F.max("report_date")).scalar()


def latest_snapshot(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """S(d) of the greatest report date; the date filter runs on raw rows, before deduplication."""
    raw = feed(spark, tables_dir)
    return cl.snapshots(cl.restrict_to_latest(raw), columns=columns)


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored run log merged with the run metrics of every feed date."""
    stored = hi.stored_run_history(read_run_log(spark, tables_dir))
    return hi.upsert_run_metrics(stored, kp.daily_run_metrics(snapshot(spark, tables_dir, RUN_METRIC_COLUMNS_IN)))


# ------------------------------------------------------------------ snapshots and filters

def latest_n_records_job(spark: SparkSession, tables_dir: str, n: int = 50000) -> DataFrame:
    """Per report date, the newest ``n`` delivered rows before key deduplication."""
    # Copies share their sequence number, so projecting before the distinct
    # keeps exactly one row per delivery while shuffling four columns only.
    delivered = feed(spark, tables_dir).select("report_date", "seq", "summons_number", "issue_date")
    rows = cl.clean_rows(cl.distinct_deliveries(delivered)).select(
        "report_date", "seq", "summons_number", "issue_date"
    )
    order = [F.col("issue_date").desc_nulls_last(), F.col("summons_number").asc_nulls_last(), F.col("seq").asc()]
    top = top_n_per_group(rows, ("report_date",), order, n, salt_buckets=64)
    return top.select("report_date", "position", "seq", "summons_number", "issue_date")


def _filtered_first(rows: DataFrame, columns: list[str]) -> DataFrame:
    """First row per (report_date, key) of already-filtered rows, carrying only ``columns``.

    Projecting before the deduplication keeps the shuffled struct to the
    columns the result needs.
    """
    keep = ["report_date", "summons_number", "seq", *columns]
    return cl.first_per_key(rows.select(*keep)).select(*keep)


def open_citations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the snapshot of citations still owing money (filtered before keeping the first row per key)."""
    rows = cl.filter_open(cl.clean_rows(feed(spark, tables_dir)))
    return _filtered_first(rows, ["amount_due"])


def camera_citations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the snapshot of camera violations only (filtered before keeping the first row per key)."""
    rows = cl.filter_camera(cl.clean_rows(feed(spark, tables_dir)))
    return _filtered_first(rows, ["violation", "amount_due"])


def issue_range_citations_job(spark: SparkSession, tables_dir: str, start: str | None = "2026-02-01",
                              end: str | None = "2026-02-28") -> DataFrame:
    """Per report date, the snapshot restricted to an inclusive range of issue days, as a backfill asks."""
    rows = cl.filter_issue_range(cl.clean_rows(feed(spark, tables_dir)), start, end)
    return _filtered_first(rows, ["issue_date", "amount_due"])


def snapshot_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot numbered in published order (newest issue first, then key)."""
    cols = ["summons_number", "issue_date", "violation", "county", "issuing_agency", "amount_due"]
    snap = latest_snapshot(spark, tables_dir, cols)
    order = [F.col("issue_date").desc_nulls_last(), F.col("summons_number").asc_nulls_last()]
    return global_positions(snap.select(*cols), order).select("position", *cols)


# ------------------------------------------------------------------ totals and leaderboards

def snapshot_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date: rows, the five money totals, camera and non-camera rows of the snapshot."""
    return kp.snapshot_kpis(snapshot(spark, tables_dir, KPI_COLUMNS_IN))


def daily_run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the run-history row: snapshot rows, total amount due, camera rows."""
    return kp.daily_run_metrics(snapshot(spark, tables_dir, RUN_METRIC_COLUMNS_IN))


def camera_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, rows and percent share of camera and non-camera citations."""
    return kp.camera_split(snapshot(spark, tables_dir, ["is_camera_violation"]))


def top_violation_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the ten violation types with the most keyed citations, then amount due, ranked."""
    return lb.top_violation_types(snapshot(spark, tables_dir, ["violation", "amount_due"]))


def top_counties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the five counties with the most amount due, then citations, ranked."""
    return lb.top_counties(snapshot(spark, tables_dir, ["county", "amount_due"]))


def county_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the ten counties by amount due, then citations."""
    return lb.county_breakdown(snapshot(spark, tables_dir, ["county", "amount_due"]))


def agency_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the ten issuing agencies by citations, then amount due."""
    return lb.agency_breakdown(snapshot(spark, tables_dir, ["issuing_agency", "amount_due"]))


def violations_by_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the ten violation types with the most rows (null key included)."""
    return lb.violations_by_rows(snapshot(spark, tables_dir, ["violation", "amount_due"]))


def counties_by_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the five counties with the most amount due."""
    return lb.counties_by_amount(snapshot(spark, tables_dir, ["county", "amount_due"]))


def agencies_by_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the eight issuing agencies with the most rows."""
    return lb.agencies_by_rows(snapshot(spark, tables_dir, ["issuing_agency", "amount_due"]))


# ------------------------------------------------------------------ dashboard views of the latest snapshot

def facet_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct violation and county values of the latest snapshot, offered as filter choices."""
    return lb.facet_values(latest_snapshot(spark, tables_dir, ["violation", "county"]))


FACET_COLUMNS_IN = ["issue_date", "violation", "county", "amount_due", "is_camera_violation"]


def facet_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, amount due and camera rows of the latest snapshot after the violation and county filters."""
    snap = cl.filter_facets(latest_snapshot(spark, tables_dir, FACET_COLUMNS_IN), FACET_VIOLATIONS, FACET_COUNTIES)
    return kp.filtered_overview(snap)


def facet_top_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top violations and top counties of the filtered latest snapshot."""
    snap = cl.filter_facets(latest_snapshot(spark, tables_dir, FACET_COLUMNS_IN), FACET_VIOLATIONS, FACET_COUNTIES)
    return lb.facet_top_tables(snap)


def snapshot_preview_job(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """The first 500 rows of the filtered latest snapshot in published order, numbered."""
    snap = cl.filter_facets(latest_snapshot(spark, tables_dir, FACET_COLUMNS_IN), FACET_VIOLATIONS, FACET_COUNTIES)
    order = [F.col("issue_date").desc_nulls_last(), F.col("summons_number").asc_nulls_last()]
    top = top_n_per_group(snap, ("report_date",), order, n)
    return top.select("position", "summons_number", "issue_date", "violation", "county", "amount_due")


def _day_matrix(spark: SparkSession, tables_dir: str, dim: str, n: int = 5) -> DataFrame:
    """Issue day x label counts for the top labels of the latest snapshot.

    The label list is at most ``n`` names, read from the top-N aggregate so
    the pivot has fixed columns. The aggregate holds ``n`` rows per issue day
    and is kept, so the snapshot is built once for labels and counts.
    """
    snap = latest_snapshot(spark, tables_dir, ["issue_date", dim, "amount_due"])
    ensure_checkpoint_dir(spark)
    series = tr.category_series(snap, dim, n).checkpoint()
    labels = sorted(r[0] for r in series.select(dim).distinct().limit(n).collect())
    return tr.day_matrix(series, dim, labels)


def violation_day_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue day x violation matrix of citation counts for the latest snapshot's top violations."""
    return _day_matrix(spark, tables_dir, "violation")


def agency_day_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue day x agency matrix of citation counts for the latest snapshot's top agencies."""
    return _day_matrix(spark, tables_dir, "issuing_agency")


def dashboard_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest snapshot's figures for every combination of the dashboard's filters, and read them back."""
    store = new_run_dir(spark, "dashboard_cube")
    write_table(kp.dashboard_cube(latest_snapshot(spark, tables_dir)), store)
    return read_stored(spark, store)


def label_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of counties, violations and agencies that mean the same, as the same citations carry both."""
    return label_aliases(feed(spark, tables_dir))


# ------------------------------------------------------------------ trends

DAILY_COLUMNS_IN = ["issue_date", "amount_due", "payment_amount"]


def daily_issue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, citations, amount due and payments per calendar day of issue."""
    return tr.daily_issue_trend(snapshot(spark, tables_dir, DAILY_COLUMNS_IN))


def weekday_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, citations and amount due per weekday of issue, Monday first."""
    return tr.weekday_trend(snapshot(spark, tables_dir, ["issue_date", "amount_due"]))


def monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, citations and amount due per month of issue."""
    return tr.monthly_trend(snapshot(spark, tables_dir, ["issue_date", "amount_due"]))


def hourly_issue_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, citations and amount due per hour of day of issue."""
    return tr.hourly_issue_trend(snapshot(spark, tables_dir, ["issue_date", "amount_due"]))


def rolling_daily_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the daily issue trend with 7-row rolling means."""
    return tr.rolling_daily_metrics(tr.daily_issue_trend(snapshot(spark, tables_dir, DAILY_COLUMNS_IN)))


def violation_time_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, daily citations and amount due of the five violation types with the most rows."""
    return tr.violation_time_series(snapshot(spark, tables_dir, ["issue_date", "violation", "amount_due"]))


def agency_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, daily citations and amount due of the five agencies with the most rows."""
    return tr.agency_daily_trend(snapshot(spark, tables_dir, ["issue_date", "issuing_agency", "amount_due"]))


def recent_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fourteen issue days of the latest snapshot's daily trend."""
    return tr.recent_daily_trend(tr.daily_issue_trend(latest_snapshot(spark, tables_dir, DAILY_COLUMNS_IN)))


def issue_day_nowcast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue day since the first run, citations listed so far and how many there will be once late listings are in."""
    return issue_day_nowcast(snapshot(spark, tables_dir, ["issue_date"]), feed(spark, tables_dir).select("report_date"))


# ------------------------------------------------------------------ quality

CHECK_COLUMNS_IN = ["issue_date", "amount_due"]


def checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality checks: counts from the columns they need, schema checks on the published snapshot schema."""
    return qa.quality_checks(snapshot(spark, tables_dir, CHECK_COLUMNS_IN), schema=SNAPSHOT_SCHEMA)


def quality_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the six data-quality checks on the snapshot with PASS/FAIL and details."""
    return checks(spark, tables_dir)


def quality_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, whether all checks passed, with passed and failed counts."""
    return qa.quality_verdict(checks(spark, tables_dir))


def failed_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the checks that failed and their details."""
    return qa.failed_checks(checks(spark, tables_dir))


# ------------------------------------------------------------------ snapshot comparison

def previous_snapshot_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each report date, the report date it is compared with and the gap in days."""
    return compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date"))


def _presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir, ["amount_due"])
    return compare.key_presence(snap, compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date")))


def new_citation_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, keys listed now that the previous snapshot did not list."""
    return compare.new_citation_keys(_presence(spark, tables_dir))


def resolved_citation_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, keys of the previous snapshot that are no longer listed."""
    return compare.resolved_citation_keys(_presence(spark, tables_dir))


def amount_changed_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, keys in both snapshots whose amount due changed."""
    return compare.amount_changed_keys(_presence(spark, tables_dir))


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, new and resolved key counts and row and amount changes against the previous snapshot."""
    snap = snapshot(spark, tables_dir, ["amount_due"])
    pairs = compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date"))
    return compare.snapshot_diff(snap, pairs=pairs)


def category_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, per violation counts and amounts now and in the previous snapshot."""
    snap = snapshot(spark, tables_dir, ["violation", "amount_due"])
    pairs = compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date"))
    return compare.category_changes(snap, pairs)


def biggest_category_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the ten violation types whose counts moved most."""
    return compare.biggest_category_changes(category_changes_job(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the run summary: KPIs, diff against the previous snapshot, check counts."""
    snap = snapshot(spark, tables_dir, KPI_COLUMNS_IN + CHECK_COLUMNS_IN)
    pairs = compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date"))
    return compare.run_summary_one_pass(snap, pairs).select(*SUMMARY_COLUMNS)


# ------------------------------------------------------------------ alerts

def significant_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the alert rules that fire on row and amount changes, with messages."""
    return al.significant_changes(run_summary_job(spark, tables_dir))


def alert_log_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, the fired alerts as alert-log rows stamped with the run time."""
    return al.alert_log_rows(significant_changes_job(spark, tables_dir))


def alert_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date with alerts, one notification text listing them in rule order."""
    return al.alert_digest(significant_changes_job(spark, tables_dir))


def append_alert_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored alert log after appending every run's alerts exactly once.

    The existing log is stored once as found; new alerts are appended only
    when their (timestamp_utc, report_date, type) is not stored yet, so
    replaying the append adds nothing.
    """
    store = new_run_dir(spark, "alert_log")
    st.seed_alert_log(read_alert_log(spark, tables_dir), store)
    st.append_alerts(alert_log_rows_job(spark, tables_dir), store)
    return st.read_alert_log_store(spark, store)


# ------------------------------------------------------------------ run history and anomalies

def upsert_run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored run history merged with every feed date's run metrics (newest write wins).

    The history table is rewritten whole in a fresh store folder and read back.
    """
    store = new_run_dir(spark, "run_history")
    st.store_run_history(run_history(spark, tables_dir), store)
    return read_stored(spark, store).select("report_date", "records", "total_amount_due", "camera_records", "origin")


def metric_baselines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run metric and date: trailing mean, spread, z-score and percent change."""
    return an.metric_baselines(run_history(spark, tables_dir))


def metric_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-history rows past the z-score or percent threshold, with severity and reason."""
    return an.metric_anomalies(an.metric_baselines(run_history(spark, tables_dir)))


def recent_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last twenty anomalies in report order."""
    return an.recent_anomalies(metric_anomalies_job(spark, tables_dir))


def current_run_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest report date's anomaly count and its first three anomalies."""
    return an.current_run_anomalies(metric_anomalies_job(spark, tables_dir), latest_date(spark, tables_dir))


def anomaly_replay_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feed run reported about itself when it ran.

    Run d scores the history holding the log and the feed dates up to d. A
    baseline only looks at earlier rows, and the metrics of a feed date
    depend on that date's snapshot alone, so d's own scores are the same in
    that history as in the fully merged one. One scoring pass over the
    merged history therefore replays every run, with no per-date loop.
    """
    scored = metric_anomalies_job(spark, tables_dir)
    feed_dates = feed(spark, tables_dir).select("report_date").distinct()
    return scored.join(feed_dates, "report_date", "left_semi").select(
        F.col("report_date").alias("run_date"), "metric", "value", "baseline_mean", "z_score", "pct_change",
        "severity", "reason",
    )


def camera_rule_restatement_job(spark: SparkSession, tables_dir: str,
                                camera_labels: tuple[str, ...] = (*cl.CAMERA_VIOLATIONS, "MOBILE BUS LANE VIOLATION")) -> DataFrame:
    """Store all snapshots and the run history, restate them for a longer list of camera labels, and compare."""
    store = new_run_dir(spark, "camera_restatement")
    st.store_snapshots(snapshot(spark, tables_dir), dr.table(store, "snapshots"))
    metrics = kp.daily_run_metrics(st.read_snapshots(spark, dr.table(store, "snapshots")))
    rs.store_history(hi.upsert_run_metrics(hi.stored_run_history(read_run_log(spark, tables_dir)), metrics), store)
    return rs.restate_camera_labels(spark, store, camera_labels)


# ------------------------------------------------------------------ citation history

def citation_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per citation key: first and last listing, number of listings, first and last amount due."""
    return hi.citation_lifecycle(snapshot(spark, tables_dir, ["amount_due"]), latest_date(spark, tables_dir))


def resolution_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For citations first listed on the same date: how many are still listed after each later run, and what they owe."""
    return li.resolution_cohorts(snapshot(spark, tables_dir, ["amount_due"]), feed(spark, tables_dir).select("report_date"))


def relisted_citations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations that vanished from the snapshots and came back, which the daily comparison counts as resolved and as new."""
    return li.relisted_citations(snapshot(spark, tables_dir, ["amount_due"]), feed(spark, tables_dir).select("report_date"))


def amount_due_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, what explains the change of the amount due: new and resolved citations, charges added, payments."""
    return li.amount_due_bridge(snapshot(spark, tables_dir, AMOUNT_COLUMNS), compare.previous_snapshot_dates(feed(spark, tables_dir).select("report_date")))


def citation_versions_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all snapshots that the stored version table lacks into it, and read it back.

    ``store`` is the table of earlier runs (default: a new one).
    """
    store = store or new_run_dir(spark, "citation_versions")
    vs.merge_snapshots(snapshot(spark, tables_dir), store, dr.latest_feed_date(feed(spark, tables_dir)))
    return vs.read_versions(spark, store)


# ------------------------------------------------------------------ stored snapshots and archives

def clean_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every report date, store the snapshots by report_date, and read them back."""
    store = new_run_dir(spark, "clean_snapshots")
    st.store_snapshots(snapshot(spark, tables_dir), store)
    return st.read_snapshots(spark, store)


def archive_raw_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every delivered record untouched as JSON by report date, and read the archive back."""
    store = new_run_dir(spark, "raw_archive")
    st.archive_raw(feed(spark, tables_dir), store)
    return st.read_archive(spark, store)


def issue_day_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every report date's snapshot by issue day (later dates replace the days they touch)."""
    store = new_run_dir(spark, "issue_days")
    st.store_issue_days(snapshot(spark, tables_dir), store)
    stored = read_stored(spark, store)
    return st.issue_day_summary(stored)


# ------------------------------------------------------------------ paged pulls

def json_page_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every successful JSON-array response body."""
    configure(spark)
    return pg.json_page_records(read_pages(spark, tables_dir))


def api_paged_pull_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every complete paged pull, in pull order (last usable attempt per page)."""
    configure(spark)
    records, _failed = pg.api_paged_pull(read_pages(spark, tables_dir))
    return records


def pull_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged pulls that failed (a needed page never came back usable), with the reason."""
    configure(spark)
    _records, failed = pg.api_paged_pull(read_pages(spark, tables_dir))
    return failed


def page_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful responses whose body is not a JSON array (objects, HTML, truncated text), with the reason."""
    configure(spark)
    return pg.quarantined_pages(read_pages(spark, tables_dir))


def pull_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paged pull: attempts, failures, unusable bodies, retries, completeness, records."""
    configure(spark)
    return pg.pull_integrity(read_pages(spark, tables_dir))


def payload_field_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, which fields the pulled records carry, in what type, and which appeared or vanished."""
    configure(spark)
    pages = read_pages(spark, tables_dir)
    meta = pg.checkpointed_meta(pages)
    used = pg.used_pages(meta)
    return payload_field_drift(pg.pulled_bodies(pages, used, pg.pull_status(meta, used)))


def backfill_pages_to_issue_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each complete pull and store it by issue day, pulls applied by report date then pull id."""
    configure(spark)
    records, _failed = pg.api_paged_pull(read_pages(spark, tables_dir))
    store = new_run_dir(spark, "backfill_issue_days")
    bf.backfill_to_issue_days(records, store)
    return bf.read_backfill(spark, store)


# ------------------------------------------------------------------ raw-delivery validation

def raw_feed_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, validation counts on the raw delivery before deduplication."""
    return pr.raw_feed_profile(feed(spark, tables_dir))


def quarantine_invalid_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered row failing validation, with all its reasons, written as a side table beside the snapshot."""
    store = new_run_dir(spark, "snapshot_with_quarantine")
    raw = feed(spark, tables_dir)
    st.store_snapshots(cl.snapshots(raw), f"{store}/snapshots")
    st.store_quarantine(pr.quarantine_invalid_rows(raw), f"{store}/quarantine")
    return st.read_quarantine(spark, f"{store}/quarantine")


def late_landings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, deliveries that landed after the date ended and the worst delay."""
    return pr.late_landings(feed(spark, tables_dir))


# ------------------------------------------------------------------ approximate answers

def approx_distinct_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date, a HyperLogLog estimate of distinct cleaned keys (within 2%)."""
    rows = feed(spark, tables_dir).select("report_date", clean_key("summons_number").alias("summons_number"))
    return ap.approx_distinct_keys(rows)


def approx_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report date and violation, approximate p50 / p90 / p99 of amount due."""
    return ap.approx_amount_quantiles(snapshot(spark, tables_dir, ["violation", "amount_due"]))


def approx_listing_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per violation, approximate p50 / p90 of days from issue to first listing."""
    return ap.approx_listing_lag_quantiles(snapshot(spark, tables_dir, ["issue_date", "violation"]))


def approx_top_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation types above 1% of delivered rows, from a bounded-memory Misra-Gries pass."""
    rows = cl.distinct_deliveries(feed(spark, tables_dir).select("seq", "report_date", "violation"))
    labels = rows.select(clean_label("violation").alias("label"))
    return ap.heavy_hitters(labels).withColumnRenamed("label", "violation")


def anomaly_ensemble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-history rows scored by robust, seasonal and EWMA z-scores plus an isolation score, with a vote."""
    return an.anomaly_ensemble(run_history(spark, tables_dir))


# ------------------------------------------------------------------ whole runs and streams

def daily_snapshot_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full daily run for the latest report date; returns its run-summary row."""
    raw = feed(spark, tables_dir)
    store = new_run_dir(spark, "daily_run")
    day = dr.latest_feed_date(raw)
    dr.run_dates(spark, raw, read_run_log(spark, tables_dir), read_alert_log(spark, tables_dir), store, [day])
    return dr.summaries(spark, store).filter(F.col("report_date") == F.lit(day)).select(*SUMMARY_COLUMNS)


def daily_run_outputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that one daily run for the latest report date leaves in its store, with the name of its table."""
    raw = feed(spark, tables_dir)
    store = new_run_dir(spark, "daily_run_outputs")
    day = dr.latest_feed_date(raw)
    dr.run_dates(spark, raw, read_run_log(spark, tables_dir), read_alert_log(spark, tables_dir), store, [day], csv_copies=True)
    return ro.run_outputs(spark, store, day)


def api_daily_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job from the recorded pulls of the paged service, once per run date."""
    configure(spark)
    store = new_run_dir(spark, "api_daily_runs")
    runs = pulled.run_pulls(spark, read_pages(spark, tables_dir), read_run_log(spark, tables_dir), read_alert_log(spark, tables_dir), store)
    return runs.select(*SUMMARY_COLUMNS, "pulls", "failed_pulls", "alerts")


BACKFILL = RunFilters(dt.date(2026, 2, 1), dt.date(2026, 2, 28), camera_only=True, open_only=True)


def filtered_backfill_run_job(spark: SparkSession, tables_dir: str, filters: RunFilters = BACKFILL) -> DataFrame:
    """Run every report date for one range of issue days and open camera citations only."""
    raw = feed(spark, tables_dir)
    store = new_run_dir(spark, "filtered_backfill")
    dates = [r[0] for r in raw.select("report_date").distinct().collect()]
    dr.run_dates(spark, raw, None, None, store, dates, filters=filters, by_issue_day=True)
    return dr.summaries(spark, store).select(*SUMMARY_COLUMNS)


def stream_late_reopen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job after every landing of the feed; one row for each run, reruns of reopened dates included."""
    configure(spark)
    ledger = reopened.runs_per_landing(spark, table_path(tables_dir, "violation_feed"), new_run_dir(spark, "reopened_runs"))
    return ledger.select("landing_day", "run_number", *SUMMARY_COLUMNS)


def incremental_snapshot_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed table and run each report date as it completes; returns every date's summary."""
    configure(spark)
    store = new_run_dir(spark, "incremental_runs")
    out = inc.incremental_runs(
        spark, table_path(tables_dir, "violation_feed"), store, read_run_log(spark, tables_dir),
        read_alert_log(spark, tables_dir),
    )
    return out.select(*SUMMARY_COLUMNS)


def stream_landed_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed as a stream; every delivered record is kept exactly once."""
    configure(spark)
    store = new_run_dir(spark, "landing")
    landed = ld.land_feed(spark, table_path(tables_dir, "violation_feed"), store)
    return landed.select("seq", "report_date", "landed_at", "summons_number")


def stream_snapshot_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each report date's snapshot KPIs current as its rows land (late rows included).

    Per-key state holds each citation's winning delivery; micro-batches emit
    KPI deltas, so the cost of a batch follows the batch, not the day.
    """
    configure(spark)
    store = new_run_dir(spark, "live_kpis")
    out = lk.stateful_snapshot_kpis(spark, table_path(tables_dir, "violation_feed"), store)
    return out.select(*KPI_COLUMNS)


SUMMARY_COLUMNS = [
    "report_date", "total_records_pulled", "total_open_amount_due", "total_fine_amount", "total_penalty_amount",
    "total_interest_amount", "total_payment_amount", "total_camera_violations", "total_non_camera_parking_violations",
    "new_records_pulled", "resolved_or_missing_since_yesterday", "net_record_change", "previous_record_count",
    "previous_open_amount_due", "open_amount_due_change", "checks_passed", "checks_failed",
]
KPI_COLUMNS = SUMMARY_COLUMNS[:9]
