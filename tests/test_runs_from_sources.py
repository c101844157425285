"""Daily runs from recorded pulls, payload files and landings, with filters, and what they leave in the store."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from citesnap import jobs
from citesnap.plans import daily_run as dr
from citesnap.plans import run_outputs
from citesnap.schemas import FEED_SCHEMA
from citesnap.sinks.storage import read_stored
from citesnap.sources.tables import read_alert_log, read_feed, read_run_log
from citesnap.streaming.reopened import runs_per_landing
from tests.compare import multiset

DAYS = [dt.date(2026, 3, day) for day in range(2, 9)]


def feed_rows(spark, rows):
    """Made-up feed rows: (seq, report date, landing day, key, amount due)."""
    return spark.createDataFrame(
        [{"seq": s, "report_date": d, "landed_at": dt.datetime.combine(at, dt.time(7)), "summons_number": k, "issue_date": "2026-03-01",
          "violation": "A", "amount_due": a} for s, d, at, k, a in rows], FEED_SCHEMA)


LANDED = [
    (1, DAYS[0], DAYS[0], "1", "5"), (2, DAYS[1], DAYS[1], "1", "5"), (2, DAYS[1], DAYS[1], "1", "5"), (3, DAYS[2], DAYS[2], "2", "5"),
    (0, DAYS[0], DAYS[3], "3", "4"),  # reopens the first date when the next ones have run
    (4, DAYS[4], DAYS[4], "2", "6"), (5, DAYS[4], DAYS[6], "4", "6"),
]


@pytest.mark.parametrize("stops", [[], [1, 2, 3, 4, 5], [3]])
def test_ledger_of_reopened_runs(spark, scratch_dir, stops):
    source, store = f"{scratch_dir}/landing/", f"{scratch_dir}/store"  # with a slash at the end
    days = sorted({r[2] for r in LANDED})
    for first, last in zip([0, *stops], [*stops, len(days)], strict=True):
        feed_rows(spark, [r for r in LANDED if r[2] in days[first:last]]).coalesce(1).write.mode("append").parquet(source)
        ledger = runs_per_landing(spark, source, store, input_ended=last == len(days)) if last > 1 else None
    found = sorted((r["landing_day"], r["report_date"], r["run_number"], r["total_records_pulled"], r["new_records_pulled"]) for r in ledger.collect())
    assert found == [
        (DAYS[1], DAYS[0], 1, 1, 1), (DAYS[2], DAYS[1], 1, 1, 0), (DAYS[3], DAYS[0], 2, 2, 2), (DAYS[3], DAYS[1], 2, 1, 0),
        (DAYS[4], DAYS[2], 1, 1, 1), (DAYS[6], DAYS[4], 1, 2, 1),
    ]
    assert {r["report_date"]: r["total_records_pulled"] for r in dr.summaries(spark, store).collect()} == {DAYS[0]: 2, DAYS[1]: 1, DAYS[2]: 1, DAYS[4]: 2}


def test_last_runs_equal_the_run_summary(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ledger = jobs.stream_late_reopen_job(spark, tables).collect()
    last = {r["report_date"]: r for r in sorted(ledger, key=lambda r: r["run_number"])}
    assert multiset(r[2:] for r in last.values()) == multiset(jobs.run_summary_job(spark, tables).collect())


def test_outputs_of_a_run(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    feed, log, alerts = read_feed(spark, tables), read_run_log(spark, tables), read_alert_log(spark, tables)
    day = dr.latest_feed_date(feed)
    once = None
    for _ in range(2):
        dr.run_dates(spark, feed, log, alerts, scratch_dir, [day], csv_copies=True)
        found = multiset(run_outputs.run_outputs(spark, scratch_dir, day).collect())
        assert once is None or found == once
        once = found
    stored = run_outputs.run_tables(spark, scratch_dir, day)
    for name, table in stored.items():
        expected = getattr(jobs, f"{name}_job")(spark, tables)
        if name == "append_alert_log":
            expected = alerts.unionByName(jobs.alert_log_rows_job(spark, tables).where(F.col("report_date") == day).select(*alerts.columns))
        elif name not in ("upsert_run_metrics", "metric_anomalies"):
            expected = expected.where(F.col("report_date") == day)
        assert multiset(table.select(*expected.columns).collect()) == multiset(expected.collect()), name
    copies = {"run_history": "upsert_run_metrics", "metric_anomalies": "metric_anomalies", **{f"trends/{n}": n for n in run_outputs.TREND_TABLES}}
    for path, name in copies.items():
        assert read_stored(spark, f"{scratch_dir}/csv/{path}", fmt="csv", options={"header": "true"}).count() == stored[name].count()


def test_late_rows_correct_the_stored_history(spark, scratch_dir):
    rows = [(i, DAYS[i], DAYS[i], "1", "5") for i in range(5)]
    dr.run_dates(spark, feed_rows(spark, rows[:4]), None, None, scratch_dir, [DAYS[3]])
    rows.append((9, DAYS[0], DAYS[4], "2", "5"))
    dr.run_dates(spark, feed_rows(spark, rows), None, None, scratch_dir, [DAYS[4]])
    history = {r["report_date"]: r["records"] for r in read_stored(spark, f"{scratch_dir}/run_history").collect()}
    assert history == {DAYS[0]: 2, **{d: 1 for d in DAYS[1:5]}}
