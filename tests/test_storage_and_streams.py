"""Stored tables, reruns, paged pulls, sketches and stream restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from citesnap import jobs
from citesnap.functions import clean_label
from citesnap.operators import approx as ap
from citesnap.operators import cleaning as cl
from citesnap.plans import daily_run as dr
from citesnap.schemas import FEED_SCHEMA
from citesnap.sinks.storage import read_stored
from citesnap.sources.tables import read_alert_log, read_feed, read_run_log
from citesnap.streaming import incremental as inc


def _rows(spark, rows):
    """Made-up feed rows: (seq, report_date, landed_at, key, issue_date, amount_due)."""
    return spark.createDataFrame(
        [
            {"seq": s, "report_date": d, "landed_at": landed, "summons_number": k, "issue_date": i,
             "violation": "A", "amount_due": a}
            for s, d, landed, k, i, a in rows
        ],
        FEED_SCHEMA,
    )


D1, D2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
T1, T2 = dt.datetime(2026, 3, 2, 7), dt.datetime(2026, 3, 3, 7)


def _page(pid, pull, offset, status, body, minute):
    """A made-up recorded response of a paged pull (page size 2)."""
    return (pid, pull, D1, offset, 2, dt.datetime(2026, 3, 2, 2, minute), status, body)


def test_sketches_within_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    raw = read_feed(spark, tables)
    snap = cl.snapshots(raw)
    exact = {r.report_date: r.n for r in snap.filter(F.col("summons_number").isNotNull())
             .groupBy("report_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {r.report_date: r.approx_keys for r in jobs.approx_distinct_keys_job(spark, tables).collect()}
    assert all(abs(approx[d] - n) <= 0.02 * n for d, n in exact.items())
    labels = cl.distinct_deliveries(raw.select("seq", "report_date", "violation")).select(
        clean_label("violation").alias("label"))
    total = labels.count()
    truth = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    found = {r.label: r.est_rows for r in ap.heavy_hitters(labels, counters=399).collect()}
    assert all(v in found for v, f in truth.items() if f > 0.01 * total)
    assert all(truth[v] > 0.005 * total and truth[v] - 0.005 * total <= e <= truth[v] for v, e in found.items())


def test_daily_run_twice_leaves_store_as_once(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    raw = read_feed(spark, tables)
    day = dr.latest_feed_date(raw)
    args = (spark, raw, read_run_log(spark, tables), read_alert_log(spark, tables), scratch_dir, [day])
    dr.run_dates(*args)
    first = {name: sorted(map(tuple, read_stored(spark, os.path.join(scratch_dir, name)).collect()))
             for name in ("snapshots", "run_history", "summaries", "quality_checks")}
    log_once = sorted(map(tuple, dr.alert_log(spark, scratch_dir).collect()))
    dr.run_dates(*args)
    for name, rows in first.items():
        assert sorted(map(tuple, read_stored(spark, os.path.join(scratch_dir, name)).collect())) == rows, name
    assert sorted(map(tuple, dr.alert_log(spark, scratch_dir).collect())) == log_once
    summary = dr.summaries(spark, scratch_dir).filter(F.col("report_date") == day).first()
    expected = jobs.run_summary_job(spark, tables).filter(F.col("report_date") == day).first()
    assert summary.asDict() == expected.asDict()


def test_incremental_runs_match_run_summary(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = jobs.incremental_snapshot_runs_job(spark, tables)
    expected = jobs.run_summary_job(spark, tables)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    assert set(inc._dates_to_run([D1, D2], {D1}, [D1], False)) == {D1}
    assert inc._dates_to_run([D1, D2], {D1}, [], True) == [D2]


def test_published_table_reads_empty_when_missing(spark, scratch_dir):
    from citesnap.schemas import RUN_METRICS_SCHEMA
    from citesnap.sources.tables import read_published

    missing = read_published(spark, os.path.join(scratch_dir, "never_written"), RUN_METRICS_SCHEMA)
    assert missing.count() == 0 and missing.schema == RUN_METRICS_SCHEMA
    path = os.path.join(scratch_dir, "trend_csv")
    spark.createDataFrame([(D1, 5, Decimal("1.50"), 2)], RUN_METRICS_SCHEMA).write.option("header", True).csv(path)
    back = read_published(spark, path, RUN_METRICS_SCHEMA, fmt="csv").collect()
    assert [tuple(r) for r in back] == [(D1, 5, Decimal("1.50"), 2)]


def test_daily_run_csv_copies(spark, data_dir, scratch_dir):
    from citesnap.schemas import SNAPSHOT_SCHEMA
    from citesnap.sources.tables import read_published

    tables = os.path.join(data_dir, "sf0.001")
    raw = read_feed(spark, tables)
    day = dr.latest_feed_date(raw)
    dr.run_dates(spark, raw, read_run_log(spark, tables), read_alert_log(spark, tables), scratch_dir, [day],
                 csv_copies=True)
    parquet = read_stored(spark, os.path.join(scratch_dir, "latest/snapshot"))
    csv = read_published(spark, os.path.join(scratch_dir, "csv/latest/snapshot"), SNAPSHOT_SCHEMA, fmt="csv")
    assert sorted(map(tuple, csv.collect())) == sorted(map(tuple, parquet.select(*SNAPSHOT_SCHEMA.fieldNames()).collect()))
    for name in ("trends/daily_issue_trend", "run_history", "metric_anomalies"):
        copy = spark.read.option("header", True).csv(os.path.join(scratch_dir, "csv", name))
        assert copy.count() == read_stored(spark, os.path.join(scratch_dir, name)).count() > 0


def test_out_of_order_date_reopens_later_runs():
    d = [dt.date(2026, 3, i) for i in range(1, 7)]
    # Dates 1, 2 and 4 ran; date 3 appears late and date 6 has started landing.
    assert inc._dates_to_run([d[0], d[1], d[2], d[3], d[5]], {d[0], d[1], d[3]}, [d[2]], False) == [d[2], d[3]]
    # A late row for date 2 reruns 2 and everything complete after it.
    assert inc._dates_to_run([d[0], d[1], d[3], d[5]], {d[0], d[1], d[3]}, [d[1]], False) == [d[1], d[3]]
    # Nothing new and nothing touched: nothing to run.
    assert inc._dates_to_run([d[0], d[1]], {d[0]}, [], False) == []


def test_feed_streams_alike_from_a_file_and_a_folder(spark, data_dir, tmp_path):
    from citesnap import jobs

    one = os.path.join(data_dir, "sf0.001")
    feed = spark.read.parquet(os.path.join(one, "violation_feed.parquet"))
    feed.repartition(3).write.parquet(str(tmp_path / "violation_feed.parquet"))
    landed = [jobs.stream_landed_dedup_job(spark, d).count() for d in (one, str(tmp_path))]
    assert landed == [feed.dropDuplicates(["report_date", "seq"]).count()] * 2
