"""Incremental runs over a landing folder: late rows reopen dates, and a stop and restart changes nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from citesnap import jobs
from citesnap.schemas import AMOUNT_COLUMNS


def _landing_files(feed_path: str, folder: str) -> list[str]:
    """Split the feed by landing day into one Parquet file per day, written in landing order."""
    table = pq.read_table(feed_path)
    days = pc.cast(table["landed_at"], "date32")
    paths = []
    for day in sorted(set(days.to_pylist())):
        part = table.filter(pc.equal(days, day))
        path = os.path.join(folder, f"landed_{day.isoformat()}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stateful_kpis_over_landing_files_with_restart(spark, data_dir, scratch_dir):
    from citesnap.streaming.live_kpis import stateful_snapshot_kpis

    tables = os.path.join(data_dir, "sf0.001")
    full = os.path.join(scratch_dir, "all")
    os.makedirs(full)
    files = _landing_files(os.path.join(tables, "violation_feed.parquet"), full)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    store = os.path.join(scratch_dir, "store")
    half = len(files) // 2
    for path in files[:half]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    stateful_snapshot_kpis(spark, landing, store, max_files_per_trigger=6)
    for path in files[half:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    out = stateful_snapshot_kpis(spark, landing, store, max_files_per_trigger=6)
    expected = jobs.snapshot_kpis_job(spark, tables)
    assert sorted(map(tuple, out.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_winner_changes_cover_late_null_and_repeated_rows(spark):
    from citesnap.streaming.live_kpis import CHANGES_SCHEMA, WINNERS_SCHEMA, kpi_changes, kpis_from_changes, new_winners

    D = dt.date(2026, 3, 1)

    # Made-up deliveries: (report date, key, seq, each amount, camera).
    def rows(*deliveries):
        return spark.createDataFrame(
            [(D, key, seq, *[Decimal(amount)] * 5, camera) for key, seq, amount, camera in deliveries],
            "report_date date, summons_number string, seq long, " + ", ".join(f"{c} decimal(18,2)" for c in AMOUNT_COLUMNS) + ", camera boolean")

    first = new_winners(rows(("A", 5, 10, True), ("A", 5, 10, True), ("A", 7, 99, False), (None, 6, 1, False), (None, 8, 2, False)),
                        spark.createDataFrame([], WINNERS_SCHEMA))
    assert {(r.summons_number, r.winner.seq, r.replaced) for r in first.collect()} == {("A", 5, None), (None, 6, None)}
    # A smaller sequence replaces A; repeats and larger ones change nothing.
    second = new_winners(rows(("A", 3, 4, False), (None, 6, 1, False), (None, 9, 7, True)), first)
    assert [(r.summons_number, r.winner.seq, r.replaced.seq) for r in second.collect()] == [("A", 3, 5)]
    changes = kpi_changes(first).unionByName(kpi_changes(second)).withColumn("batch_id", F.lit(0)).select(*CHANGES_SCHEMA.fieldNames())
    assert [tuple(r) for r in kpis_from_changes(changes).collect()] == [(D, 2, 5, 5, 5, 5, 5, 0, 2)]
