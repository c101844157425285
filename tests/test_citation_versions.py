"""Citation versions: merging snapshots date by date equals building them at once; replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from citesnap.operators import cleaning as cl
from citesnap.operators import history as hi
from citesnap.plans import version_store as vs
from citesnap.sources.tables import read_feed


def _rows(df):
    return sorted(map(tuple, df.select(
        "summons_number", "version", "valid_from", "valid_to", "is_current", *hi.TRACKED).collect()))


def test_merge_equals_one_pass_and_replay_is_noop(spark, data_dir):
    snaps = cl.snapshots(read_feed(spark, os.path.join(data_dir, "sf0.001"))).checkpoint()
    dates = sorted(r[0] for r in snaps.select("report_date").distinct().collect())
    cut = dates[len(dates) // 2]
    stored = hi.citation_versions(snaps.filter(F.col("report_date") <= cut)).checkpoint()
    merged = stored
    for d in [d for d in dates if d > cut][:6]:
        merged = hi.merge_citation_versions(merged, snaps.filter(F.col("report_date") == d)).checkpoint()
    last = [d for d in dates if d > cut][:6][-1]
    assert _rows(merged) == _rows(hi.citation_versions(snaps.filter(F.col("report_date") <= last)))
    replayed = hi.merge_citation_versions(merged, snaps.filter(F.col("report_date") == last)).checkpoint()
    assert _rows(replayed) == _rows(merged)


SNAPSHOT = (
    "summons_number string, report_date date, issue_date timestamp_ntz, violation string, fine_amount decimal(18,2), "
    "penalty_amount decimal(18,2), interest_amount decimal(18,2), payment_amount decimal(18,2), amount_due decimal(18,2), "
    "county string, issuing_agency string"
)


def _listed(key, day, due, county="NY"):
    zero = Decimal(0)
    return (key, day, None, "METER", zero, zero, zero, zero, Decimal(due), county, None)


def _stored(spark, store):
    return [tuple(r) for r in vs.read_versions(spark, store).select(
        "summons_number", "version", "valid_from", "valid_to", "is_current", "amount_due").orderBy("summons_number", "version").collect()]


def test_stored_versions_grow_run_by_run(spark, scratch_dir):
    # Made-up listings: A pays and later owes the old sum again, B is absent once and comes back unchanged, C leaves.
    d1, d2, d3, d4 = (dt.date(2026, 3, n) for n in (1, 2, 3, 4))
    snaps = spark.createDataFrame([
        _listed("A", d1, 50), _listed("B", d1, 10, None), _listed("C", d1, 5), _listed(None, d1, 1),
        _listed("A", d2, 20), _listed("C", d2, 5),
        _listed("A", d3, 50), _listed("B", d3, 10, None), _listed("D", d3, 7), _listed(None, d4, 1),
    ], SNAPSHOT)
    store = os.path.join(scratch_dir, "versions")
    assert _stored(spark, store) == []
    vs.merge_snapshots(snaps, store, None)
    assert _stored(spark, store) == []
    for day in (d1, d2, d3):
        vs.merge_snapshots(snaps, store, day)
    after = [
        ("A", 1, d1, d1, False, 50), ("A", 2, d2, d2, False, 20), ("A", 3, d3, d3, True, 50),
        ("B", 1, d1, d3, True, 10), ("C", 1, d1, d2, False, 5), ("D", 1, d3, d3, True, 7),
    ]
    assert _stored(spark, store) == after
    before = sorted(os.listdir(store))
    for day in (d3, d1):
        vs.merge_snapshots(snaps, store, day)  # replays
    assert sorted(os.listdir(store)) == before and _stored(spark, store) == after
    at_once = os.path.join(scratch_dir, "at-once")
    vs.merge_snapshots(snaps, at_once, d3)
    assert _stored(spark, at_once) == after
    # On the fourth day only a row without a key is listed: nothing is current.
    vs.merge_snapshots(snaps, store, d4)
    assert _stored(spark, store) == [(*r[:4], False, r[5]) for r in after]


def test_unfinished_merge_is_ignored_and_repeated(spark, scratch_dir):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    snaps = spark.createDataFrame([_listed("A", d1, 50), _listed("A", d2, 20)], SNAPSHOT)
    store = os.path.join(scratch_dir, "versions")
    vs.merge_snapshots(snaps, store, d1)
    once = _stored(spark, store)
    vs.merge_snapshots(snaps, store, d2)
    whole = _stored(spark, store)
    os.remove(os.path.join(store, f"merged_to={d2}", "_SUCCESS"))  # as if the second run had stopped before its end
    assert _stored(spark, store) == once
    vs.merge_snapshots(snaps, store, d2)
    assert _stored(spark, store) == whole == [("A", 1, d1, d1, False, 50), ("A", 2, d2, d2, True, 20)]
