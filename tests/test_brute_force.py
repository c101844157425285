"""Queries without reference SQL, checked against brute-force computations in plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from citesnap import jobs
from citesnap.operators import cleaning as cl
from citesnap.operators import history as hi
from citesnap.sources.tables import read_feed, read_run_log


@pytest.fixture(scope="module")
def history_rows(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    stored = hi.stored_run_history(read_run_log(spark, tables))
    return jobs.run_history(spark, tables).orderBy("report_date").collect(), stored


def _ensemble_by_hand(values, dates, window=28, seasonal_window=8, min_history=7, alpha=0.3):
    out = {}

    def in_spreads(distance, spread, level):
        return distance / max(spread, abs(level) / 100, 1)

    for i, (d, v) in enumerate(zip(dates, values)):
        past = values[max(0, i - window):i]
        if len(past) < min_history:
            continue
        srt = sorted(past)
        mid = srt[len(past) // 2]
        mad = sorted(abs(x - mid) for x in past)[len(past) // 2] * 1.4826
        robust = in_spreads(v - mid, mad, mid)
        weights = [alpha * (1 - alpha) ** k for k in range(len(past))]
        newest_first = list(reversed(past))
        wmean = sum(w * x for w, x in zip(weights, newest_first)) / sum(weights)
        wvar = sum(w * (x - wmean) ** 2 for w, x in zip(weights, newest_first)) / sum(weights)
        ewma = in_spreads(v - wmean, math.sqrt(wvar), wmean)
        same_day = [values[j] for j in range(i) if dates[j].weekday() == d.weekday()][-seasonal_window:]
        typical = float(np.mean(same_day)) if same_day else 0.0
        seasonal = in_spreads(v - typical, float(np.std(same_day)), typical) if len(same_day) >= 2 else 0.0
        above = sum(1 for x in past if x >= v)
        below = sum(1 for x in past if x <= v)
        isolation = max(0.0, 1 - 2 * min(above, below) / len(past))
        xs = np.arange(max(0, i - window), i, dtype=float) + 1
        ys = np.array(past)
        vx, vy = float(np.var(xs)), float(np.var(ys))
        slope = float(np.mean((xs - xs.mean()) * (ys - ys.mean()))) / vx if vx > 0 else 0.0
        predicted = ys.mean() + slope * (i + 1 - xs.mean())
        resid = max(vy - slope * slope * vx, 0.0)
        trend = in_spreads(v - predicted, math.sqrt(resid), ys.mean())
        out[d] = (robust, seasonal, ewma, trend, isolation)
    return out


def test_day_matrix_matches_series(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    matrix = jobs.violation_day_matrix_job(spark, tables)
    series = jobs.violation_time_series_job(spark, tables)
    latest = series.agg(F.max("report_date")).first()[0]
    cells = defaultdict(int)
    labels = set()
    for r in series.filter(F.col("report_date") == latest).collect():
        labels.add(r.violation)
        if r.issue_day is not None:
            cells[(r.issue_day, r.violation)] += r.violations_count
    assert set(matrix.columns[1:]) == labels
    rows = matrix.collect()
    assert {r.issue_day for r in rows} == {d for d, _ in cells}
    for r in rows:
        for lab in labels:
            assert r[lab] == cells.get((r.issue_day, lab), 0)


def test_amount_quantiles_within_rank_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    snap = cl.snapshots(read_feed(spark, tables), columns=["violation", "amount_due"])
    groups = defaultdict(list)
    for r in snap.collect():
        groups[(r.report_date, r.violation)].append(r.amount_due)
    for r in jobs.approx_amount_quantiles_job(spark, tables).collect():
        values = sorted(groups[(r.report_date, r.violation)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(ranks) <= target + 0.01 * n and max(ranks) >= target - 0.01 * n


def test_listing_lag_quantiles_within_rank_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    snap = cl.snapshots(read_feed(spark, tables), columns=["issue_date", "violation"])
    first = {}
    for r in snap.filter(F.col("summons_number").isNotNull()).collect():
        seen = first.get(r.summons_number)
        if seen is None or r.report_date < seen.report_date:
            first[r.summons_number] = r
    lags = defaultdict(list)
    for r in first.values():
        if r.issue_date is not None:
            lags[r.violation].append((r.report_date - r.issue_date.date()).days)
    got = {r.violation: r for r in jobs.approx_listing_lag_quantiles_job(spark, tables).collect()}
    assert set(got) == set(lags)
    for violation, values in lags.items():
        values.sort()
        n = len(values)
        assert got[violation].n == n
        for q, est in ((0.5, got[violation].p50_days), (0.9, got[violation].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(ranks) <= target + 0.01 * n and max(ranks) >= target - 0.01 * n


def test_salted_top_n_matches_full_sort(spark):
    from citesnap.operators.ordering import global_positions, top_n_per_group

    # Made-up rows: one group holds most rows, with ties broken by the id.
    rows = [(g, i, (i * 7919) % 101) for g, size in (("hot", 5000), ("cold", 40)) for i in range(size)]
    df = spark.createDataFrame(rows, "g string, id long, score long").repartition(8)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = top_n_per_group(df, ("g",), order, 25, salt_buckets=16).collect()
    for group in ("hot", "cold"):
        want = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))[:25]
        have = sorted((r for r in got if r.g == group), key=lambda r: r.position)
        assert [(r.id, r.position) for r in have] == [(w[1], i + 1) for i, w in enumerate(want)]
    numbered = global_positions(df, [F.col("g"), F.col("score").desc(), F.col("id")]).collect()
    want_all = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    assert [(r.g, r.id) for r in sorted(numbered, key=lambda r: r.position)] == [(w[0], w[1]) for w in want_all]
    assert sorted(r.position for r in numbered) == list(range(1, len(rows) + 1))
