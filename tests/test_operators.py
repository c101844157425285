"""Exact-value tests on small frames built here, including odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from citesnap.operators import cleaning as cl
from citesnap.operators import diff as df_
from citesnap.operators import kpis as kp
from citesnap.operators import leaderboards as lb
from citesnap.operators import trends as tr
from citesnap.schemas import FEED_SCHEMA

D = dt.date(2026, 5, 6)

# Made-up citations: one is delivered twice, one has no readable date.
SAMPLE = [
    (1, "7300410", "2026-04-11T09:15:00", "FAILURE TO STOP AT RED LIGHT", "50", "0", "0", "0", "50", "NTH", "TRANSIT"),
    (2, "7300428", "2026-04-11T09:40:00", "EXPIRED METER", "35", "10", "2", "0", "47", "STH", "CITY"),
    (3, "7300428", "2026-04-11T09:40:00", "EXPIRED METER", "35", "10", "2", "0", "47", "STH", "CITY"),
    (4, "7300436", "2026-04-13T17:05:00", "EXPIRED METER", "35", "0", "0", "15", "20", "NTH", "CITY"),
    (5, "7300444", "TBD", "NO STANDING", "115", "0", "0", "0", "115", "EST", "PORT"),
    (6, "7300452", "2026-04-13T17:30:00", "BUS LANE VIOLATION", "115", "25", "0", "0", "140", "STH", "TRANSIT"),
    (7, "7300460", "2026-05-02T17:59:00", "NO STANDING", "115", "60", "5", "80", "100", "EST", "CITY"),
]


def feed(spark, rows, report_date=D):
    data = [
        {
            "seq": r[0], "report_date": report_date, "landed_at": dt.datetime(2026, 5, 6, 7, 0),
            "summons_number": r[1], "issue_date": r[2], "violation": r[3], "fine_amount": r[4],
            "penalty_amount": r[5], "interest_amount": r[6], "payment_amount": r[7], "amount_due": r[8],
            "county": r[9], "issuing_agency": r[10],
        }
        for r in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


@pytest.fixture
def snap(spark):
    return cl.snapshots(feed(spark, SAMPLE))


def test_sample_snapshot(snap):
    rows = snap.orderBy("summons_number").collect()
    assert [r.summons_number[-3:] for r in rows] == ["410", "428", "436", "444", "452", "460"]
    assert [r.summons_number[-3:] for r in rows if r.is_camera_violation] == ["410", "452"]
    assert [r.summons_number[-3:] for r in rows if r.issue_date is None] == ["444"]


def test_sample_kpis(snap):
    r = kp.snapshot_kpis(snap).first()
    assert (r.total_records_pulled, r.total_open_amount_due) == (6, Decimal("472.00"))
    assert (r.total_fine_amount, r.total_penalty_amount) == (Decimal("465.00"), Decimal("95.00"))
    assert (r.total_interest_amount, r.total_payment_amount) == (Decimal("7.00"), Decimal("95.00"))
    assert (r.total_camera_violations, r.total_non_camera_parking_violations) == (2, 4)


def test_sample_leaderboards(snap):
    top = {r.violation: r.amount_due for r in lb.top_violation_types(snap).collect()}
    assert top == {"NO STANDING": Decimal("215.00"), "EXPIRED METER": Decimal("67.00"),
                   "BUS LANE VIOLATION": Decimal("140.00"), "FAILURE TO STOP AT RED LIGHT": Decimal("50.00")}
    assert lb.top_violation_types(snap).orderBy("rank").first().violation == "NO STANDING"
    agencies = {r.issuing_agency: (r["count"], r.amount_due) for r in lb.agency_breakdown(snap).collect()}
    assert agencies == {"TRANSIT": (2, Decimal("190.00")), "CITY": (3, Decimal("167.00")), "PORT": (1, Decimal("115.00"))}


def test_sample_trends(snap):
    saturday, monday, may = dt.date(2026, 4, 11), dt.date(2026, 4, 13), dt.date(2026, 5, 2)
    daily = {r.issue_day: (r.violations_count, r.amount_due, r.payments) for r in tr.daily_issue_trend(snap).collect()}
    assert daily == {
        saturday: (2, Decimal("97.00"), Decimal("0.00")),
        monday: (2, Decimal("160.00"), Decimal("15.00")),
        may: (1, Decimal("100.00"), Decimal("80.00")),
    }
    week = {r.weekday: (r.weekday_index, r.violations_count) for r in tr.weekday_trend(snap).collect()}
    assert week == {"Saturday": (6, 3), "Monday": (1, 2)}
    assert {r.issue_month: r.violations_count for r in tr.monthly_trend(snap).collect()} == {"2026-04": 4, "2026-05": 1}
    assert {r.issue_hour: r.violations_count for r in tr.hourly_issue_trend(snap).collect()} == {9: 2, 17: 3}
    rolling = tr.rolling_daily_metrics(tr.daily_issue_trend(snap)).orderBy("issue_day").collect()
    assert [float(r.rolling_7d_amount_due) for r in rolling] == pytest.approx([97.0, 128.5, 119.0])
    agencies = {(r.issue_day, r.issuing_agency): r.amount_due for r in tr.agency_daily_trend(snap, 3).collect()}
    assert agencies == {
        (saturday, "TRANSIT"): Decimal("50.00"), (saturday, "CITY"): Decimal("47.00"), (monday, "CITY"): Decimal("20.00"),
        (monday, "TRANSIT"): Decimal("140.00"), (may, "CITY"): Decimal("100.00"), (None, "PORT"): Decimal("115.00"),
    }


def test_matrix_keeps_labels_that_differ_in_case_or_hold_backticks(spark):
    day = dt.date(2026, 4, 11)
    series = spark.createDataFrame([(day, "Meter", 2), (day, "METER", 3), (day, "a`b", 4)], "issue_day date, label string, violations_count long")
    assert tr.day_matrix(series, "label", ["Meter", "METER", "a`b"]).first()[1:] == (2, 3, 4)


def test_sample_camera_split(snap):
    split = {r["class"]: (r.rows, float(r.share_pct)) for r in kp.camera_split(snap).collect()}
    assert split["Camera"] == (2, pytest.approx(100 / 3, abs=0.01))
    assert split["Non-Camera Parking"] == (4, pytest.approx(200 / 3, abs=0.01))


def test_missing_columns_are_filled(spark):
    raw = spark.createDataFrame(
        [(1, D, "42", "2026-05-01", "EXPIRED METER")], "seq long, report_date date, summons_number string, "
        "issue_date string, violation string"
    )
    r = cl.snapshots(raw).first()
    assert (r.amount_due, r.county, r.issuing_agency) == (Decimal("0.00"), "Unknown", "Unknown")


def test_keys_blank_padded_and_null_dedup(spark):
    # Made-up keys: padded copies of one key, leading zeros, and blank keys.
    rows = [
        (10, " 0012\t", "2026-05-01", "A", "1", "1", "1", "1", "5", "C", "G"),
        (11, "0012", "2026-05-01", "A", "1", "1", "1", "1", "7", "C", "G"),
        (12, "12", "2026-05-01", "A", "1", "1", "1", "1", "9", "C", "G"),
        (13, "  ", "2026-05-01", "A", "1", "1", "1", "1", "1", "C", "G"),
        (14, None, "2026-05-01", "A", "1", "1", "1", "1", "2", "C", "G"),
    ]
    snap = cl.snapshots(feed(spark, rows), with_seq=True)
    got = {r.summons_number: (r.seq, r.amount_due) for r in snap.collect()}
    assert got == {"0012": (10, Decimal("5.00")), "12": (12, Decimal("9.00")), None: (13, Decimal("1.00"))}


def test_filter_before_dedup(spark):
    rows = [
        (1, "7", "2026-05-01", "A", "1", "1", "1", "1", "0", "C", "G"),
        (2, "7", "2026-05-01", "A", "1", "1", "1", "1", "30", "C", "G"),
    ]
    out = cl.first_per_key(cl.filter_open(cl.clean_rows(feed(spark, rows)))).collect()
    assert [(r.seq, r.amount_due) for r in out] == [(2, Decimal("30.00"))]


def test_issue_range_bounds(spark):
    rows = [
        (1, "1", "2026-04-30T23:59:59", "A", "", "", "", "", "1", "C", "G"),
        (2, "2", "2026-05-01", "A", "", "", "", "", "1", "C", "G"),
        (3, "3", "2026-05-03T23:59:59.999", "A", "", "", "", "", "1", "C", "G"),
        (4, "4", "2026-05-04", "A", "", "", "", "", "1", "C", "G"),
        (5, "5", "TBD", "A", "", "", "", "", "1", "C", "G"),
    ]
    clean = cl.clean_rows(feed(spark, rows))
    assert sorted(r.summons_number for r in cl.filter_issue_range(clean, "2026-05-01", "2026-05-03").collect()) == [
        "2", "3"]
    assert sorted(r.summons_number for r in cl.filter_issue_range(clean, None, "2026-05-03").collect()) == [
        "1", "2", "3"]
    with pytest.raises(ValueError):
        cl.filter_issue_range(clean, "2026-05-04", "2026-05-03")


def _two_day_feed(spark):
    # A made-up delivery of the day before: two citations stay listed, two are gone by the next day.
    previous = [
        (1, "7300428", "2026-04-11T09:40:00", "EXPIRED METER", "35", "10", "2", "0", "47", "STH", "CITY"),
        (2, "7300436", "2026-04-13T17:05:00", "EXPIRED METER", "35", "0", "0", "0", "35", "NTH", "CITY"),
        (3, "7300501", "2026-03-30T08:00:00", "NO STANDING", "115", "0", "0", "0", "115", "EST", "PORT"),
        (4, "7300519", "2026-03-31T08:00:00", "EXPIRED METER", "35", "0", "0", "0", "35", "EST", "CITY"),
    ]
    return feed(spark, previous, dt.date(2026, 5, 5)).unionByName(feed(spark, SAMPLE))


def test_snapshot_diff(spark):
    snap = cl.snapshots(_two_day_feed(spark))
    first, today = df_.snapshot_diff(snap).orderBy("report_date").collect()
    assert (today.new_records_pulled, today.resolved_or_missing_since_yesterday) == (4, 2)
    assert (today.net_record_change, today.previous_record_count) == (2, 4)
    assert (today.previous_open_amount_due, today.open_amount_due_change) == (Decimal("232.00"), Decimal("240.00"))
    assert (first.new_records_pulled, first.resolved_or_missing_since_yesterday, first.previous_record_count) == (4, 0, 0)
    changes = df_.biggest_category_changes(df_.category_changes(snap)).filter(F.col("report_date") == D)
    top3 = [(r.violation, r.count_change, r.amount_due_change) for r in changes.orderBy("rank").limit(3).collect()]
    assert top3 == [
        ("BUS LANE VIOLATION", 1, Decimal("140.00")),
        ("NO STANDING", 1, Decimal("100.00")),
        ("FAILURE TO STOP AT RED LIGHT", 1, Decimal("50.00")),
    ]


def test_snapshot_compared_with_itself_is_all_zero(spark):
    one = feed(spark, SAMPLE, dt.date(2026, 5, 5)).unionByName(feed(spark, SAMPLE, D))
    r = df_.snapshot_diff(cl.snapshots(one)).filter(F.col("report_date") == D).first()
    assert (r.new_records_pulled, r.resolved_or_missing_since_yesterday, r.net_record_change) == (0, 0, 0)
    assert r.open_amount_due_change == Decimal("0.00")


def _summary(spark, prev_n, cur_n, prev_a, cur_a):
    # A made-up run-summary row with the given previous and current figures.
    return spark.createDataFrame(
        [(D, cur_n, prev_n, cur_n - prev_n, Decimal(cur_a), Decimal(prev_a), Decimal(cur_a) - Decimal(prev_a))],
        "report_date date, total_records_pulled long, previous_record_count long, net_record_change long, "
        "total_open_amount_due decimal(28,2), previous_open_amount_due decimal(28,2), "
        "open_amount_due_change decimal(28,2)",
    )


def test_rolling_counts_rows_not_days(spark):
    days = [dt.date(2021, 3, d) for d in range(2, 8)] + [dt.date(2022, 8, 1), dt.date(2022, 8, 9)]
    counts = [4] * 6 + [9, 30]
    daily = spark.createDataFrame(
        [(D, d, c, Decimal(c), Decimal(0)) for d, c in zip(days, counts)],
        "report_date date, issue_day date, violations_count long, amount_due decimal(28,2), payments decimal(28,2)",
    )
    out = tr.rolling_daily_metrics(daily).orderBy("issue_day").collect()
    assert out[-2].rolling_7d_count == pytest.approx(33 / 7)
    assert out[-1].rolling_7d_count == pytest.approx(59 / 7)
