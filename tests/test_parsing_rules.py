"""Cleaning rules value by value: money text, issue-date formats, labels kept as delivered."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F
from citesnap.functions import clean_key, clean_label, parse_amount, parse_issue_date
from citesnap.operators import cleaning as cl
from citesnap.operators import leaderboards as lb
from citesnap.sources.api import page_request

AMOUNTS = [
    (" 5 ", "5.00"), ("1e3", "1000.00"), ("-3.5", "-3.50"), ("", "0.00"), ("$5", "0.00"), ("1,000", "0.00"),
    ("nan", "0.00"), ("NaN", "0.00"), ("5d", "0.00"), ("1_000", "0.00"), ("1.005", "1.01"), ("inf", "0.00"),
    ("n/a", "0.00"), (None, "0.00"), ("35.000", "35.00"), ("-0.005", "-0.01"), ("\t65\n", "65.00"),
]


@pytest.mark.parametrize("text,expected", AMOUNTS)
def test_money_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "a string").select(parse_amount("a")).first()[0]
    assert got == Decimal(expected)


DATES = [
    ("05/06/2026", dt.datetime(2026, 5, 6)), ("5/6/2026", dt.datetime(2026, 5, 6)),
    ("13/05/2026", dt.datetime(2026, 5, 13)), ("May 5, 2026", dt.datetime(2026, 5, 5)),
    ("20260505", dt.datetime(2026, 5, 5)), ("02/30/2024", None), ("invalid-date", None), ("now", None),
    ("12:30:00", None), ("2300-01-01", dt.datetime(2300, 1, 1)), ("2026-05-05T00:00:00.000", dt.datetime(2026, 5, 5)),
    ("2023-12-21T01:25:00.000Z", dt.datetime(2023, 12, 21, 1, 25)), ("2024-11-18 21:22:00", dt.datetime(2024, 11, 18, 21, 22)),
    ("2026-02-30T00:00:00.000", None), ("00/00/0000", None), ("TBD", None), ("", None), ("202605", None),
]


@pytest.mark.parametrize("text,expected", DATES)
def test_issue_date_formats(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse_issue_date("d")).first()[0]
    assert got == expected


def test_keys_and_labels_keep_case_and_inner_spacing(spark):
    row = spark.createDataFrame([(" 0012 ", "  bus lane violation ", " ")], "k string, v string, c string").select(
        clean_key("k"), clean_label("v"), clean_label("c")).first()
    assert tuple(row) == ("0012", "bus lane violation", "Unknown")


def test_no_domain_cleanup(spark):
    # Made-up rows with label and county variants.
    raw = spark.createDataFrame(
        [(1, dt.date(2026, 5, 6), "1", "MOBILE BUS LANE VIOLATION", "NTH"),
         (2, dt.date(2026, 5, 6), "2", "bus lane violation", "nth"),
         (3, dt.date(2026, 5, 6), "3", "BUS LANE VIOLATION", "Northern")],
        "seq long, report_date date, summons_number string, violation string, county string",
    )
    snap = cl.snapshots(raw)
    assert {r.violation: r.is_camera_violation for r in snap.collect()} == {
        "MOBILE BUS LANE VIOLATION": False, "bus lane violation": False, "BUS LANE VIOLATION": True}
    assert {r.county for r in lb.county_breakdown(snap).collect()} == {"NTH", "nth", "Northern"}


def test_paging_order_is_total():
    assert page_request([], offset=50)["$order"] == "issue_date DESC, summons_number ASC"
    assert page_request([], offset=50)["$offset"] == "50"


def test_amounts_round_once_and_minutes_may_carry_a_zone(spark):
    row = spark.range(1).select(
        parse_amount(F.lit("64.9949999999")).alias("amount"), parse_issue_date(F.lit("2026-05-05T10:00Z")).alias("day")).first()
    assert (str(row.amount), str(row.day)) == ("64.99", "2026-05-05 10:00:00")
