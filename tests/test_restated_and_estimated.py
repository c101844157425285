"""Restated camera labels, the dashboard's cube, label groups and estimated issue days on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from citesnap import jobs
from citesnap.operators.cleaning import CAMERA_VIOLATIONS
from citesnap.operators.label_aliases import label_aliases
from citesnap.operators.nowcast import issue_day_nowcast
from citesnap.plans.daily_run import table


def test_cube_rows_add_up(spark, data_dir):
    cube = jobs.dashboard_cube_job(spark, os.path.join(data_dir, "odd")).cache()
    total = cube.filter("all_days AND violation IS NULL AND county IS NULL AND issuing_agency IS NULL").collect()
    by_county = cube.filter("all_days AND violation IS NULL AND county IS NOT NULL AND issuing_agency IS NULL")
    by_day = cube.filter("NOT all_days AND violation IS NULL AND county IS NULL AND issuing_agency IS NULL")
    for split in (by_county, by_day):
        sums = split.agg(*[F.sum(c).alias(c) for c in ("records", "violations_count", "camera_records", "amount_due", "payments")])
        assert tuple(sums.first()) == tuple(total[0])[5:]


def test_labels_are_grouped_over_several_links(spark):
    # Made up: N and NTH share two citations, NTH and North share two more, S stands alone.
    counties = {"1": ["N", "NTH"], "2": ["N", "NTH"], "3": ["NTH", "North"], "4": ["NTH", " North "], "5": ["S", None], "6": ["S", "NTH"], "7": ["S"], None: ["S", "N"]}
    rows = [(key, None, county, " ") for key, found in counties.items() for county in found] * 2
    found = label_aliases(spark.createDataFrame(rows, "summons_number string, violation string, county string, issuing_agency string"))
    assert {tuple(r) for r in found.collect()} == {
        ("county", "N", "NTH", 2, 3, 5), ("county", "NTH", "NTH", 5, 3, 5), ("county", "North", "NTH", 2, 3, 5), ("county", "S", "S", 3, 1, 3)}
    assert label_aliases(spark.createDataFrame([], "summons_number string, violation string, county string, issuing_agency string")).isEmpty()


def test_recent_issue_days_are_estimated(spark):
    day = lambda n: dt.date(2026, 3, n)
    # Made up: of the citations of March 1st, 2 are listed at once and 2 a day later; of the 2nd, 3 are listed so far.
    listings = [(day(1), 1), (day(1), 1), (day(2), 1), (day(2), 1), (day(2), 2), (day(2), 2), (day(2), 2), (day(2), None)]
    rows = [(report, str(i), issued and dt.datetime(2026, 3, issued, 8)) for i, (report, issued) in enumerate(listings)]
    rows += [(day(2), "0", dt.datetime(2026, 3, 2)), (day(2), None, dt.datetime(2026, 3, 2))]
    snapshot = spark.createDataFrame(rows, "report_date date, summons_number string, issue_date timestamp_ntz")
    assert sorted(map(tuple, issue_day_nowcast(snapshot, snapshot).collect())) == [(day(1), 1, 4, 4.0), (day(2), 0, 3, 6.0)]
    assert issue_day_nowcast(snapshot.limit(0), snapshot.limit(0)).isEmpty()
