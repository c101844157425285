"""The paged API source, read through a replay transport (no network)."""

from __future__ import annotations

import json
import os

import pytest

from citesnap.operators import cleaning as cl
from citesnap.sources.api import CitationApiDataSource, option_clauses, page_request


def test_request_of_all_filters():
    options = {"open_only": "true", "camera_only": "yes", "issue_start_date": "2025-11-29", "issue_end_date": "2025-11-30"}
    assert page_request(option_clauses(options), 25)["$where"] == (
        "violation in ('PHTO SCHOOL ZN SPEED VIOLATION', 'FAILURE TO STOP AT RED LIGHT', 'BUS LANE VIOLATION')"
        " AND amount_due > 0 AND issue_date >= '2025-11-29T00:00:00' AND issue_date < '2025-12-01T00:00:00'"
    )
    assert "$where" not in page_request(option_clauses({"open_only": "false"}))
    with pytest.raises(ValueError):
        option_clauses({"issue_start_date": "2025-12-02", "issue_end_date": "2025-11-30"})


def _record(key, due):
    # Made-up citation records; amounts mix JSON numbers and text as the service does.
    return {"summons_number": key, "issue_date": "2026-05-05T00:00:00.000", "violation": "EXPIRED METER",
            "amount_due": due, "county": "NY", "extra_field": "ignored"}


@pytest.fixture
def recorded(scratch_dir):
    pages = {0: [_record("1", 65), _record("2", "38.93")], 2: [_record("3", 10.5), _record("3", 11)],
             4: [_record("4", None)]}
    for offset, recs in pages.items():
        with open(os.path.join(scratch_dir, f"offset_{offset}.json"), "w", encoding="utf-8") as fh:
            json.dump(recs, fh)
    return scratch_dir


def _reader(spark, folder):
    spark.dataSource.register(CitationApiDataSource)
    return (spark.read.format("citation_api").option("url", folder)
            .option("transport", "citesnap.sources.api:replay_transport"))


def test_paginated_read_in_parallel(spark, recorded):
    df = _reader(spark, recorded).option("paginate", "true").option("page_size", "2").option("partitions", "2").load()
    rows = sorted((r._seq, r.summons_number, r.amount_due, r.fine_amount) for r in df.collect())
    assert rows == [(0, "1", "65", None), (1, "2", "38.93", None), (2, "3", "10.5", None), (3, "3", "11", None),
                    (4, "4", None, None)]


def test_single_request_then_clean(spark, recorded):
    raw = _reader(spark, recorded).option("limit", "2").load().withColumnRenamed("_seq", "seq")
    snap = cl.snapshots(raw.selectExpr("DATE'2026-05-06' AS report_date", "*"))
    assert sorted((r.summons_number, str(r.amount_due)) for r in snap.collect()) == [("1", "65.00"), ("2", "38.93")]


def test_non_array_body_raises(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "offset_0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"error": true}')
    with pytest.raises(Exception, match="not a JSON array"):
        _reader(spark, scratch_dir).load().collect()


def test_exact_text_filters_are_pushed_to_the_server():
    from pyspark.sql.datasource import EqualTo, GreaterThan, In

    from citesnap.sources.api import CitationApiFilteringReader

    reader = CitationApiFilteringReader({"url": "https://example.invalid/resource.json"})
    filters = [EqualTo(("violation",), "EXPIRED METER"), In(("county",), ("NY", "K")),
               GreaterThan(("amount_due",), "0"), EqualTo(("_seq",), 3)]
    kept = list(reader.pushFilters(filters))
    assert kept == filters  # Spark checks the raw text again
    params = page_request(reader.pushed)
    assert "violation = 'EXPIRED METER'" in params["$where"] and "county in ('NY', 'K')" in params["$where"]


def test_replay_keeps_filters_in_spark(spark, recorded):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = (_reader(spark, recorded).option("paginate", "true").option("page_size", "2")
              .option("push_filters", "true").load())
        assert sorted(r.summons_number for r in df.filter("summons_number = '3'").collect()) == ["3", "3"]
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")
