"""Physical-plan checks: JVM-only operators, one feed scan per query, no whole-data single-task steps."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from citesnap import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


SNAPSHOT_QUERIES = [
    "snapshot_kpis", "top_violation_types", "top_counties", "agency_breakdown", "camera_split",
    "daily_issue_trend", "weekday_trend", "monthly_trend", "hourly_issue_trend", "rolling_daily_metrics",
    "violation_time_series", "agency_daily_trend", "quality_checks", "snapshot_diff", "category_changes",
    "new_citation_keys", "amount_changed_keys", "run_summary", "significant_changes", "daily_run_metrics",
    "open_citations", "camera_citations", "issue_range_citations", "latest_n_records", "raw_feed_profile",
    "late_landings", "citation_lifecycle", "metric_baselines", "metric_anomalies", "recent_anomalies",
    "anomaly_ensemble", "facet_top_tables",
]


@pytest.mark.parametrize("name", SNAPSHOT_QUERIES)
def test_no_python_and_single_feed_scan(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text, f"{name} runs Python: {python_node}"
    # The feed is read once for rows; a second read may only fetch the report_date column
    # (date pairs or the latest date).
    feed_scans = [block for block in text.split("Scan parquet")[1:] if "violation_feed" in block.split("\n\n")[0]]
    full_reads = [b for b in feed_scans if "ReadSchema: struct<report_date:date>" not in b.split("\n\n")[0]]
    assert len(full_reads) == 1, f"{name} reads the feed rows {len(full_reads)} times"


def test_heavy_hitters_is_the_only_python_step(spark, data_dir):
    text = plan_text(jobs.approx_top_violations_job(spark, os.path.join(data_dir, "sf0.001")))
    assert "MapInPandas" in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.top_violation_types_job(spark, os.path.join(data_dir, "sf0.001")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("violation_status", "summons_image", "plate", "precinct", "fine_amount", "county"):
        assert unused not in schema


def test_heavy_hitters_run_python_once(spark, data_dir):
    text = plan_text(jobs.approx_top_violations_job(spark, os.path.join(data_dir, "sf0.001")))
    tree = text.split("\n\n(")[0]
    assert tree.count("MapInPandas") == 1
