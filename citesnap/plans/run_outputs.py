"""All tables that a daily run leaves in its store, read back as one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citesnap.plans import daily_run as dr
from citesnap.plans.store import read_snapshots
from citesnap.sinks.storage import read_stored

TREND_TABLES = ("daily_issue_trend", "weekday_trend", "monthly_trend", "hourly_issue_trend", "rolling_daily_metrics",
                "violation_time_series", "agency_daily_trend")

# The columns of all tables, each with one type wherever it occurs.
OUTPUT_COLUMNS = """
    report_date date, summons_number string, issue_date timestamp_ntz, violation string, fine_amount decimal(28,2),
    penalty_amount decimal(28,2), interest_amount decimal(28,2), payment_amount decimal(28,2), amount_due decimal(28,2),
    county string, issuing_agency string, is_camera_violation boolean, check_order bigint, check string, result string,
    details string, issue_day date, weekday_index bigint, weekday string, issue_month string, issue_hour bigint,
    violations_count bigint, payments decimal(28,2), rolling_7d_count double, rolling_7d_amount_due double, records bigint,
    total_amount_due decimal(28,2), camera_records bigint, origin string, metric string, value double, baseline_mean double,
    baseline_std double, z_score double, pct_change double, severity string, reason string, timestamp_utc string, type string,
    message string
"""


def run_tables(spark: SparkSession, store: str, day: dt.date) -> dict[str, DataFrame]:
    """The stored tables after a run for ``day``; snapshots and checks of that day only, run history and alert log whole."""
    of_day = F.col("report_date") == F.lit(day)
    return {
        "clean_snapshots": read_snapshots(spark, dr.table(store, "snapshots")).filter(of_day),
        "quality_checks": read_stored(spark, dr.table(store, "quality_checks")).filter(of_day),
        **{name: read_stored(spark, dr.table(store, f"trends/{name}")) for name in TREND_TABLES},
        "upsert_run_metrics": read_stored(spark, dr.table(store, "run_history"), dr.HISTORY_SCHEMA),
        "metric_anomalies": read_stored(spark, dr.table(store, "metric_anomalies")),
        "append_alert_log": dr.alert_log(spark, store),
    }


def run_outputs(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """One row for each stored row: ``table_name``, then the columns of all tables, null where a table lacks one."""
    columns = [c.strip().rsplit(" ", 1) for c in OUTPUT_COLUMNS.replace("(28,2)", "(28;2)").split(",")]

    def rows(name: str, table: DataFrame) -> DataFrame:
        return table.select(F.lit(name).alias("table_name"), *[
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind.replace(";", ",")).alias(c) for c, kind in columns])

    return reduce(DataFrame.unionAll, [rows(name, table) for name, table in run_tables(spark, store, day).items()])
