"""Headline totals of each report date's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.schemas import TOTAL


def _total(c: str) -> F.Column:
    # Spark's sum over no rows is null; a total is 0 then.
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def snapshot_kpis(snapshot: DataFrame) -> DataFrame:
    """Rows, five money totals and camera / non-camera counts per report date."""
    return snapshot.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("total_records_pulled"),
        _total("amount_due").alias("total_open_amount_due"),
        _total("fine_amount").alias("total_fine_amount"),
        _total("penalty_amount").alias("total_penalty_amount"),
        _total("interest_amount").alias("total_interest_amount"),
        _total("payment_amount").alias("total_payment_amount"),
        F.count_if(F.col("is_camera_violation")).alias("total_camera_violations"),
        F.count_if(~F.col("is_camera_violation")).alias("total_non_camera_parking_violations"),
    )


def daily_run_metrics(snapshot: DataFrame) -> DataFrame:
    """The run-history row of each report date: rows, total amount due, camera rows."""
    return snapshot.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("records"),
        _total("amount_due").alias("total_amount_due"),
        F.count_if(F.col("is_camera_violation")).alias("camera_records"),
    )


def camera_split(snapshot: DataFrame) -> DataFrame:
    """Two rows per non-empty report date: camera and non-camera rows with their percent share."""
    counts = snapshot.groupBy("report_date").agg(
        F.count_if(~F.col("is_camera_violation")).alias("non_camera"),
        F.count_if(F.col("is_camera_violation")).alias("camera"),
        F.count(F.lit(1)).alias("_all"),
    )
    long = counts.select(
        "report_date",
        "_all",
        F.inline(
            F.array(
                F.struct(F.lit("Non-Camera Parking").alias("class"), F.col("non_camera").alias("rows")),
                F.struct(F.lit("Camera").alias("class"), F.col("camera").alias("rows")),
            )
        ),
    )
    return long.select(
        "report_date",
        "class",
        F.col("rows").cast("long").alias("rows"),
        (F.lit(100.0) * F.try_divide(F.col("rows").cast("double"), F.col("_all").cast("double"))).alias("share_pct"),
    )


def filtered_overview(snapshot: DataFrame) -> DataFrame:
    """One row: rows, amount due and camera rows of the (already filtered) frame; 0 when empty."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("records"),
        _total("amount_due").alias("amount_due"),
        F.count_if(F.col("is_camera_violation")).alias("camera_records"),
    )


CUBE_DIMENSIONS = ("issue_day", "violation", "county", "issuing_agency")


def dashboard_cube(snapshot: DataFrame) -> DataFrame:
    """Rows, citations, camera rows and amounts for every combination of the dashboard's filters, subtotals included.

    A null dimension means all its values. Undated rows form a day of their own, also
    null; ``all_days`` tells the two apart. Rows are counted at the finest grain first, so
    that only those cells are copied for the 16 subsets of dimensions.
    """
    measures = ["records", "violations_count", "camera_records", "amount_due", "payments"]
    cells = snapshot.groupBy(F.to_date("issue_date").alias("issue_day"), *CUBE_DIMENSIONS[1:]).agg(
        F.count(F.lit(1)).alias("records"), F.count("summons_number").alias("violations_count"),
        F.count_if(F.col("is_camera_violation")).alias("camera_records"), _total("amount_due").alias("amount_due"), _total("payment_amount").alias("payments"))
    cube = cells.cube(*CUBE_DIMENSIONS).agg((F.grouping("issue_day") == 1).alias("all_days"), *[F.sum(m).alias(m) for m in measures])
    return cube.select("all_days", *CUBE_DIMENSIONS, *measures[:3], *[F.col(m).cast(TOTAL).alias(m) for m in measures[3:]])


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

SNAPSHOT_KPIS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT report_date, count(*) AS total_records_pulled,
  CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS total_open_amount_due,
  CAST(COALESCE(sum(fine_amount), 0) AS DECIMAL(28,2)) AS total_fine_amount,
  CAST(COALESCE(sum(penalty_amount), 0) AS DECIMAL(28,2)) AS total_penalty_amount,
  CAST(COALESCE(sum(interest_amount), 0) AS DECIMAL(28,2)) AS total_interest_amount,
  CAST(COALESCE(sum(payment_amount), 0) AS DECIMAL(28,2)) AS total_payment_amount,
  CAST(count(*) FILTER (WHERE is_camera_violation) AS BIGINT) AS total_camera_violations,
  CAST(count(*) FILTER (WHERE NOT is_camera_violation) AS BIGINT) AS total_non_camera_parking_violations
FROM snap GROUP BY report_date"""

DAILY_RUN_METRICS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT report_date, count(*) AS records, CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS total_amount_due,
  CAST(count(*) FILTER (WHERE is_camera_violation) AS BIGINT) AS camera_records
FROM snap GROUP BY report_date"""

CAMERA_SPLIT_SQL = f"""WITH {SNAPSHOT_CTE},
c AS (SELECT report_date, count(*) AS n, count(*) FILTER (WHERE is_camera_violation) AS cam FROM snap GROUP BY 1)
SELECT report_date, 'Non-Camera Parking' AS class, n - cam AS rows, 100.0 * (n - cam) / n AS share_pct FROM c
UNION ALL SELECT report_date, 'Camera', cam, 100.0 * cam / n FROM c"""

_FACET_FILTER = ("violation IN ('NO STANDING-SWEEPER ROUTE', 'BUS LANE VIOLATION') AND county IN ('NTH', 'STH') "
                 "AND report_date = (SELECT max(report_date) FROM violation_feed)")

FACET_OVERVIEW_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT count(*) AS records, CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due,
  CAST(count(*) FILTER (WHERE is_camera_violation) AS BIGINT) AS camera_records
FROM snap WHERE {_FACET_FILTER}"""

DASHBOARD_CUBE_SQL = f"""WITH {SNAPSHOT_CTE},
latest AS (SELECT CAST(issue_date AS DATE) AS issue_day, * FROM snap WHERE report_date = (SELECT max(report_date) FROM violation_feed))
SELECT GROUPING(issue_day) = 1 AS all_days, issue_day, violation, county, issuing_agency, count(*) AS records,
  count(summons_number) AS violations_count, count(*) FILTER (is_camera_violation) AS camera_records,
  CAST(sum(amount_due) AS DECIMAL(28,2)) AS amount_due, CAST(sum(payment_amount) AS DECIMAL(28,2)) AS payments
FROM latest GROUP BY CUBE (issue_day, violation, county, issuing_agency)"""
