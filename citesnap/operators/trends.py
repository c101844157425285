"""Event-time trends on issue_date, per report date.

Calendar buckets are plain expressions on the timestamp, so each trend is
one partially-aggregated groupBy. Windows (rolling means, top-N membership)
run only on those aggregates, partitioned by report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.schemas import TOTAL


def _measures(with_payments: bool = False) -> list:
    cols = [
        F.count("summons_number").alias("violations_count"),
        F.coalesce(F.sum("amount_due"), F.lit(0)).cast(TOTAL).alias("amount_due"),
    ]
    if with_payments:
        cols.append(F.coalesce(F.sum("payment_amount"), F.lit(0)).cast(TOTAL).alias("payments"))
    return cols


def _dated(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("issue_date").isNotNull())


def daily_issue_trend(snapshot: DataFrame) -> DataFrame:
    """Citations, amount due and payments per calendar day of issue."""
    return (
        _dated(snapshot)
        .groupBy("report_date", F.to_date("issue_date").alias("issue_day"))
        .agg(*_measures(with_payments=True))
    )


def weekday_trend(snapshot: DataFrame) -> DataFrame:
    """Citations and amount due per weekday of issue; weekday_index 1 is Monday."""
    return (
        _dated(snapshot)
        .groupBy(
            "report_date",
            (F.weekday("issue_date") + 1).cast("long").alias("weekday_index"),
            F.date_format("issue_date", "EEEE").alias("weekday"),
        )
        .agg(*_measures())
    )


def monthly_trend(snapshot: DataFrame) -> DataFrame:
    """Citations and amount due per month of issue, as yyyy-MM text."""
    return _dated(snapshot).groupBy("report_date", F.date_format("issue_date", "yyyy-MM").alias("issue_month")).agg(
        *_measures()
    )


def hourly_issue_trend(snapshot: DataFrame) -> DataFrame:
    """Citations and amount due per hour of day (wall time) across all days."""
    return _dated(snapshot).groupBy("report_date", F.hour("issue_date").cast("long").alias("issue_hour")).agg(
        *_measures()
    )


def rolling_daily_metrics(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Append means over the current and up to ``rows - 1`` preceding trend rows (rows, not days)."""
    w = Window.partitionBy("report_date").orderBy("issue_day").rowsBetween(-(rows - 1), 0)
    return daily.select(
        "report_date",
        "issue_day",
        "violations_count",
        "amount_due",
        "payments",
        F.avg(F.col("violations_count").cast("double")).over(w).alias("rolling_7d_count"),
        F.avg(F.col("amount_due").cast("double")).over(w).alias("rolling_7d_amount_due"),
    )


def category_series(snapshot: DataFrame, dim: str, n: int = 5) -> DataFrame:
    """Daily citations and amount due for the ``n`` labels of ``dim`` with the most rows.

    Membership counts every row (null key and null issue date included);
    undated rows form a group with a null issue_day. The snapshot is
    aggregated once by (report_date, label, issue_day); label totals and the
    label ranking are windows over those aggregated cells, so the snapshot
    is read once and no self-join is needed.
    """
    cells = snapshot.groupBy("report_date", dim, F.to_date("issue_date").alias("issue_day")).agg(
        F.count(F.lit(1)).alias("_rows"), *_measures()
    )
    label_rows = F.sum("_rows").over(Window.partitionBy("report_date", dim))
    ranked = cells.withColumn("_label_rows", label_rows).withColumn(
        "_rank",
        F.dense_rank().over(Window.partitionBy("report_date").orderBy(F.col("_label_rows").desc(), F.col(dim).asc())),
    )
    return ranked.filter(F.col("_rank") <= n).select("report_date", "issue_day", dim, "violations_count", "amount_due")


def violation_time_series(snapshot: DataFrame, n: int = 5) -> DataFrame:
    return category_series(snapshot, "violation", n)


def agency_daily_trend(snapshot: DataFrame, n: int = 5) -> DataFrame:
    return category_series(snapshot, "issuing_agency", n)


def recent_daily_trend(daily_latest: DataFrame, n: int = 14) -> DataFrame:
    """The ``n`` rows with the greatest issue_day of one report date's daily trend."""
    return daily_latest.orderBy(F.col("issue_day").desc()).limit(n).select(
        "issue_day", "violations_count", "amount_due", "payments"
    )


def day_matrix(series: DataFrame, dim: str, labels: list[str]) -> DataFrame:
    """Issue day by label matrix of citation counts; a missing cell is 0.

    ``labels`` is the bounded list of column labels (the top-N members of the
    series); it is passed explicitly so the matrix needs no discovery pass.
    Undated rows are left out. Labels that differ only in case are columns of
    their own; as Spark's column names ignore case, later ones get a number.
    """
    names: dict[str, str] = {}
    for label in labels:
        name, n = str(label), 1
        while name.lower() in map(str.lower, names.values()):
            n += 1
            name = f"{label} ({n})"
        names[label] = name
    cells = [
        F.coalesce(F.sum(F.when(F.col(dim).eqNullSafe(F.lit(label)), F.col("violations_count"))), F.lit(0)).cast("long").alias(name)
        for label, name in names.items()
    ]
    dated = series.filter(F.col("issue_day").isNotNull())
    return dated.groupBy("issue_day").agg(*cells) if cells else dated.select("issue_day").distinct()


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

def _trend_sql(bucket: str, name: str, extra: str = "") -> str:
    return f"""WITH {SNAPSHOT_CTE}
SELECT report_date, {bucket} AS {name}, count(summons_number) AS violations_count,
  CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due{extra}
FROM snap WHERE issue_date IS NOT NULL GROUP BY ALL"""


DAILY_ISSUE_TREND_SQL = _trend_sql(
    "CAST(issue_date AS DATE)", "issue_day", ",\n  CAST(COALESCE(sum(payment_amount), 0) AS DECIMAL(28,2)) AS payments"
)
MONTHLY_TREND_SQL = _trend_sql("strftime(issue_date, '%Y-%m')", "issue_month")
HOURLY_ISSUE_TREND_SQL = _trend_sql("CAST(hour(issue_date) AS BIGINT)", "issue_hour")
WEEKDAY_TREND_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT report_date, CAST(isodow(issue_date) AS BIGINT) AS weekday_index, dayname(issue_date) AS weekday,
  count(summons_number) AS violations_count, CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due
FROM snap WHERE issue_date IS NOT NULL GROUP BY ALL"""

ROLLING_DAILY_METRICS_SQL = f"""WITH daily AS ({DAILY_ISSUE_TREND_SQL})
SELECT report_date, issue_day, violations_count, amount_due, payments,
  avg(violations_count::DOUBLE) OVER w AS rolling_7d_count, avg(amount_due::DOUBLE) OVER w AS rolling_7d_amount_due
FROM daily WINDOW w AS (PARTITION BY report_date ORDER BY issue_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def _series_sql(dim: str) -> str:
    return f"""WITH {SNAPSHOT_CTE},
top AS (SELECT report_date, {dim} FROM (
  SELECT report_date, {dim}, row_number() OVER (PARTITION BY report_date ORDER BY count(*) DESC, {dim}) AS r
  FROM snap GROUP BY report_date, {dim}) WHERE r <= 5)
SELECT s.report_date, CAST(s.issue_date AS DATE) AS issue_day, s.{dim}, count(s.summons_number) AS violations_count,
  CAST(COALESCE(sum(s.amount_due), 0) AS DECIMAL(28,2)) AS amount_due
FROM snap s SEMI JOIN top t ON s.report_date = t.report_date AND s.{dim} = t.{dim}
GROUP BY s.report_date, CAST(s.issue_date AS DATE), s.{dim}"""


VIOLATION_TIME_SERIES_SQL = _series_sql("violation")
AGENCY_DAILY_TREND_SQL = _series_sql("issuing_agency")

RECENT_DAILY_TREND_SQL = f"""WITH daily AS ({DAILY_ISSUE_TREND_SQL})
SELECT issue_day, violations_count, amount_due, payments FROM daily
WHERE report_date = (SELECT max(report_date) FROM violation_feed) ORDER BY issue_day DESC LIMIT 14"""
