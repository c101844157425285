"""How many citations each recent issue day will have once late listings are in.

Citations show up in the snapshots days after they were issued, so the latest days of a
trend always look too low. Older days tell how much a day still grows from each delay on
(the chain-ladder estimate). After one grouping by citation key, all tables here have at
most one row per issue day and delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE


def issue_day_nowcast(snapshot: DataFrame, dates: DataFrame) -> DataFrame:
    """Per issue day between the first and the last report date: citations listed so far, and the estimated final number.

    A citation counts once, by the snapshot that lists it first. Null keys and null issue
    dates don't count. ``dates`` has the report dates of all runs.
    """
    listing = F.struct("report_date", F.to_date("issue_date").alias("issue_day"))
    first = snapshot.filter(F.col("summons_number").isNotNull()).groupBy("summons_number").agg(F.min(listing).alias("listing"))
    delay = F.greatest(F.date_diff("listing.report_date", "listing.issue_day"), F.lit(0))
    listed = first.groupBy("listing.issue_day", delay.alias("delay")).agg(F.count("*").alias("keys"))

    span = dates.agg(F.min("report_date").alias("first_day"), F.max("report_date").alias("last_day"))
    days = span.select("last_day", F.explode(F.sequence("first_day", "last_day")).alias("issue_day"))
    days = days.withColumn("days_seen", F.date_diff("last_day", "issue_day"))
    so_far = F.coalesce(F.sum("keys").over(Window.partitionBy("issue_day").orderBy("delay")), F.lit(0))
    known = (
        days.select("issue_day", "days_seen", F.explode(F.sequence(F.lit(0), F.col("days_seen"))).alias("delay"))
        .join(listed, ["issue_day", "delay"], "left").withColumn("so_far", so_far)
    )
    newest = F.col("delay") == F.col("days_seen")  # the one day that is known no further than this delay
    by_delay = known.groupBy("delay").agg(
        F.sum("so_far").alias("all_days"), F.max(F.when(newest, F.col("so_far"))).alias("listed"), F.max(F.when(newest, F.col("issue_day"))).alias("issue_day"))
    later = F.lead("all_days").over(Window.orderBy("delay"))
    growth = F.coalesce(F.try_divide(later, F.col("all_days") - F.col("listed")), F.lit(1.0))
    still_to_come = F.product("growth").over(Window.orderBy(F.desc("delay")))
    return by_delay.withColumn("growth", growth).select(
        "issue_day", F.col("delay").cast("long").alias("days_seen"), "listed", (F.col("listed") * still_to_come).alias("estimated"))


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.
ISSUE_DAY_NOWCAST_SQL = f"""WITH {SNAPSHOT_CTE},
span AS (SELECT min(report_date) AS f, max(report_date) AS l FROM violation_feed),
keys AS (SELECT CAST(issue_date AS DATE) AS i, greatest(report_date - CAST(issue_date AS DATE), 0) AS delay, f, l FROM span,
  (SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY report_date) AS r FROM snap WHERE summons_number IS NOT NULL)
  WHERE r = 1 AND CAST(issue_date AS DATE) BETWEEN f AND l),
days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS i, l FROM span),
growth AS (SELECT d.k, COALESCE(count(*) FILTER (keys.delay <= d.k + 1) / NULLIF(count(*) FILTER (keys.delay <= d.k), 0), 1) AS g
  FROM (SELECT unnest(range(0, l - f)) AS k FROM span) d LEFT JOIN keys ON keys.l - keys.i > d.k GROUP BY d.k),
listed AS (SELECT days.i, days.l - days.i AS seen, count(keys.i) AS n FROM days LEFT JOIN keys ON keys.i = days.i GROUP BY ALL)
SELECT i AS issue_day, seen AS days_seen, n AS listed, n * COALESCE(product(g), 1) AS estimated
FROM listed LEFT JOIN growth ON growth.k >= seen GROUP BY i, seen, n"""
