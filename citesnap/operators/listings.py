"""Citations across all snapshots: how long cohorts stay listed, which keys come back, why the amount due moves.

Report dates are numbered, so that "the next run" is a difference of one whatever days
were skipped. That table has one row per run. No step joins snapshots with each other: each
follows from one grouping by citation key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.operators.diff import both_sides, previous_snapshot_dates
from citesnap.schemas import AMOUNT_COLUMNS, TOTAL


def numbered_runs(dates: DataFrame) -> DataFrame:
    """``report_date`` and ``run`` (from 0) of every distinct report date."""
    return dates.select("report_date").distinct().withColumn("run", F.row_number().over(Window.orderBy("report_date")) - 1)


def resolution_cohorts(snapshot: DataFrame, dates: DataFrame) -> DataFrame:
    """Per cohort of citations first listed on the same date, and every run since: how many are still listed, and owe what.

    ``gone_keys`` are listed neither then nor later; a key that is only missing for a while is
    in neither count. Null keys don't count. ``dates`` has the report dates of all runs.
    """
    runs = numbered_runs(dates)
    listed = snapshot.filter(F.col("summons_number").isNotNull()).join(F.broadcast(runs), "report_date")
    # A key is listed once a run at most, so its list is as short as the calendar.
    per_key = listed.groupBy("summons_number").agg(
        F.min("run").alias("first"), F.max("run").alias("last"), F.collect_list(F.struct("run", "amount_due")).alias("listings"))
    there = per_key.select("first", F.inline("listings")).groupBy("first", "run").agg(
        F.count("*").alias("listed_keys"), F.sum("amount_due").alias("listed_amount_due"))
    ended = per_key.groupBy("first", "last").agg(F.count("*").alias("keys"))

    # From here on, rows are pairs of runs.
    last_run = runs.agg(F.max("run")).scalar()
    cohorts = ended.groupBy("first").agg(F.sum("keys").alias("cohort_keys"))
    grid = cohorts.select("first", "cohort_keys", F.explode(F.sequence(F.col("first"), last_run)).alias("run"))
    gone = ended.filter(F.col("last") < last_run).select("first", "keys", F.explode(F.sequence(F.col("last") + 1, last_run)).alias("run"))
    gone = gone.groupBy("first", "run").agg(F.sum("keys").alias("gone_keys"))
    out = grid.join(there, ["first", "run"], "left").join(gone, ["first", "run"], "left")
    cohort_dates = runs.select(F.col("report_date").alias("cohort_date"), F.col("run").alias("first"))
    return out.join(F.broadcast(cohort_dates), "first").join(F.broadcast(runs), "run").select(
        "cohort_date", "report_date", (F.col("run") - F.col("first")).cast("long").alias("runs_since"), "cohort_keys",
        F.coalesce("listed_keys", F.lit(0)).alias("listed_keys"),
        F.coalesce("listed_amount_due", F.lit(0)).cast(TOTAL).alias("listed_amount_due"),
        F.coalesce("gone_keys", F.lit(0)).alias("gone_keys"),
    )


def relisted_citations(snapshot: DataFrame, dates: DataFrame) -> DataFrame:
    """Citations that were missing for one run or more and then listed again: one row for each gap."""
    runs = numbered_runs(dates)
    by_run = Window.partitionBy("summons_number").orderBy("run")
    listed = snapshot.filter(F.col("summons_number").isNotNull()).select("report_date", "summons_number", "amount_due")
    before = F.lag(F.struct("run", "report_date", "amount_due")).over(by_run)
    return listed.join(F.broadcast(runs), "report_date").withColumn("before", before).filter(F.col("run") - F.col("before.run") > 1).select(
        "summons_number", F.col("before.report_date").alias("last_listed"), F.col("report_date").alias("relisted"),
        (F.col("run") - F.col("before.run") - 1).cast("long").alias("missed_runs"),
        F.col("before.amount_due").alias("amount_due_before"), F.col("amount_due").alias("amount_due_after"),
    )


# What a citation owes follows from these: fine, penalty and interest add to it, payments reduce it.
PARTS = {"fine_change": "fine_amount", "penalty_change": "penalty_amount", "interest_change": "interest_amount", "payment_change": "payment_amount"}


def amount_due_bridge(snapshot: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per report date, how the amount due got from the previous snapshot's total to this one's.

    Closing = opening + new - resolved + changes of fines, penalties and interest - change of
    payments + other changes. The last covers null keys and dues that don't follow from the other amounts.
    """
    pairs = pairs if pairs is not None else previous_snapshot_dates(snapshot)
    rows = snapshot.select("report_date", "summons_number", *AMOUNT_COLUMNS)
    now = F.col("_cur")
    per_key = both_sides(rows, pairs).groupBy(F.col("_d").alias("report_date"), "summons_number").agg(
        F.max(now).alias("in_current"), F.max(~now).alias("in_previous"),
        *[F.sum(F.when(now, F.col(c))).alias(f"{c}_now") for c in AMOUNT_COLUMNS],
        *[F.sum(F.when(~now, F.col(c))).alias(f"{c}_before") for c in AMOUNT_COLUMNS],
    )
    keyed = F.col("summons_number").isNotNull()
    both = keyed & F.col("in_current") & F.col("in_previous")

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)

    totals = per_key.groupBy("report_date").agg(
        F.count_if("in_current").alias("rows"),
        total(F.col("amount_due_before")).alias("opening_amount_due"),
        total(F.when(keyed & ~F.col("in_previous"), F.col("amount_due_now"))).alias("new_amount_due"),
        total(F.when(keyed & ~F.col("in_current"), F.col("amount_due_before"))).alias("resolved_amount_due"),
        *[total(F.when(both, F.col(f"{c}_now") - F.col(f"{c}_before"))).alias(name) for name, c in PARTS.items()],
        total(F.col("amount_due_now")).alias("closing_amount_due"),
    ).filter(F.col("rows") > 0)
    explained = F.expr("opening_amount_due + new_amount_due - resolved_amount_due + fine_change + penalty_change + interest_change - payment_change")
    return totals.select(
        "report_date", "opening_amount_due", "new_amount_due", "resolved_amount_due", *PARTS,
        (F.col("closing_amount_due") - explained).cast(TOTAL).alias("other_change"), "closing_amount_due")


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

_RUNS_CTE = """runs AS (SELECT report_date, row_number() OVER (ORDER BY report_date) AS run FROM (SELECT DISTINCT report_date FROM violation_feed)),
listed AS (SELECT run, s.* FROM snap s JOIN runs USING (report_date) WHERE summons_number IS NOT NULL)"""

RESOLUTION_COHORTS_SQL = f"""WITH {SNAPSHOT_CTE}, {_RUNS_CTE},
keys AS (SELECT summons_number, min(run) AS first, max(run) AS last FROM listed GROUP BY ALL),
grid AS (SELECT k.summons_number, k.first, k.last, r.run, r.report_date FROM keys k JOIN runs r ON r.run >= k.first)
SELECT c.report_date AS cohort_date, g.report_date, CAST(g.run - g.first AS BIGINT) AS runs_since, count(*) AS cohort_keys,
  count(l.run) AS listed_keys, CAST(COALESCE(sum(l.amount_due), 0) AS DECIMAL(28,2)) AS listed_amount_due,
  count(*) FILTER (WHERE g.last < g.run) AS gone_keys
FROM grid g JOIN runs c ON c.run = g.first LEFT JOIN listed l ON l.run = g.run AND l.summons_number = g.summons_number
GROUP BY ALL"""

RELISTED_CITATIONS_SQL = f"""WITH {SNAPSHOT_CTE}, {_RUNS_CTE}
SELECT a.summons_number, a.report_date AS last_listed, b.report_date AS relisted, CAST(b.run - a.run - 1 AS BIGINT) AS missed_runs,
  a.amount_due AS amount_due_before, b.amount_due AS amount_due_after
FROM listed a JOIN listed b ON a.summons_number = b.summons_number AND b.run > a.run + 1
WHERE NOT EXISTS (SELECT 1 FROM listed m WHERE m.summons_number = a.summons_number AND m.run > a.run AND m.run < b.run)"""

AMOUNT_DUE_BRIDGE_SQL = f"""WITH {SNAPSHOT_CTE}, {_RUNS_CTE},
totals AS (SELECT run, snap.report_date, sum(amount_due) AS due FROM snap JOIN runs USING (report_date) GROUP BY ALL),
fresh AS (SELECT run, sum(amount_due) AS due FROM listed n
  WHERE NOT EXISTS (SELECT 1 FROM listed p WHERE p.run = n.run - 1 AND p.summons_number = n.summons_number) GROUP BY ALL),
left_out AS (SELECT run + 1 AS run, sum(amount_due) AS due FROM listed p
  WHERE NOT EXISTS (SELECT 1 FROM listed n WHERE p.run = n.run - 1 AND p.summons_number = n.summons_number) GROUP BY ALL),
moved AS (SELECT n.run, sum(n.fine_amount - p.fine_amount) AS f, sum(n.penalty_amount - p.penalty_amount) AS e,
  sum(n.interest_amount - p.interest_amount) AS i, sum(n.payment_amount - p.payment_amount) AS y
  FROM listed n JOIN listed p ON p.run = n.run - 1 AND p.summons_number = n.summons_number GROUP BY ALL),
parts AS (SELECT t.report_date, COALESCE(o.due, 0) AS opening, COALESCE(fresh.due, 0) AS n, COALESCE(l.due, 0) AS r, COALESCE(f, 0) AS f,
  COALESCE(e, 0) AS e, COALESCE(i, 0) AS i, COALESCE(y, 0) AS y, t.due AS closing
  FROM totals t LEFT JOIN totals o ON o.run = t.run - 1 LEFT JOIN fresh ON fresh.run = t.run
  LEFT JOIN left_out l ON l.run = t.run LEFT JOIN moved m ON m.run = t.run)
SELECT report_date, opening AS opening_amount_due, n AS new_amount_due, r AS resolved_amount_due, f AS fine_change, e AS penalty_change,
  i AS interest_change, y AS payment_change, closing - (opening + n - r + f + e + i - y) AS other_change, closing AS closing_amount_due
FROM parts"""
