"""Per-report-date leaderboards over one dimension (violation, county or agency).

Every board aggregates the snapshot once per (report_date, label) with
partial aggregation, so a label holding most rows is combined on the map
side. The ranking window then runs on the small aggregate, one window
partition per report date. The last sort key is always the label, which
makes every cut deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.operators.cleaning import SNAPSHOT_CTE
from citesnap.operators.ordering import top_n_per_group
from citesnap.schemas import TOTAL


def label_totals(snapshot: DataFrame, dim: str, group: tuple[str, ...] = ("report_date",)) -> DataFrame:
    """count (rows with a key), rows (all rows) and amount_due per (group, label)."""
    return snapshot.groupBy(*group, dim).agg(
        F.count("summons_number").alias("count"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount_due"), F.lit(0)).cast(TOTAL).alias("amount_due"),
    )


BY_COUNT = ("count", "amount_due")
BY_AMOUNT = ("amount_due", "count")


def leaderboard(snapshot: DataFrame, dim: str, by: tuple[str, ...], n: int, rank: str | None = "rank",
                measures: tuple[str, ...] = ("count", "amount_due"),
                group: tuple[str, ...] = ("report_date",)) -> DataFrame:
    """The first ``n`` labels per group ordered by ``by`` (all descending), then the label ascending."""
    totals = label_totals(snapshot, dim, group)
    order = [F.col(c).desc() for c in by] + [F.col(dim).asc()]
    ranked = top_n_per_group(totals, group, order, n, position="_rank")
    cols = [*group, *([F.col("_rank").alias(rank)] if rank else []), dim, *measures]
    return ranked.select(*cols)


def top_violation_types(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(snapshot, "violation", BY_COUNT, n)


def top_counties(snapshot: DataFrame, n: int = 5) -> DataFrame:
    return leaderboard(snapshot, "county", BY_AMOUNT, n)


def county_breakdown(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(snapshot, "county", BY_AMOUNT, n, rank=None)


def agency_breakdown(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(snapshot, "issuing_agency", BY_COUNT, n, rank=None)


def violations_by_rows(snapshot: DataFrame, n: int = 10) -> DataFrame:
    return leaderboard(snapshot, "violation", ("rows",), n, rank=None, measures=("rows",))


def counties_by_amount(snapshot: DataFrame, n: int = 5) -> DataFrame:
    return leaderboard(snapshot, "county", ("amount_due",), n, rank=None, measures=("amount_due",))


def agencies_by_rows(snapshot: DataFrame, n: int = 8) -> DataFrame:
    return leaderboard(snapshot, "issuing_agency", ("rows",), n, rank=None, measures=("rows",))


def facet_values(snapshot: DataFrame) -> DataFrame:
    """Distinct violation and county values as (facet, value) rows."""
    pairs = snapshot.select(
        F.inline(
            F.array(
                F.struct(F.lit("violation").alias("facet"), F.col("violation").alias("value")),
                F.struct(F.lit("county").alias("facet"), F.col("county").alias("value")),
            )
        )
    )
    return pairs.filter(F.col("value").isNotNull()).distinct()


def facet_top_tables(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """Board 'violations' (by count, then amount) and board 'counties' (by amount, then count).

    Both boards come from one pass over the snapshot.
    """
    totals = snapshot.groupingSets([["violation"], ["county"]], "violation", "county").agg(
        F.when(F.grouping("violation") == 0, "violations").otherwise("counties").alias("board"),
        F.count("summons_number").alias("count"),
        F.coalesce(F.sum("amount_due"), F.lit(0)).cast(TOTAL).alias("amount_due"),
    )
    by_count = F.col("board") == "violations"
    labelled = totals.select("board", F.when(by_count, F.col("violation")).otherwise(F.col("county")).alias("label"), "count", "amount_due")
    order = [
        F.when(by_count, F.col("count")).otherwise(F.col("amount_due")).desc(),
        F.when(by_count, F.col("amount_due")).otherwise(F.col("count")).desc(),
        F.col("label").asc(),
    ]
    return top_n_per_group(labelled, ("board",), order, n, position="_rank").drop("_rank")


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

def _board_sql(dim: str, order: str, n: int, rank: bool, measures: str) -> str:
    rank_col = "rank, " if rank else ""
    return f"""WITH {SNAPSHOT_CTE},
totals AS (
  SELECT report_date, {dim}, count(summons_number) AS count, count(*) AS rows,
         CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due
  FROM snap GROUP BY report_date, {dim}
)
SELECT report_date, {rank_col}{dim}, {measures} FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY {order}, {dim} ASC) AS rank FROM totals
) WHERE rank <= {n}"""


TOP_VIOLATION_TYPES_SQL = _board_sql("violation", "count DESC, amount_due DESC", 10, True, "count, amount_due")
TOP_COUNTIES_SQL = _board_sql("county", "amount_due DESC, count DESC", 5, True, "count, amount_due")
COUNTY_BREAKDOWN_SQL = _board_sql("county", "amount_due DESC, count DESC", 10, False, "count, amount_due")
AGENCY_BREAKDOWN_SQL = _board_sql("issuing_agency", "count DESC, amount_due DESC", 10, False, "count, amount_due")
VIOLATIONS_BY_ROWS_SQL = _board_sql("violation", "rows DESC", 10, False, "rows")
COUNTIES_BY_AMOUNT_SQL = _board_sql("county", "amount_due DESC", 5, False, "amount_due")
AGENCIES_BY_ROWS_SQL = _board_sql("issuing_agency", "rows DESC", 8, False, "rows")

_LATEST = "report_date = (SELECT max(report_date) FROM violation_feed)"
_FACETS = "violation IN ('NO STANDING-SWEEPER ROUTE', 'BUS LANE VIOLATION') AND county IN ('NTH', 'STH')"

FACET_VALUES_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT DISTINCT 'violation' AS facet, violation AS value FROM snap WHERE {_LATEST}
UNION SELECT DISTINCT 'county', county FROM snap WHERE {_LATEST}"""

FACET_TOP_TABLES_SQL = f"""WITH {SNAPSHOT_CTE},
f AS (SELECT * FROM snap WHERE {_LATEST} AND {_FACETS}),
v AS (SELECT violation AS label, count(summons_number) AS count,
        CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due FROM f GROUP BY 1),
c AS (SELECT county AS label, count(summons_number) AS count,
        CAST(COALESCE(sum(amount_due), 0) AS DECIMAL(28,2)) AS amount_due FROM f GROUP BY 1)
SELECT * FROM (SELECT 'violations' AS board, * FROM v ORDER BY count DESC, amount_due DESC, label LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'counties', * FROM c ORDER BY amount_due DESC, count DESC, label LIMIT 10)"""

SNAPSHOT_ORDER_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT row_number() OVER (ORDER BY issue_date DESC NULLS LAST, summons_number ASC NULLS LAST) AS position,
  summons_number, issue_date, violation, county, issuing_agency, amount_due FROM snap WHERE {_LATEST}"""

SNAPSHOT_PREVIEW_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT * FROM (SELECT row_number() OVER (ORDER BY issue_date DESC NULLS LAST, summons_number ASC NULLS LAST)
    AS position, summons_number, issue_date, violation, county, amount_due FROM snap WHERE {_LATEST} AND {_FACETS})
WHERE position <= 500"""
