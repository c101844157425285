"""From raw delivered rows to the typed, deduplicated snapshot of each report date.

The snapshot S(d) of a report date d keeps, per cleaned citation key, the row
delivered first (smallest arrival sequence). Null keys count as one key, so
at most one null-key row survives per date.

Deduplication is a grouped ``min`` over a struct led by the sequence number.
Unlike a window over (report_date, key), the aggregate combines rows on the
map side before the shuffle, so a hot key (for example thousands of blank
keys) never piles up in one task.

The surviving row is chosen by sequence alone, so only the key is cleaned
before the shuffle; every other field travels as raw text and is parsed
after it, once per surviving row and spread over the reduce tasks. Callers
name the snapshot columns they need, so the scan, the shuffle and the
parsing carry nothing else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citesnap.functions import clean_key, clean_label, parse_amount, parse_issue_date
from citesnap.schemas import AMOUNT_COLUMNS, RECORD_FIELDS, SNAPSHOT_COLUMNS

# Violation labels that count as camera violations (exact text after trimming).
CAMERA_VIOLATIONS = (
    "PHTO SCHOOL ZN SPEED VIOLATION",
    "FAILURE TO STOP AT RED LIGHT",
    "BUS LANE VIOLATION",
)


def conform(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add missing record fields as null text, drop unknown fields, fix the order.

    ``keep`` names extra columns (such as the arrival sequence) to carry along.
    """
    present = set(raw.columns)
    cols = [F.col(c) for c in keep if c in present]
    cols += [F.col(f).cast("string") if f in present else F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS]
    return raw.select(*cols)


# The raw field each cleaned snapshot column is computed from.
SOURCE_FIELD = {
    "summons_number": "summons_number",
    "issue_date": "issue_date",
    "violation": "violation",
    **{c: c for c in AMOUNT_COLUMNS},
    "county": "county",
    "issuing_agency": "issuing_agency",
    "is_camera_violation": "violation",
}


def cleaned_column(name: str, camera_labels: Iterable[str] = CAMERA_VIOLATIONS) -> Column:
    """The cleaning expression of one snapshot column, over its raw text field."""
    src = SOURCE_FIELD[name]
    if name == "summons_number":
        expr = clean_key(src)
    elif name == "issue_date":
        expr = parse_issue_date(src)
    elif name in AMOUNT_COLUMNS:
        expr = parse_amount(src)
    elif name == "is_camera_violation":
        expr = clean_label(src).isin(list(camera_labels))
    else:
        expr = clean_label(src)
    return expr.alias(name)


def clean_columns(camera_labels: Iterable[str] = CAMERA_VIOLATIONS,
                  columns: Sequence[str] | None = None) -> list[Column]:
    """The cleaned record columns, in snapshot order (without report_date)."""
    names = [c for c in SNAPSHOT_COLUMNS[1:] if columns is None or c in columns or c == "summons_number"]
    return [cleaned_column(c, camera_labels) for c in names]


def clean_rows(raw: DataFrame, keep: Sequence[str] = ("report_date", "seq"),
               camera_labels: Iterable[str] = CAMERA_VIOLATIONS) -> DataFrame:
    """Type and clean every delivered row, keeping all rows (no deduplication yet)."""
    conformed = conform(raw, keep)
    kept = [F.col(c) for c in keep if c in conformed.columns]
    return conformed.select(*kept, *clean_columns(camera_labels))


def first_per_key(rows: DataFrame, group: Sequence[str] = ("report_date",), key: str = "summons_number",
                  order: str = "seq") -> DataFrame:
    """Keep the row with the smallest ``order`` value per (group, key); null keys form one key.

    Rows that tie on ``order`` must be copies of each other (re-deliveries).
    The output keeps ``order`` as a column.
    """
    others = [c for c in rows.columns if c not in (*group, key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return rows.groupBy(*group, key).agg(first).select(
        *group, key, F.col(f"_first.{order}").alias(order), *[F.col(f"_first.{c}").alias(c) for c in others]
    )


def snapshots(raw: DataFrame, camera_labels: Iterable[str] = CAMERA_VIOLATIONS, with_seq: bool = False,
              columns: Sequence[str] | None = None) -> DataFrame:
    """S(d) for every report date of the raw rows, in snapshot column order.

    ``columns`` restricts the output to those snapshot columns (report_date
    and summons_number are always kept); by default all are produced.
    """
    names = [c for c in SNAPSHOT_COLUMNS[2:] if columns is None or c in columns]
    fields = sorted({SOURCE_FIELD[c] for c in names} - {"summons_number"})
    conformed = conform(raw, ("report_date", "seq"))
    keyed = conformed.select("report_date", "seq", clean_key("summons_number").alias("summons_number"), *fields)
    first = first_per_key(keyed)
    return first.select(
        "report_date", "summons_number", *(["seq"] if with_seq else []),
        *[cleaned_column(c, camera_labels) for c in names],
    )


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivered record: exact re-deliveries (same sequence, same values) collapse.

    Copies are equal in every column, so a plain ``distinct`` (a hash
    aggregate on the row, combined map-side) removes them.
    """
    return raw.distinct()


# ---------------------------------------------------------------- filters

def filter_open(clean: DataFrame) -> DataFrame:
    """Citations that still owe money (amount due above zero)."""
    return clean.filter(F.col("amount_due") > 0)


def filter_camera(clean: DataFrame, camera_labels: Iterable[str] = CAMERA_VIOLATIONS) -> DataFrame:
    """Camera violations only, by exact cleaned label."""
    return clean.filter(F.col("violation").isin(list(camera_labels)))


def filter_issue_range(clean: DataFrame, start: dt.date | str | None = None,
                       end: dt.date | str | None = None) -> DataFrame:
    """Inclusive range of issue days: ``>= start 00:00`` and ``< end + 1 day 00:00``.

    Either bound may be None (no bound). A null issue date never matches a bound.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if start_d and end_d and start_d > end_d:
        raise ValueError(f"issue range start {start_d} is after end {end_d}")
    cond = F.lit(True)
    if start_d:
        cond = cond & (F.col("issue_date") >= F.lit(f"{start_d.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if end_d:
        upper = end_d + dt.timedelta(days=1)
        cond = cond & (F.col("issue_date") < F.lit(f"{upper.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return clean.filter(cond)


def filter_facets(snapshot: DataFrame, violations: Sequence[str] = (), counties: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose violation is in ``violations`` and county in ``counties``; an empty list means no filter."""
    out = snapshot
    if violations:
        out = out.filter(F.col("violation").isin(list(violations)))
    if counties:
        out = out.filter(F.col("county").isin(list(counties)))
    return out


def restrict_to_latest(df: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` on the greatest report_date of ``dates`` (default: of ``df`` itself).

    The latest date is a scalar subquery (one aggregate row), evaluated once.
    """
    source = df if dates is None else dates
    return df.filter(F.col("report_date") == source.select(F.max("report_date")).scalar())


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL over a view named violation_feed, stating the same cleaning
# rules independently of the DataFrame code above; the tests compare the two.

def _sql_ws() -> str:
    from citesnap.functions.text import WHITESPACE

    return "'" + WHITESPACE.replace("'", "''") + "'"


def _sql_amount(col: str) -> str:
    from citesnap.functions.amounts import NUMBER_PATTERN

    s = f"trim({col}, {_sql_ws()})"
    return (
        f"COALESCE(CAST(CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') "
        f"THEN round(TRY_CAST({s} AS DECIMAL(38,20)), 2) END AS DECIMAL(18,2)), 0::DECIMAL(18,2))"
    )


def _sql_issue_date(col: str) -> str:
    from citesnap.functions.dates import COMPACT_PATTERN, ISO_PATTERN, MONTH_NAME_PATTERN, SLASH_PATTERN

    s = f"trim({col}, {_sql_ws()})"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({s}, '{p}', {i})"

    def ts(y: str, m: str, d: str, hh: str = "'0'", mi: str = "'0'", sec: str = "'0'") -> str:
        return (
            f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%s', TRY_CAST({y} AS INT), TRY_CAST({m} AS INT), "
            f"TRY_CAST({d} AS INT), TRY_CAST({hh} AS INT), TRY_CAST({mi} AS INT), {sec}) AS TIMESTAMP)"
        )

    iso_sec = (
        f"printf('%02d.%s', COALESCE(TRY_CAST(NULLIF({g(ISO_PATTERN, 6)}, '') AS INT), 0), "
        f"left({g(ISO_PATTERN, 7)} || '000000', 6))"
    )
    iso = ts(g(ISO_PATTERN, 1), g(ISO_PATTERN, 2), g(ISO_PATTERN, 3),
             f"COALESCE(NULLIF({g(ISO_PATTERN, 4)}, ''), '0')", f"COALESCE(NULLIF({g(ISO_PATTERN, 5)}, ''), '0')",
             iso_sec)
    a, b = f"TRY_CAST({g(SLASH_PATTERN, 1)} AS INT)", f"TRY_CAST({g(SLASH_PATTERN, 2)} AS INT)"
    slash = ts(g(SLASH_PATTERN, 3), f"CASE WHEN {a} <= 12 THEN {a} ELSE {b} END",
               f"CASE WHEN {a} <= 12 THEN {b} ELSE {a} END")
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    named = ts(g(MONTH_NAME_PATTERN, 3), f"list_position({months}, lower({g(MONTH_NAME_PATTERN, 1)}))",
               g(MONTH_NAME_PATTERN, 2))
    compact = ts(g(COMPACT_PATTERN, 1), g(COMPACT_PATTERN, 2), g(COMPACT_PATTERN, 3))
    return (
        f"CASE WHEN regexp_full_match({s}, '{ISO_PATTERN}') THEN {iso} "
        f"WHEN regexp_full_match({s}, '{SLASH_PATTERN}') THEN {slash} "
        f"WHEN regexp_full_match({s}, '{MONTH_NAME_PATTERN}') THEN {named} "
        f"WHEN regexp_full_match({s}, '{COMPACT_PATTERN}') THEN {compact} END"
    )


def _sql_label(col: str) -> str:
    return f"COALESCE(NULLIF(trim({col}, {_sql_ws()}), ''), 'Unknown')"


# The white-space set as a DuckDB string literal.
SQL_WHITESPACE = _sql_ws()


def sql_amount_is_bad(col: str) -> str:
    """DuckDB: amount text present and non-blank but not a parseable amount."""
    from citesnap.functions.amounts import NUMBER_PATTERN

    s = f"trim({col}, {SQL_WHITESPACE})"
    return (f"({s} <> '' AND NOT COALESCE(regexp_full_match({s}, '{NUMBER_PATTERN}') "
            f"AND TRY_CAST(round(TRY_CAST({s} AS DECIMAL(38,20)), 2) AS DECIMAL(18,2)) IS NOT NULL, false))")


def cleaned_rows_cte(source: str, keep: str, name: str = "cleaned") -> str:
    """DuckDB CTE ``name`` cleaning every row of ``source``, carrying the ``keep`` columns."""
    camera = ", ".join("'" + v + "'" for v in CAMERA_VIOLATIONS)
    return f"""{name} AS (
  SELECT {keep},
    NULLIF(trim(summons_number, {_sql_ws()}), '') AS summons_number,
    {_sql_issue_date('issue_date')} AS issue_date,
    {_sql_label('violation')} AS violation,
    {_sql_amount('fine_amount')} AS fine_amount,
    {_sql_amount('penalty_amount')} AS penalty_amount,
    {_sql_amount('interest_amount')} AS interest_amount,
    {_sql_amount('payment_amount')} AS payment_amount,
    {_sql_amount('amount_due')} AS amount_due,
    {_sql_label('county')} AS county,
    {_sql_label('issuing_agency')} AS issuing_agency,
    {_sql_label('violation')} IN ({camera}) AS is_camera_violation
  FROM {source} AS raw
)"""


CLEANED_ROWS_CTE = cleaned_rows_cte("(SELECT DISTINCT * FROM violation_feed)", "report_date, seq, landed_at")

SNAPSHOT_CTE = CLEANED_ROWS_CTE + """,
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_date, summons_number ORDER BY seq) AS rn FROM cleaned
  ) WHERE rn = 1
)"""

CLEAN_SNAPSHOTS_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT report_date, summons_number, issue_date, violation, fine_amount, penalty_amount, interest_amount,
       payment_amount, amount_due, county, issuing_agency, is_camera_violation
FROM snap"""

OPEN_CITATIONS_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT report_date, summons_number, seq, amount_due FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, summons_number ORDER BY seq) AS rn
  FROM cleaned WHERE amount_due > 0
) WHERE rn = 1"""

CAMERA_CITATIONS_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT report_date, summons_number, seq, violation, amount_due FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, summons_number ORDER BY seq) AS rn
  FROM cleaned WHERE is_camera_violation
) WHERE rn = 1"""

ISSUE_RANGE_CITATIONS_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT report_date, summons_number, seq, issue_date, amount_due FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date, summons_number ORDER BY seq) AS rn
  FROM cleaned WHERE issue_date >= TIMESTAMP '2026-02-01 00:00:00' AND issue_date < TIMESTAMP '2026-03-01 00:00:00'
) WHERE rn = 1"""

LATEST_N_RECORDS_SQL = f"""WITH {CLEANED_ROWS_CTE}
SELECT report_date, position, seq, summons_number, issue_date FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date
      ORDER BY issue_date DESC NULLS LAST, summons_number ASC NULLS LAST, seq ASC) AS position
  FROM cleaned
) WHERE position <= 50000"""


def stamp_report_date(raw: DataFrame, report_date: dt.date | str | None = None) -> DataFrame:
    """Add the run's report date to rows that carry none (today when not given)."""
    day = dt.date.fromisoformat(report_date) if isinstance(report_date, str) else (report_date or dt.date.today())
    return raw.withColumn("report_date", F.lit(day))
