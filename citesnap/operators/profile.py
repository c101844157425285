"""Validation of the raw delivery before deduplication: counts, quarantine list, late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.functions import amount_is_bad, clean_key, parse_amount, parse_issue_date
from citesnap.operators.cleaning import CLEANED_ROWS_CTE, sql_amount_is_bad
from citesnap.schemas import AMOUNT_COLUMNS

PROFILE_COLUMNS = ["seq", "report_date", "landed_at", "summons_number", "issue_date", "amount_due"]


def _late(landed_at: F.Column, report_date: F.Column) -> F.Column:
    day_end = F.date_add(report_date, 1).cast("timestamp_ntz")
    return landed_at >= day_end


def raw_feed_profile(raw: DataFrame) -> DataFrame:
    """Per report date: raw and distinct rows, re-deliveries, key, date and amount problems, late rows.

    Copies of a delivery are collapsed by one aggregate that also counts them,
    then keys are counted per (date, key) and the counts summed per date:
    three partially-aggregated shuffles, no distinct-count expansion.
    """
    copies = raw.select(*PROFILE_COLUMNS).groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.select(
        "report_date",
        "_copies",
        clean_key("summons_number").alias("key"),
        parse_issue_date("issue_date").isNull().alias("bad_date"),
        amount_is_bad("amount_due").alias("bad_amount"),
        (parse_amount("amount_due") < 0).alias("negative"),
        _late(F.col("landed_at"), F.col("report_date")).alias("late"),
    )
    per_key = rows.groupBy("report_date", "key").agg(
        F.sum("_copies").alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if("bad_date").alias("bad_date"),
        F.count_if("bad_amount").alias("bad_amount"),
        F.count_if("negative").alias("negative"),
        F.count_if("late").alias("late"),
    )
    out = per_key.groupBy("report_date").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("distinct").alias("distinct_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("distinct")).otherwise(0)).alias("blank_keys"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("distinct") - 1).otherwise(0)).alias("repeated_key_rows"),
        F.sum("bad_date").alias("bad_issue_dates"),
        F.sum("bad_amount").alias("bad_amount_due"),
        F.sum("negative").alias("negative_amount_due"),
        F.sum("late").alias("late_rows"),
    )
    return out.select(
        "report_date",
        F.col("raw_rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("redelivered_rows"),
        *[F.col(c).cast("long") for c in ["blank_keys", "repeated_key_rows", "bad_issue_dates", "bad_amount_due",
                                         "negative_amount_due", "late_rows"]],
    )


def quarantine_invalid_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct delivery failing validation, with every reason in a fixed order.

    Reasons: blank_key, bad_issue_date, bad_<amount> for present but
    unparseable amount text, negative_amount_due. Quarantined rows still
    enter the snapshot; this is a side table.
    """
    cols = ["seq", "report_date", "summons_number", "issue_date", *AMOUNT_COLUMNS]
    rows = raw.select(*cols).distinct()
    key = clean_key("summons_number")

    def reason(cond: F.Column, name: str) -> F.Column:
        return F.when(cond, F.lit(name))

    reasons = F.array_compact(
        F.array(
            reason(key.isNull(), "blank_key"),
            reason(parse_issue_date("issue_date").isNull(), "bad_issue_date"),
            *[reason(amount_is_bad(c), f"bad_{c}") for c in AMOUNT_COLUMNS],
            reason(parse_amount("amount_due") < 0, "negative_amount_due"),
        )
    )
    return rows.select("seq", "report_date", key.alias("summons_number"), reasons.alias("reasons")).filter(
        F.size("reasons") > 0
    )


def late_landings(raw: DataFrame) -> DataFrame:
    """Per report date: deliveries landing on or after the next day, and the worst delay in seconds."""
    rows = raw.select("seq", "report_date", "landed_at").distinct()
    day_end = F.date_add(F.col("report_date"), 1).cast("timestamp_ntz")
    late = _late(F.col("landed_at"), F.col("report_date"))
    delay = F.timestamp_diff("SECOND", day_end, F.col("landed_at"))
    return rows.groupBy("report_date").agg(
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, delay)).cast("long").alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB, over a view named violation_feed) for the tests.

LATE_LANDINGS_SQL = """WITH r AS (SELECT DISTINCT seq, report_date, landed_at FROM violation_feed)
SELECT report_date, count(*) FILTER (WHERE landed_at >= report_date + 1) AS late_rows,
  CAST(max(CASE WHEN landed_at >= report_date + 1
           THEN floor(epoch(landed_at) - epoch(CAST(report_date + 1 AS TIMESTAMP))) END) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY report_date"""

RAW_FEED_PROFILE_SQL = f"""WITH {CLEANED_ROWS_CTE},
raw_counts AS (SELECT report_date, count(*) AS raw_rows FROM violation_feed GROUP BY 1),
d AS (SELECT DISTINCT seq, report_date, landed_at, amount_due AS amount_text FROM violation_feed),
flags AS (SELECT c.report_date, c.seq, c.summons_number, c.issue_date IS NULL AS bad_date,
    {sql_amount_is_bad('d.amount_text')} AS bad_amount, c.amount_due < 0 AS negative,
    d.landed_at >= c.report_date + 1 AS late,
    c.summons_number IS NOT NULL AND row_number() OVER (PARTITION BY c.report_date, c.summons_number ORDER BY c.seq) > 1
      AS repeated
  FROM cleaned c JOIN d USING (report_date, seq))
SELECT f.report_date, r.raw_rows, count(*) AS distinct_rows, r.raw_rows - count(*) AS redelivered_rows,
  count(*) FILTER (WHERE summons_number IS NULL) AS blank_keys, count(*) FILTER (WHERE repeated) AS repeated_key_rows,
  count(*) FILTER (WHERE bad_date) AS bad_issue_dates, count(*) FILTER (WHERE bad_amount) AS bad_amount_due,
  count(*) FILTER (WHERE negative) AS negative_amount_due, count(*) FILTER (WHERE late) AS late_rows
FROM flags f JOIN raw_counts r USING (report_date) GROUP BY f.report_date, r.raw_rows"""

QUARANTINE_INVALID_ROWS_SQL = f"""WITH {CLEANED_ROWS_CTE},
d AS (SELECT DISTINCT seq, report_date, fine_amount, penalty_amount, interest_amount, payment_amount, amount_due
      FROM violation_feed),
r AS (SELECT c.seq, c.report_date, c.summons_number, list_filter([
    CASE WHEN c.summons_number IS NULL THEN 'blank_key' END,
    CASE WHEN c.issue_date IS NULL THEN 'bad_issue_date' END,
    CASE WHEN {sql_amount_is_bad('d.fine_amount')} THEN 'bad_fine_amount' END,
    CASE WHEN {sql_amount_is_bad('d.penalty_amount')} THEN 'bad_penalty_amount' END,
    CASE WHEN {sql_amount_is_bad('d.interest_amount')} THEN 'bad_interest_amount' END,
    CASE WHEN {sql_amount_is_bad('d.payment_amount')} THEN 'bad_payment_amount' END,
    CASE WHEN {sql_amount_is_bad('d.amount_due')} THEN 'bad_amount_due' END,
    CASE WHEN c.amount_due < 0 THEN 'negative_amount_due' END], lambda x: x IS NOT NULL) AS reasons
  FROM cleaned c JOIN d USING (report_date, seq))
SELECT * FROM r WHERE len(reasons) > 0"""
