"""Declared schemas. Nothing is ever inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten record fields a delivery carries, in their published order.
RECORD_FIELDS = [
    "summons_number",
    "issue_date",
    "violation",
    "fine_amount",
    "penalty_amount",
    "interest_amount",
    "payment_amount",
    "amount_due",
    "county",
    "issuing_agency",
]

AMOUNT_COLUMNS = ["fine_amount", "penalty_amount", "interest_amount", "payment_amount", "amount_due"]
LABEL_COLUMNS = ["violation", "county", "issuing_agency"]

# Raw daily feed: one row per delivered record, in arrival order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("summons_number", T.StringType()),
        T.StructField("plate", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("issue_date", T.StringType()),
        T.StructField("violation_time", T.StringType()),
        T.StructField("violation", T.StringType()),
        T.StructField("fine_amount", T.StringType()),
        T.StructField("penalty_amount", T.StringType()),
        T.StructField("interest_amount", T.StringType()),
        T.StructField("reduction_amount", T.StringType()),
        T.StructField("payment_amount", T.StringType()),
        T.StructField("amount_due", T.StringType()),
        T.StructField("precinct", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("issuing_agency", T.StringType()),
        T.StructField("violation_status", T.StringType()),
        T.StructField(
            "summons_image",
            T.StructType([T.StructField("url", T.StringType()), T.StructField("description", T.StringType())]),
        ),
    ]
)

# Raw HTTP responses of paged pulls.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Run history as earlier runs wrote it (report_date still text).
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("report_date", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("total_amount_due", T.DoubleType()),
        T.StructField("camera_records", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# One JSON record of a page body: every field read as text; a JSON number
# keeps its literal text.
RECORD_JSON_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("summons_number", T.StringType()),
        T.StructField("issue_date", T.TimestampNTZType()),
        T.StructField("violation", T.StringType()),
        T.StructField("fine_amount", T.DecimalType(18, 2)),
        T.StructField("penalty_amount", T.DecimalType(18, 2)),
        T.StructField("interest_amount", T.DecimalType(18, 2)),
        T.StructField("payment_amount", T.DecimalType(18, 2)),
        T.StructField("amount_due", T.DecimalType(18, 2)),
        T.StructField("county", T.StringType()),
        T.StructField("issuing_agency", T.StringType()),
        T.StructField("is_camera_violation", T.BooleanType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("records", T.LongType()),
        T.StructField("total_amount_due", T.DecimalType(28, 2)),
        T.StructField("camera_records", T.LongType()),
    ]
)

TOTAL = "decimal(28,2)"
