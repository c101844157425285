"""Snapshot KPIs kept current from a stream, at the cost of each micro-batch and the dates it touches.

For every (report_date, key) the winning delivery counts: the one with the
smallest arrival sequence seen so far. Each micro-batch is first reduced to one
candidate per key. Candidates that beat the stored winner, or have none, are
stored with the winner they replace; a repeat or larger sequence stores nothing.
Winners lie by report date, so a batch reads only those of its own dates, and
dates that no longer receive rows cost nothing.

What a batch changes in the KPIs is summed per report date and stored too. Both
tables name the micro-batch in their partitions: a batch replayed after a failure
starts from the winners before it and overwrites its own rows instead of counting
twice. The KPIs are the per-date sums of all stored changes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citesnap.functions import clean_key, clean_label, parse_amount
from citesnap.operators.cleaning import CAMERA_VIOLATIONS
from citesnap.schemas import AMOUNT_COLUMNS, TOTAL
from citesnap.sinks.storage import read_stored, write_partitioned
from citesnap.streaming.landing import batch_dates, feed_stream, run_stream

DELIVERY = StructType().add("seq", "long")
for _amount in AMOUNT_COLUMNS:
    DELIVERY.add(_amount, "decimal(18,2)")
DELIVERY.add("camera", "boolean")
WINNERS_SCHEMA = (
    StructType().add("summons_number", "string").add("winner", DELIVERY).add("replaced", DELIVERY)
    .add("report_date", "date").add("batch_id", "long")
)
CHANGES_SCHEMA = StructType().add("report_date", "date").add("d_rows", "long")
for _amount in AMOUNT_COLUMNS:
    CHANGES_SCHEMA.add(f"d_{_amount}", TOTAL)
CHANGES_SCHEMA.add("d_camera", "long").add("d_non_camera", "long").add("batch_id", "long")


def new_winners(batch: DataFrame, winners: DataFrame) -> DataFrame:
    """Per (report_date, key) of ``batch``, the delivery that now counts and the one it replaces, if that changed.

    Rows without a key are one key, as in a snapshot. Both sides are reduced
    before the shuffle, so a key that most rows share stays small.
    """
    keys = ["report_date", "summons_number"]
    candidates = batch.select(*keys, F.struct("seq", *AMOUNT_COLUMNS, "camera").cast(DELIVERY).alias("winner"))
    both = candidates.unionByName(winners.select(*keys, F.col("winner").alias("replaced")), allowMissingColumns=True)
    least = both.groupBy(*keys).agg(F.min("winner").alias("winner"), F.min("replaced").alias("replaced"))
    return least.where(F.col("winner").isNotNull() & (F.col("replaced").isNull() | (F.col("winner.seq") < F.col("replaced.seq"))))


def kpi_changes(changed: DataFrame) -> DataFrame:
    """Per report date, what the changed winners add to each KPI."""
    def added(value) -> F.Column:
        return F.coalesce(F.sum(value("winner")), F.lit(0)) - F.coalesce(F.sum(value("replaced")), F.lit(0))

    return changed.groupBy("report_date").agg(
        added(lambda side: F.when(F.col(side).isNotNull(), 1)).alias("d_rows"),
        *[added(lambda side, c=c: F.col(f"{side}.{c}")).cast(TOTAL).alias(f"d_{c}") for c in AMOUNT_COLUMNS],
        added(lambda side: F.col(f"{side}.camera").cast("int")).alias("d_camera"),
        added(lambda side: (~F.col(f"{side}.camera")).cast("int")).alias("d_non_camera"),
    )


def stateful_snapshot_kpis(spark: SparkSession, source_dir: str, store: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the KPI stream over the landed files until caught up; return the KPIs per report date."""
    rows = feed_stream(spark, source_dir, file_glob, max_files_per_trigger).select(
        "report_date", "seq", clean_key("summons_number").alias("summons_number"),
        *[parse_amount(c).alias(c) for c in AMOUNT_COLUMNS],
        clean_label("violation").isin(list(CAMERA_VIOLATIONS)).alias("camera"),
    )
    winners_path, changes_path = os.path.join(store, "kpi_winners"), os.path.join(store, "kpi_changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dates = batch_dates(batch)
        winners = read_stored(session, winners_path, WINNERS_SCHEMA).where(F.col("report_date").isin(dates))
        changed = new_winners(batch, winners.where(F.col("batch_id") < batch_id))
        write_partitioned(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), winners_path, ["report_date", "batch_id"])
        written = read_stored(session, winners_path, WINNERS_SCHEMA).where(F.col("report_date").isin(dates) & (F.col("batch_id") == batch_id))
        write_partitioned(kpi_changes(written).withColumn("batch_id", F.lit(batch_id).cast("long")), changes_path, ["batch_id"])

    run_stream(rows, os.path.join(store, "_checkpoints", "live_kpis"), apply)
    return kpis_from_changes(read_stored(spark, changes_path, CHANGES_SCHEMA))


def kpis_from_changes(changes: DataFrame) -> DataFrame:
    """Snapshot KPIs per report date as the sums of all stored changes."""
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(f"d_{c}"), F.lit(0)).cast(TOTAL)

    return changes.groupBy("report_date").agg(
        F.sum("d_rows").cast("long").alias("total_records_pulled"),
        total("amount_due").alias("total_open_amount_due"),
        total("fine_amount").alias("total_fine_amount"),
        total("penalty_amount").alias("total_penalty_amount"),
        total("interest_amount").alias("total_interest_amount"),
        total("payment_amount").alias("total_payment_amount"),
        F.sum("d_camera").cast("long").alias("total_camera_violations"),
        F.sum("d_non_camera").cast("long").alias("total_non_camera_parking_violations"),
    )
