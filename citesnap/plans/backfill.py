"""Backfill: clean each complete paged pull and store its rows by issue day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citesnap.operators import cleaning as cl
from citesnap.schemas import SNAPSHOT_COLUMNS
from citesnap.sinks.storage import read_stored, write_partitioned

BACKFILL_COLUMNS = ["issue_day", "pull_id", *SNAPSHOT_COLUMNS]


def clean_pulls(records: DataFrame) -> DataFrame:
    """Each pull cleaned like one report date: arrival order is seq_in_pull, first row per key wins."""
    rows = cl.clean_rows(records, keep=("pull_id", "report_date", "seq_in_pull"))
    return cl.first_per_key(rows, group=("pull_id", "report_date"), order="seq_in_pull").drop("seq_in_pull")


def backfill_to_issue_days(records: DataFrame, path: str) -> None:
    """Apply pulls in (report_date, pull_id) order: each replaces the issue days it has rows on.

    The day's final rows are those of its last writing pull, so that pull is
    found per day first and a single write replaces each touched day once.
    Rows without an issue date are not stored.
    """
    snap = clean_pulls(records).filter(F.col("issue_date").isNotNull()).withColumn("issue_day", F.to_date("issue_date"))
    last = snap.groupBy("issue_day").agg(F.max(F.struct("report_date", "pull_id")).alias("_w")).select(
        "issue_day", F.col("_w.report_date").alias("report_date"), F.col("_w.pull_id").alias("pull_id")
    )
    rows = snap.join(F.broadcast(last), ["issue_day", "report_date", "pull_id"], "left_semi")
    write_partitioned(rows.select(*BACKFILL_COLUMNS), path, ["issue_day"])


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path).select(*BACKFILL_COLUMNS)
