"""The stored version table of citations, extended by each run without rewriting its history.

Each run writes one folder, ``merged_to=<report date>``, in one write:

* versions that ended in this run (``is_last=false``), which never change again;
* the last version of every citation listed so far (``is_last=true``), from which
  the next run goes on.

A run therefore reads the newest last versions and the snapshots that the table
lacks. A folder counts once its write has finished, so a run that stopped halfway
is repeated whole, and its folder replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from citesnap.operators.history import TRACKED, extend_versions
from citesnap.schemas import SNAPSHOT_SCHEMA
from citesnap.sinks.storage import finished_writes, read_stored

VERSION_COLUMNS = ["summons_number", "version", "valid_from", "valid_to"]
STORED_SCHEMA = StructType([
    SNAPSHOT_SCHEMA["summons_number"],
    StructField("version", LongType()), StructField("valid_from", DateType()), StructField("valid_to", DateType()),
    *[SNAPSHOT_SCHEMA[c] for c in TRACKED],
    StructField("merged_to", DateType()), StructField("is_last", BooleanType()),
])


def _merged_dates(spark: SparkSession, store: str) -> list[dt.date]:
    return [dt.date.fromisoformat(d) for d in finished_writes(spark, store, "merged_to")]


def merge_snapshots(snapshots: DataFrame, store: str, up_to: dt.date | None) -> None:
    """Merge the snapshots after the last merged date, up to ``up_to``, into the version table.

    Dates merged before change nothing, so a repeated run leaves the table as it
    is. Rows without a key have no versions. None (an empty feed) merges nothing.
    """
    spark = snapshots.sparkSession
    merged = _merged_dates(spark, store)
    if up_to is None or (merged and up_to <= merged[-1]):
        return
    fresh = snapshots.where(F.col("summons_number").isNotNull() & (F.col("report_date") <= F.lit(up_to)))
    last = read_stored(spark, store, STORED_SCHEMA).where("false")
    if merged:
        fresh = fresh.where(F.col("report_date") > F.lit(merged[-1]))
        last = read_stored(spark, store, STORED_SCHEMA).where(F.col("is_last") & (F.col("merged_to") == F.lit(merged[-1])))
    versions = extend_versions(last, fresh)
    is_last = F.col("version") == F.max("version").over(Window.partitionBy("summons_number"))
    (
        versions.select(*VERSION_COLUMNS, *TRACKED, is_last.alias("is_last"))
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("is_last")
        .parquet(f"{store}/merged_to={up_to}")
    )


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """The whole version table; ``is_current`` marks versions listed on the last merged date."""
    merged = _merged_dates(spark, store)
    newest = F.lit(merged[-1] if merged else None).cast("date")
    stored = read_stored(spark, store, STORED_SCHEMA)
    rows = stored.where(F.col("merged_to").isin(merged) & (~F.col("is_last") | (F.col("merged_to") == newest)))
    return rows.select(*VERSION_COLUMNS, (F.col("valid_to") == newest).alias("is_current"), *TRACKED)
