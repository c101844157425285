"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citesnap.session import ensure_checkpoint_dir


# Shuffle files are of no use once the result is stored; without this they stay until the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_folder_of: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder, which driver and executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps start from the files, also when executors are lost."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.select("*").write.option("compression", "zstd").parquet(path)  # a new frame, as frames keep the setting they began with
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folder_of[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and nothing will read again, to free the shared folder."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folder_of.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def stored_in_buckets(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """As ``stored``, in buckets by ``key``: grouping and joining by it need no shuffle of these rows.

    Spark reads buckets through a table name only, so one exists for a moment; its files stay.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table, format="parquet")
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows
