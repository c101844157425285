"""Table writes with the replacement semantics the daily job needs.

* Partitioned writes use dynamic partition overwrite: a write replaces
  exactly the partitions it has rows for and leaves the others alone, so a
  rerun of one date never duplicates and never touches other dates.
* Before a partitioned write the rows are rebalanced on the partition column;
  adaptive execution splits an oversized partition value across several
  tasks and files instead of funnelling it through one task.
* Append-only logs add only rows whose identity is not yet stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                      options: dict[str, str] | None = None, rebalance: bool = True) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; other partitions stay.

    Without ``rebalance`` each task writes the rows that it has, for rows read from a table partitioned alike.
    """
    opts = {"header": "true", **(options or {})} if fmt == "csv" else (options or {})
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**opts)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def empty_partitions(df: DataFrame, path: str, column: str, values: Sequence[object], fmt: str = "parquet") -> None:
    """Replace the partitions of ``values`` by empty ones; ``df`` gives the table's columns.

    A dynamic overwrite leaves partitions alone that it has no rows for, so a
    rerun that finds nothing must say so.
    """
    for value in values:
        df.drop(column).limit(0).write.mode("overwrite").format(fmt).save(f"{path}/{column}={value}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` (an empty frame still writes its schema).

    CSV copies carry a header row, so readers get the column names.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table; a table never written reads as empty (with ``schema``)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) or schema is None:
            raise
        return spark.createDataFrame([], schema)


def finished_writes(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` whose partition folder under ``path`` was written to its end, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getName().split("=", 1)[1] for mark in found or [])


def append_new(df: DataFrame, path: str, identity: Sequence[str], schema: StructType, fmt: str = "parquet") -> None:
    """Append rows of ``df`` whose ``identity`` columns are not yet in the table.

    Stored rows are never rewritten; replaying the same rows appends nothing.
    Appending to a table the same plan reads is safe: the listing of the
    stored files is fixed before the new files are committed.
    """
    spark = df.sparkSession
    stored = read_stored(spark, path, schema, fmt)
    cols = schema.fieldNames()
    fresh = df.select(*cols).dropDuplicates(list(identity)).join(
        stored.select(*identity).distinct(), list(identity), "left_anti"
    )
    fresh.write.mode("append").format(fmt).save(path)


def run_concurrently(tasks: Sequence[Callable[[], None]], workers: int = 4) -> None:
    """Run independent write jobs from several driver threads so Spark can overlap them.

    Each task is a zero-argument function that triggers one or more Spark
    jobs. The first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(t) for t in tasks]
    for f in futures:
        f.result()
