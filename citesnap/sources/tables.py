"""Reading the input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citesnap.schemas import ALERT_LOG_SCHEMA, FEED_SCHEMA, PAGES_SCHEMA, RUN_LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet scan with a declared schema; column pruning and filter pushdown still apply."""
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "violation_feed"), FEED_SCHEMA)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "payload_pages"), PAGES_SCHEMA)


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "run_metrics_log"), RUN_LOG_SCHEMA)


def read_alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "alert_log_history"), ALERT_LOG_SCHEMA)


def read_published(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a published table; a table that was never written reads as empty with its schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    try:
        df = reader.format(fmt).load(path)
        df.schema  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
