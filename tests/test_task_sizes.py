"""The rows of one task must not grow with the table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from citesnap.operators import diff
from citesnap.session import configure


def test_shuffles_of_more_rows_have_more_partitions(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        rows = spark.range(1_000_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
        tasks = rows.groupBy("text").agg(F.min("id")).select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset(size)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_task_reads_and_fetches_little_at_a_time(spark, scratch_dir):
    configure(spark)
    with open(f"{scratch_dir}/rows.txt", "w", encoding="utf-8") as file:
        file.writelines(f"{i:>999}\n" for i in range(70_000))
    settings = {"spark.sql.files.minPartitionNum": "1", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}  # sizes alone decide
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() >= 3
        rows = spark.range(1_000_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
        assert rows.groupBy("text").agg(F.min("id")).select(F.spark_partition_id()).distinct().count() >= 3
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_comparing_keys_holds_no_table_of_them(spark):
    rows = spark.createDataFrame([(dt.date(2026, 3, d), k, d) for d, k in ((2, "a"), (2, "b"), (3, "a"), (5, "a"), (5, "b"), (6, "b"))],
                                 "report_date date, summons_number string, amount_due int")
    presence = diff.key_presence(rows, diff.previous_snapshot_dates(rows).checkpoint())
    assert "HashAggregate" not in presence._jdf.queryExecution().executedPlan().toString()
    assert {(r[0].day, *r[1:]) for r in presence.collect()} == {
        (2, "a", True, False, 2, None), (2, "b", True, False, 2, None), (3, "a", True, True, 3, 2), (3, "b", False, True, None, 2),
        (5, "a", True, True, 5, 3), (5, "b", True, False, 5, None), (6, "a", False, True, None, 5), (6, "b", True, True, 6, 5)}
    changed = [(r[0].day, *r[1:]) for r in diff.amount_changed_keys(presence).collect()]
    assert sorted(changed) == [(3, "a", 2, 3, 1), (5, "a", 3, 5, 2), (6, "b", 5, 6, 1)]
