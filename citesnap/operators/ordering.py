"""Ordered selections: top N per group and gap-free positions over a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citesnap.session import ensure_checkpoint_dir


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "position", salt_buckets: int = 0) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them 1..n.

    The filter on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``n`` rows per group.
    With ``salt_buckets`` > 0 a second, salted round first reduces each group
    inside ``salt_buckets`` tasks, so a group holding a large share of all
    rows is never gathered whole by one task. ``order`` must be a total order
    for the result to be deterministic.
    """
    cols = df.columns
    if salt_buckets > 0:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salt_buckets))
        salted = df.withColumn("_salt", salt)
        w_salt = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = salted.withColumn("_rn", F.row_number().over(w_salt)).filter(F.col("_rn") <= n).select(*cols)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("long")).filter(F.col(position) <= n)


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n in a total ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted, then materialised with a
    reliable checkpoint so that the per-partition counts and the rows come
    from the same data. Each partition's offset is the sum of the counts of
    the partitions before it; that table has one row per partition, so its
    broadcast is bounded by the partition count, not by the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # Row index inside its partition: the low 33 bits of the monotonically increasing id.
    in_part = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_offset") + in_part + F.lit(1)).cast("long"))
        .drop("_part", "_row", "_offset")
    )
