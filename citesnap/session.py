"""Session settings the jobs rely on, and where jobs keep their stored tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins and coalesces shuffle
# partitions at run time; skew-join splitting covers a hot key on a join;
# rebalanced writes split an oversized partition value. Shuffles begin with many
# partitions, which AQE joins as far as they are small, so that the rows of one task
# don't grow with the table. A task sorts the rows it reads or fetches in memory, where
# they take up to 20 times the space of their files, so both kinds of input are a quarter
# of Spark's default size. Timestamps are
# TIMESTAMP_NTZ throughout, so results do not depend on the time zone; UTC
# only fixes how run times are rendered. Partition-overwrite behaviour is set
# on each write, not on the session, so other writes keep their semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}

OUTPUT_ROOT_CONF = "citesnap.output.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need (session-level, safe to repeat)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``citesnap.output.root`` if set, else the SQL warehouse folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one job run's stored tables."""
    return os.path.join(output_root(spark), "citesnap", f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's checkpoint folder; only when none is set, place one under the output root."""
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    path = os.path.join(output_root(spark), "citesnap", "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return path
