"""Restate a store of daily runs after the list of camera labels has changed.

Which citations are camera violations is stored with every snapshot, counted in the run
history and scored there. All three follow from the stored snapshots, so the raw feed is
not read again. Only report dates that hold a citation with a changed label are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citesnap.operators import anomalies as an
from citesnap.plans.daily_run import HISTORY_SCHEMA, table
from citesnap.plans.store import read_snapshots, store_snapshots
from citesnap.session import ensure_checkpoint_dir
from citesnap.sinks.storage import read_stored, write_table


def store_history(history: DataFrame, store: str) -> None:
    """Replace the run history and the anomalies that follow from it."""
    write_table(history.select(*HISTORY_SCHEMA.fieldNames()), table(store, "run_history"))
    stored = read_stored(history.sparkSession, table(store, "run_history"), HISTORY_SCHEMA)
    write_table(an.metric_anomalies(an.metric_baselines(stored)), table(store, "metric_anomalies"))


def _camera_history(spark: SparkSession, store: str, prefix: str) -> DataFrame:
    """Camera rows and their severity by report date, as the store has them now."""
    history = read_stored(spark, table(store, "run_history"), HISTORY_SCHEMA)
    severity = read_stored(spark, table(store, "metric_anomalies")).filter("metric = 'camera_records'").select("report_date", "severity")
    return history.join(severity, "report_date", "left").select(
        "report_date", "origin", F.col("camera_records").alias(f"{prefix}_camera_records"), F.col("severity").alias(f"{prefix}_severity"))


def restate_camera_labels(spark: SparkSession, store: str, camera_labels: Iterable[str]) -> DataFrame:
    """Apply ``camera_labels`` to all stored runs; one row per report date of the history, before and after.

    Dates that came with an older run log have no snapshot and keep their numbers, though the
    new counts can change how they are scored. Doing it again changes nothing.
    """
    ensure_checkpoint_dir(spark)
    before = _camera_history(spark, store, "old").checkpoint()
    path = table(store, "snapshots")
    snapshots = read_snapshots(spark, path)
    is_camera = F.col("violation").isin(list(camera_labels))
    # One date per run at most.
    changed = [r[0] for r in snapshots.filter(is_camera != F.col("is_camera_violation")).select("report_date").distinct().collect()]
    if changed:
        restated = snapshots.filter(F.col("report_date").isin(changed)).withColumn("is_camera_violation", is_camera)
        store_snapshots(restated, path)

    history = read_stored(spark, table(store, "run_history"), HISTORY_SCHEMA).checkpoint()
    counts = read_snapshots(spark, path).groupBy("report_date").agg(F.count_if("is_camera_violation").alias("restated"))
    restated = F.when(F.col("origin") == "feed", F.col("restated"))
    store_history(history.join(counts, "report_date", "left").withColumn("camera_records", F.coalesce(restated, "camera_records")), store)
    return before.join(_camera_history(spark, store, "new").drop("origin"), "report_date").select(
        "report_date", "origin", "old_camera_records", "new_camera_records", "old_severity", "new_severity")


# Reference SQL (DuckDB, over views named violation_feed and run_metrics_log) for the tests: one more camera label.

def _more_labels(sql: str) -> str:
    return sql.replace("'BUS LANE VIOLATION')", "'BUS LANE VIOLATION', 'MOBILE BUS LANE VIOLATION')")


CAMERA_RULE_RESTATEMENT_SQL = f"""WITH old AS ({an.UPSERT_RUN_METRICS_SQL}), new AS ({_more_labels(an.UPSERT_RUN_METRICS_SQL)}),
old_found AS (SELECT * FROM ({an.METRIC_ANOMALIES_SQL}) WHERE metric = 'camera_records'),
new_found AS (SELECT * FROM ({_more_labels(an.METRIC_ANOMALIES_SQL)}) WHERE metric = 'camera_records')
SELECT old.report_date, old.origin, old.camera_records AS old_camera_records, new.camera_records AS new_camera_records,
  old_found.severity AS old_severity, new_found.severity AS new_severity
FROM old JOIN new USING (report_date) LEFT JOIN old_found USING (report_date) LEFT JOIN new_found USING (report_date)"""
