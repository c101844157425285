"""Run the daily job once per newly completed report date while the feed lands.

A report date is complete once rows of a later report date have landed, or
when the input ends. Completed dates are run oldest first (in one
vectorised pass per micro-batch, see :func:`citesnap.plans.daily_run.run_dates`).
A row landing for a date already run reopens it: the date is marked as not run
before its row lands, so it runs again when it is complete or the input ends, also
after a stop; every later run date follows, replacing its outputs. Progress (the run dates)
is a table partitioned by report date, and the stream checkpoint records
the landed files, so a stop at any point resumes without loss or repeats.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citesnap.plans import daily_run as dr
from citesnap.sinks.storage import read_stored, write_partitioned
from citesnap.streaming.landing import batch_dates, feed_stream, land_batch, read_landed, run_stream

PROGRESS_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("ran", T.BooleanType())])


def _processed(spark: SparkSession, path: str) -> set[dt.date]:
    return {r[0] for r in read_stored(spark, path, PROGRESS_SCHEMA).filter("ran").select("report_date").collect()}


def _landed_dates(spark: SparkSession, landed: str) -> list[dt.date]:
    return sorted(r[0] for r in read_landed(spark, landed).select("report_date").distinct().collect())


def _dates_to_run(landed_dates: list[dt.date], processed: set[dt.date], touched: list[dt.date],
                  input_ended: bool) -> list[dt.date]:
    """Completed dates not yet run, plus every run date from the earliest reopened one on.

    A date is reopened when a row lands for it after it ran, or when it is
    new but earlier than a date that already ran: that later date was
    compared with the wrong previous snapshot and must run again.
    """
    if not landed_dates:
        return []
    complete = landed_dates if input_ended else [d for d in landed_dates if d < landed_dates[-1]]
    todo = {d for d in complete if d not in processed}
    reopened = [d for d in touched if d in processed]
    if processed:
        reopened += [d for d in todo if d < max(processed)]
    if reopened:
        first = min(reopened)
        todo |= {d for d in complete if d >= first}
    return sorted(todo)


def incremental_runs(spark: SparkSession, source_dir: str, store: str, run_log: DataFrame,
                     existing_alerts: DataFrame, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the feed and run every completed report date; returns the run summaries."""
    landed = os.path.join(store, "landed")
    progress = os.path.join(store, "progress")

    def run(dates: list[dt.date]) -> None:
        if not dates:
            return
        dr.run_dates(spark, read_landed(spark, landed), run_log, existing_alerts, store, dates, stored_is_current=True,
                     rows_by_date=True)
        done = spark.createDataFrame([(d, True) for d in dates], PROGRESS_SCHEMA)
        write_partitioned(done, progress, ["report_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = batch_dates(batch)
        reopened = sorted(_processed(spark, progress).intersection(touched))
        if reopened:
            write_partitioned(spark.createDataFrame([(d, False) for d in reopened], PROGRESS_SCHEMA), progress, ["report_date"])
        land_batch(batch, landed, touched)
        run(_dates_to_run(_landed_dates(spark, landed), _processed(spark, progress), touched, input_ended=False))

    run_stream(feed_stream(spark, source_dir, file_glob, max_files_per_trigger),
               os.path.join(store, "_checkpoints", "runs"), handle, read_once=True)
    # The input has ended: the last landed date is complete too.
    run(_dates_to_run(_landed_dates(spark, landed), _processed(spark, progress), [], input_ended=True))
    return dr.summaries(spark, store)
