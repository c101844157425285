"""Runs after every landing, with a ledger of what each run reported.

A landing holds the rows of one calendar day of ``landed_at``. Once a later report date
has rows, a report date is complete and runs. Late rows reopen their date: it runs again, and
every later date with it, as each is compared with the one before. Landed rows are kept by
landing day, so the state after any landing can be read back: all runs that are due are reported in one
pass, as if each had run right after its landing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citesnap.operators import cleaning as cl
from citesnap.operators import diff as compare
from citesnap.plans import daily_run as dr
from citesnap.schemas import AMOUNT_COLUMNS, FEED_SCHEMA
from citesnap.session import ensure_checkpoint_dir
from citesnap.sinks.storage import read_stored, write_partitioned
from citesnap.streaming.landing import feed_stream, run_stream

LANDED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("landing_day", T.DateType())])
DONE_SCHEMA = T.StructType([T.StructField("landing_day", T.DateType()), T.StructField("runs", T.LongType())])
SUMMARY_COLUMNS_IN = [*AMOUNT_COLUMNS, "is_camera_violation", "issue_date"]
LANDINGS_TOGETHER = 8
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"  # delete shuffled rows once a write has ended
AS_OF = "struct<landing_day:date,day:date>"


def land_by_day(batch: DataFrame, landed: str, newest_done: dt.date | None) -> None:
    """Append rows that haven't landed yet; those of a landing that has already been run join the next one."""
    day = F.to_date("landed_at")
    if newest_done:
        day = F.greatest(day, F.lit(newest_done + dt.timedelta(days=1)))
    rows = batch.dropDuplicates(["report_date", "seq"]).withColumn("landing_day", day)
    known = read_stored(batch.sparkSession, landed, LANDED_SCHEMA).select("report_date", "seq")
    rows.join(known, ["report_date", "seq"], "left_anti").write.mode("append").partitionBy("landing_day").parquet(landed)


def due_runs(landings: dict[dt.date, set[dt.date]], done: set[dt.date], runs: Counter, input_ended: bool) -> list[tuple]:
    """(landing day, report date, previous report date, run number) of every run that is due, in order.

    ``landings`` has the report dates of each landing's rows, ``runs`` how often each date has run. The newest
    landing waits until a later one shows that it is whole, or the input ends; then every date is complete.
    """
    due, known = [], set()
    newest = max(landings, default=None)
    for landing in sorted(landings):
        known |= landings[landing]
        if landing in done or (landing == newest and not input_ended):
            continue
        dates = sorted(known)
        complete = dates if landing == newest else dates[:-1]
        reopened = [d for d in complete if d in landings[landing] or not runs[d]]
        for at, day in enumerate(complete):
            if reopened and day >= reopened[0]:
                runs[day] += 1
                due.append((landing, day, dates[at - 1] if at else None, runs[day]))
    return due


def reported(landed: DataFrame, due: list[tuple]) -> DataFrame:
    """The run summary of each run, over the rows that had landed by then."""
    spark = landed.sparkSession
    pairs = spark.createDataFrame(
        [((at, day), (at, previous) if previous else None, number) for at, day, previous, number in due],
        f"report_date {AS_OF}, previous_report_date {AS_OF}, run_number long")
    snapshots = pairs.select("report_date").union(pairs.select("previous_report_date").dropna()).distinct()
    wanted = snapshots.select(F.col("report_date").alias("as_of"))  # a few rows for each landing
    fields = sorted({cl.SOURCE_FIELD[c] for c in ["summons_number", *SUMMARY_COLUMNS_IN]})
    rows = landed.select("report_date", "landing_day", "seq", *fields).join(
        F.broadcast(wanted), (F.col("report_date") == F.col("as_of.day")) & (F.col("landing_day") <= F.col("as_of.landing_day")))
    snaps = cl.snapshots(rows.drop("report_date").withColumnRenamed("as_of", "report_date"), columns=SUMMARY_COLUMNS_IN)
    summary = compare.run_summary_one_pass(snaps, pairs.drop("run_number"))
    runs = summary.join(F.broadcast(pairs.select("report_date", "run_number")), "report_date")
    return runs.select("report_date.landing_day", "run_number", F.col("report_date.day").alias("report_date"),
                       *[c for c in summary.columns if c != "report_date"])


def _write_ledger(landed: DataFrame, due: list[tuple], ledger: str) -> None:
    """Report the runs of a few landings at a time.

    A snapshot is built for every state of a date, so the shuffled rows of all
    landings together are many times the feed; those of a few are deleted before the next.
    """
    conf = landed.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    days = sorted({landing for landing, *_ in due})
    conf.set(FREE_SHUFFLES, "true")
    try:
        for at in range(0, len(days), LANDINGS_TOGETHER):
            some = days[at : at + LANDINGS_TOGETHER]
            write_partitioned(reported(landed, [run for run in due if run[0] in some]), ledger, ["landing_day"])
    finally:
        conf.set(FREE_SHUFFLES, before)


def runs_per_landing(spark: SparkSession, source: str, store: str, run_log: DataFrame | None = None,
                     existing_alerts: DataFrame | None = None, input_ended: bool = True) -> DataFrame:
    """Land what is new in ``source``, run every date that is due, and return the ledger of all runs.

    A stop at any point is safe: files are tracked by the stream's checkpoint, landed rows are never landed
    twice, a landing's ledger rows replace each other, and a landing counts as done only after the
    outputs of its dates are stored.
    """
    ensure_checkpoint_dir(spark)
    landed, ledger, progress = (os.path.join(store, name) for name in ("landed_by_day", "run_ledger", "landings_done"))
    done = {r["landing_day"] for r in read_stored(spark, progress, DONE_SCHEMA).collect()}
    run_stream(feed_stream(spark, source), os.path.join(store, "_checkpoints", "landings"),
               lambda batch, _: land_by_day(batch, landed, max(done, default=None)), read_once=True)

    rows = read_stored(spark, landed, LANDED_SCHEMA)
    landings: dict[dt.date, set[dt.date]] = {}
    for row in rows.select("landing_day", "report_date").distinct().collect():  # a few report dates for each landing
        landings.setdefault(row["landing_day"], set()).add(row["report_date"])
    earlier = read_stored(spark, ledger, T.StructType.fromDDL("report_date date, landing_day date")).filter(F.col("landing_day").isin(list(done)))
    runs = Counter(r["report_date"] for r in earlier.collect())
    due = due_runs(landings, done, runs, input_ended)
    if due:
        last = max(landing for landing, *_ in due)
        _write_ledger(rows, due, ledger)
        dr.run_dates(spark, rows.filter(F.col("landing_day") <= F.lit(last)).drop("landing_day"), run_log, existing_alerts, store,
                     sorted({day for _, day, *_ in due}))
    counts = Counter(landing for landing, *_ in due)
    finished = [d for d in landings if d not in done and (input_ended or d < max(landings))]
    if finished:
        write_partitioned(spark.createDataFrame([(d, counts[d]) for d in finished], DONE_SCHEMA), progress, ["landing_day"])
    return spark.read.parquet(ledger) if runs else reported(rows, [])
