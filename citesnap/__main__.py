"""Command line: run the daily job, the incremental stream, or one query.

    python -m citesnap daily --tables /data/tables --store /data/store [--date 2026-04-15] [--csv]
    python -m citesnap pull --url https://host/resource.json --store /data/store [--issue-start 2026-02-01] [--open-only]
    python -m citesnap payloads --files /data/payloads --store /data/store
    python -m citesnap incremental --landing /data/landing --tables /data/tables --store /data/store
    python -m citesnap query top_violation_types --tables /data/tables --out /data/out/top [--format csv]

On a cluster, ship the package (``--py-files citesnap.zip``) and submit this
file: ``spark-submit --py-files citesnap.zip citesnap/__main__.py daily ...``.
The tables folder holds ``violation_feed``, ``payload_pages``,
``run_metrics_log`` and ``alert_log_history`` as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from citesnap import jobs
from citesnap.operators.filters import RunFilters
from citesnap.plans import daily_run as dr
from citesnap.plans import pulled_runs
from citesnap.session import configure, ensure_checkpoint_dir
from citesnap.sources.api import CitationApiDataSource
from citesnap.sources.tables import read_alert_log, read_feed, read_run_log
from citesnap.streaming import incremental as inc


def available_queries() -> dict[str, object]:
    return {n[: -len("_job")]: f for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.endswith("_job")}


def add_filters(command: argparse.ArgumentParser) -> None:
    command.add_argument("--issue-start", type=dt.date.fromisoformat, help="first issue day that takes part")
    command.add_argument("--issue-end", type=dt.date.fromisoformat, help="last issue day that takes part")
    command.add_argument("--camera-only", action="store_true")
    command.add_argument("--open-only", action="store_true")


def pulled_rows(spark: SparkSession, args: argparse.Namespace, filters: RunFilters) -> DataFrame:
    """Records of the paged service, filtered there already where it can; ``seq`` is the order of arrival."""
    spark.dataSource.register(CitationApiDataSource)
    options = {
        "url": args.url, "paginate": True, "page_size": args.page_size, "partitions": args.partitions, "transport": args.transport,
        "app_token": args.app_token, "issue_start_date": filters.issue_start, "issue_end_date": filters.issue_end,
        "camera_only": filters.camera_only, "open_only": filters.open_only,
    }
    reader = spark.read.format("citation_api").options(**{k: str(v) for k, v in options.items() if v})
    return reader.load().withColumnRenamed("_seq", "seq").checkpoint()  # one request for each page, however often rows are read


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citesnap", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="run the daily job for one report date (default: the latest)")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--store", required=True)
    daily.add_argument("--date", type=dt.date.fromisoformat)
    daily.add_argument("--csv", action="store_true", help="also publish CSV copies")

    add_filters(daily)

    pull = sub.add_parser("pull", help="run the daily job from the paged service")
    pull.add_argument("--url", required=True)
    pull.add_argument("--store", required=True)
    pull.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today(), help="report date (default: today)")
    pull.add_argument("--page-size", type=int, default=50000)
    pull.add_argument("--partitions", type=int, default=4, help="pages requested at a time")
    pull.add_argument("--transport", help="module:function that answers requests (default: HTTP)")
    pull.add_argument("--app-token")
    add_filters(pull)

    payloads = sub.add_parser("payloads", help="run the daily job for every saved payload file")
    payloads.add_argument("--files", required=True, help="folder with report_date=<day>/ folders, each with a JSON array")
    payloads.add_argument("--store", required=True)
    add_filters(payloads)

    stream = sub.add_parser("incremental", help="land feed files and run each report date as it completes")
    stream.add_argument("--landing", required=True, help="folder where feed Parquet files land")
    stream.add_argument("--tables", required=True, help="folder with run_metrics_log and alert_log_history")
    stream.add_argument("--store", required=True)
    stream.add_argument("--max-files-per-trigger", type=int)

    query = sub.add_parser("query", help="run one query and write its result")
    query.add_argument("name", choices=sorted(available_queries()))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    if args.command in ("daily", "pull", "payloads"):  # a wrong range ends here, before anything is written
        filters = RunFilters(args.issue_start, args.issue_end, args.camera_only, args.open_only)
    # Batch jobs need no web UI; leaving it off opens no port on the submitting host.
    builder = SparkSession.builder.appName(f"citesnap-{args.command}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())

    if args.command == "daily":
        feed = read_feed(spark, args.tables)
        day = args.date or dr.latest_feed_date(feed)
        dr.run_dates(spark, feed, read_run_log(spark, args.tables), read_alert_log(spark, args.tables), args.store,
                     [day], csv_copies=args.csv, filters=filters)
        dr.summaries(spark, args.store).filter(f"report_date = DATE'{day.isoformat()}'").show(truncate=False)
    elif args.command == "pull":
        ensure_checkpoint_dir(spark)
        pulled_runs.run_day(spark, pulled_rows(spark, args, filters), args.date, args.store, filters=filters).show(truncate=False)
    elif args.command == "payloads":
        ensure_checkpoint_dir(spark)
        pulled_runs.run_payload_files(spark, args.files, None, None, args.store, filters=filters).show(1000, truncate=False)
    elif args.command == "incremental":
        out = inc.incremental_runs(spark, args.landing, args.store, read_run_log(spark, args.tables),
                                   read_alert_log(spark, args.tables),
                                   max_files_per_trigger=args.max_files_per_trigger)
        print(f"{out.count()} report dates run")
    else:
        result = available_queries()[args.name](spark, args.tables)
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
