"""Command-line interface: ``python -m reelhouse <command>``."""

from __future__ import annotations

import datetime as dt
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.feed import Feed
from reelhouse.functions.readings import ISO_DATE
from reelhouse.jobs import JOBS, JOBS_BY_TOPIC, get_job_description, writes_files
from reelhouse.plans.daily_run import daily_run
from reelhouse.plans.ingest import ingest
from reelhouse.plans.load import load_latest
from reelhouse.plans.refine import refine
from reelhouse.session import DEFAULT_MEMORY, build_session
from reelhouse.sources.csv_files import CSV_FILES
from reelhouse.sources.database import Database
from reelhouse.sources.lake import Lake
from reelhouse.sources.warehouse import Warehouse, open_warehouse, count_table_rows
from reelhouse.storage import temporary_staging
from reelhouse.streaming.gold import start_gold_load
from reelhouse.streaming.monitor import start_validation_monitor
from reelhouse.streaming.raw import start_raw_ingest
from reelhouse.streaming.revenue import start_revenue_by_language
from reelhouse.streaming.silver import start_silver_refine

STREAMS = {
    "raw": start_raw_ingest,
    "monitor": start_validation_monitor,
    "silver": start_silver_refine,
    "gold": start_gold_load,
    "revenue": start_revenue_by_language,
}


def _resolve_warehouse_path(spark: SparkSession, options: Namespace) -> str:
    return options.warehouse or Lake(spark, options.lake).warehouse


def _build_feed(options: Namespace) -> Feed:
    return Feed(
        tuple(options.date_format or [ISO_DATE]),
        tuple(options.missing or ()),
        options.strict_adult,
    )


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Ingest, refine and load all deliveries."""
    file_args = options.run_ts, options.since, options.pattern
    database = Database.configured(spark) if options.database else None
    state = daily_run(
        spark,
        options.input,
        options.lake,
        options.warehouse,
        *file_args,
        _build_feed(options),
        database,
    )
    count_table_rows(state).orderBy("table_name").show(truncate=False)


def _run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate delivered CSV files and snapshot them in the raw layer."""
    file_args = options.run_ts, options.since, options.pattern
    print(
        ingest(
            spark, options.input, options.lake, *file_args, _build_feed(options)
        ).message
    )


def _run_refine(spark: SparkSession, options: Namespace) -> None:
    """Build silver snapshots from daily raw data and profile the last snapshot."""
    snapshots_df = refine(spark, options.lake, options.day, feed=_build_feed(options))
    snapshots_df.groupBy("snapshot_date").count().orderBy("snapshot_date").show()


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Merge the latest silver snapshot into the warehouse."""
    state = load_latest(
        spark,
        Lake(spark, options.lake).silver.folder,
        _resolve_warehouse_path(spark, options),
    )
    count_table_rows(state).orderBy("table_name").show(truncate=False)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact pending streaming updates and list unused warehouse folders."""
    Lake(spark, options.lake).silver.fold_arrivals()
    warehouse = Warehouse(spark, _resolve_warehouse_path(spark, options))
    warehouse.compact(max_update_share=0)
    for folder in warehouse.unused_folders(options.keep_versions):
        print(folder)


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a report, check or export by name."""
    job_kwargs = {"output": options.output} if options.output else {}
    with temporary_staging(spark):
        _save_or_show(JOBS[options.name](spark, options.data, **job_kwargs), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Query the warehouse tables with Spark SQL."""
    open_warehouse(spark, options.data).register_views()
    _save_or_show(spark.sql(options.statement), options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run one layer as a streaming query."""
    kwargs = (
        {"warehouse_folder": options.warehouse} if options.name == "revenue" else {}
    )
    start_fn = STREAMS[options.name]
    start_fn(
        spark,
        options.input,
        options.output,
        options.progress,
        every=options.every,
        **kwargs,
    ).awaitTermination()


def _list_jobs() -> None:
    width = max(map(len, JOBS))
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(f"{topic}:")
        for name, job in jobs.items():
            print(f"  {name:{width}}  {get_job_description(job)}")


def _build_parser() -> ArgumentParser:
    source = ArgumentParser(add_help=False)
    source.add_argument("--input", required=True, help="folder of delivered CSV files")
    source.add_argument(
        "--pattern",
        default=CSV_FILES,
        help="names of the files to take (default: %(default)s)",
    )
    source.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        help="skip files delivered before this day",
    )
    source.add_argument(
        "--run-ts",
        type=dt.datetime.fromisoformat,
        help="time of the files whose path states none",
    )

    feed = ArgumentParser(add_help=False)
    feed.add_argument(
        "--date-format",
        action="append",
        help=f"a date pattern; may be repeated (default: {ISO_DATE})",
    )
    feed.add_argument(
        "--missing",
        action="append",
        help="one more text that means no value; may be repeated",
    )
    feed.add_argument(
        "--strict-adult",
        action="store_true",
        help="refuse a day with an adult value that is no flag",
    )

    lake = ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="folder that holds the layers")

    warehouse = ArgumentParser(add_help=False, parents=[lake])
    warehouse.add_argument(
        "--warehouse", help="folder of the warehouse (default: in the lake)"
    )

    query = ArgumentParser(add_help=False)
    query.add_argument(
        "--data", required=True, help="a lake, or a folder of <table>.parquet extracts"
    )
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to print otherwise (default: %(default)s)",
    )

    parser = ArgumentParser(
        "reelhouse",
        description="From delivered CSV files to a queryable movie warehouse.",
    )
    parser.add_argument(
        "--memory",
        default=DEFAULT_MEMORY,
        help="heap for a local run (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, source, warehouse, feed).add_argument(
        "--database",
        action="store_true",
        help="also keep the configured SQL database up to date",
    )
    add_command("ingest", _run_ingest, source, lake, feed)
    add_command("refine", _run_refine, lake, feed).add_argument(
        "--day",
        type=dt.date.fromisoformat,
        action="append",
        help="may be repeated (default: the latest day)",
    )
    add_command("load", _run_load, warehouse)
    add_command("compact", _run_compact, warehouse).add_argument(
        "--keep-versions",
        type=int,
        default=7,
        help="publications that must stay readable (default: %(default)s)",
    )
    add_command("sql", _run_sql, query).add_argument("statement")
    subparsers.add_parser("jobs", help="List the reports, checks and exports.")

    job = add_command("job", _run_job, query)
    job.add_argument("name", help="see the jobs command")
    job.add_argument(
        "--output",
        help="lake or folder for the files that the job writes (default: scratch space)",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--input", required=True, help="folder to watch")
    stream.add_argument(
        "--output",
        required=True,
        help="the lake for raw and silver, otherwise a folder of tables",
    )
    stream.add_argument(
        "--progress",
        required=True,
        help="folder in which the stream saves how far it is",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up, stop)",
    )
    stream.add_argument(
        "--warehouse",
        help="for revenue: the warehouse whose fact gives the opening totals",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Failed data quality rules are warnings and still exit with 0."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        _list_jobs()
        return 0
    if options.command == "job" and options.name not in JOBS:
        parser.error(f"no job is called {options.name}; see the jobs command")
    if (
        options.command == "job"
        and options.output
        and not writes_files(JOBS[options.name])
    ):
        parser.error(f"{options.name} writes no files; use --save to keep its result")
    if (
        options.command == "stream"
        and options.name == "revenue"
        and not options.warehouse
    ):
        parser.error("the revenue stream needs --warehouse")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelhouse").setLevel(logging.INFO)
    spark = build_session(f"reelhouse {options.command}", memory=options.memory)
    try:
        options.action(spark, options)
    except FileNotFoundError as error:
        print(f"reelhouse: {error}", file=sys.stderr)
        return 1
    return 0
