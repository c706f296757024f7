"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.catalog import QUERIES
from duebook.plans.audit import AuditLog
from duebook.plans.end_to_end import run_rating_pipeline
from duebook.plans.flatten import flatten_feed
from duebook.plans.ingest import IngestError, ingest_feeds, build_ingest_report
from duebook.plans.landing import exclude_invalid_files
from duebook.plans.manifest import read_manifests
from duebook.plans.publishing import publish_tables
from duebook.plans.upkeep import TARGET_FILE_BYTES, compact_landing, withdraw_files
from duebook.rating.mart import get_mart_table
from duebook.session import build_session
from duebook.sources.feeds import FEEDS, route_to_feeds
from duebook.sources.tables import create_df_from_rows, read_table, read_tables
from duebook.sources.warehouse import Warehouse
from duebook.streaming.jobs import STREAMS
from duebook.streaming.landing import run_landing

Arguments = argparse.Namespace

_FEED_TYPES = [feed.feed_type for feed in FEEDS]
_OUTPUT_OPTIONS = ("output", "format", "option", "append")
_OPTIONS = {
    "stage": {"required": True, "help": "folder with the staged JSON files"},
    "source": {
        "required": True,
        "help": "folder with the source tables, or catalog:DATABASE",
    },
    "target": {"required": True, "help": "folder for the tables that the job writes"},
    "feeds": {"nargs": "+", "choices": _FEED_TYPES, "default": _FEED_TYPES},
    "strict": {
        "action": "store_true",
        "help": "fail on malformed lines; don't quarantine them",
    },
    "whole-files": {
        "action": "store_true",
        "help": "each file is one JSON value, on any lines",
    },
    "files": {"nargs": "+", "required": True, "help": "paths below the stage"},
    "file-mib": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "size of the new files",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "serve only requests from this day on",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "serve only requests before this day",
    },
    "keep": {
        "type": int,
        "default": 1,
        "help": "earlier versions to spare for running readers",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "view": {"help": "catalog view to point at the new mart"},
    "output": {
        "help": "new folder for the result; without a destination, some rows are shown"
    },
    "format": {
        "help": "any Spark format for the result, such as csv or jdbc; default: parquet"
    },
    "option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "option of that format; may be repeated",
    },
    "append": {
        "action": "store_true",
        "help": "add to a destination that exists already",
    },
}


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Discover new staged files, load them into the landing tables and audit the run."""
    options = {"strict": args.strict, "whole_files": args.whole_files}
    for run in ingest_feeds(
        Warehouse(spark, args.target), args.stage, args.feeds, **options
    ):
        print(f"{run.description}, {run.lines.quarantined} lines quarantined")


def set_aside(spark: SparkSession, args: Arguments) -> None:
    """Exclude invalid files that block a load, so that the next run loads the rest."""
    warehouse = Warehouse(spark, args.target)
    excluded_count = exclude_invalid_files(
        warehouse, args.stage, args.feeds, whole_files=args.whole_files
    )
    print(f"{excluded_count} files set aside")


def flatten(spark: SparkSession, args: Arguments) -> None:
    """Flatten newly landed JSON into each feed's typed table."""
    for feed in args.feeds:
        print(f"{feed}: {flatten_feed(Warehouse(spark, args.target), feed)} records")


def status(spark: SparkSession, args: Arguments) -> None:
    """Show the latest ingestion runs with their audited counts."""
    runs_df = build_ingest_report(Warehouse(spark, args.target), args.feeds)
    runs_df.orderBy("run_no", "feed_type", ascending=[False, True]).show(truncate=False)


def manifest(spark: SparkSession, args: Arguments) -> None:
    """Show the files in each feed's manifest and whether they have been flattened."""
    _output_result(read_manifests(Warehouse(spark, args.target), args.feeds), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Register the landing tables, manifests, audit log and raw invoices in the catalog."""
    print(*publish_tables(Warehouse(spark, args.target), args.feeds), sep="\n")


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the landing tables and print the replaced directories to delete."""
    for directory in compact_landing(
        Warehouse(spark, args.target), args.feeds, args.file_mib << 20
    ):
        print(directory.path)


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Remove wrongly delivered files from the feed tables and exclude them from future loads."""
    paths_df = create_df_from_rows(
        spark, {"file_path": "string"}, [{"file_path": path} for path in args.files]
    )
    files_df = route_to_feeds(paths_df, "file_path")
    for feed, removed_count in withdraw_files(
        Warehouse(spark, args.target), files_df, args.feeds
    ).items():
        print(f"{feed}: {removed_count} rows removed")


def rate_files(spark: SparkSession, args: Arguments) -> None:
    """Build the rating mart from staged customer and payment files."""
    warehouse = Warehouse(spark, args.target)
    agency_ratings_df = read_table(spark, args.source, "agency_rating")
    mart_df = run_rating_pipeline(warehouse, args.stage, agency_ratings_df, args.view)
    print(f"{mart_df.count()} rows in {get_mart_table(warehouse).current().path}")


def audit(spark: SparkSession, args: Arguments) -> None:
    """Append one row to the audit log for each audit request."""
    requests_df, runs_df = read_tables(spark, args.source, "audit_requests", "job_runs")
    if args.since:
        requests_df = requests_df.filter(col("requested_at") >= args.since)
    if args.before:
        requests_df = requests_df.filter(col("requested_at") < args.before)
    print(
        f"{AuditLog(Warehouse(spark, args.target)).serve(requests_df, runs_df)} audit rows appended"
    )


def superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories of old table versions and replaced loads that can be deleted."""
    for version in Warehouse(spark, args.target).superseded(args.keep):
        print(version.path)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Stream staged files into the landing tables."""
    run_landing(Warehouse(spark, args.target), args.stage, args.feeds, every=args.every)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as Parquet files arrive in the source table directories."""
    STREAMS[args.name](
        Warehouse(spark, args.target), args.source, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a job or report on the source tables."""
    query_fn = QUERIES[args.name]
    options = {
        param.name: getattr(args, param.name)
        for param in _get_query_parameters(query_fn)
    }
    _output_result(query_fn(spark, args.source, **options), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each query's keyword-only parameters become its CLI options."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Accounts receivable on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        handler: Callable[..., None], *options: str
    ) -> argparse.ArgumentParser:
        command_parser = _add_subcommand(
            subparsers, handler.__name__.replace("_", "-"), handler, *options
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    add_command(ingest, "stage", "target", "feeds", "strict", "whole-files")
    add_command(set_aside, "stage", "target", "feeds", "whole-files")
    add_command(flatten, "target", "feeds")
    add_command(status, "target", "feeds")
    add_command(manifest, "target", "feeds", *_OUTPUT_OPTIONS)
    add_command(publish, "target", "feeds")
    add_command(compact, "target", "feeds", "file-mib")
    add_command(withdraw, "target", "feeds", "files")
    add_command(rate_files, "stage", "source", "target", "view")
    add_command(audit, "source", "target", "since", "before")
    add_command(superseded, "target", "keep")
    add_command(watch, "stage", "target", "feeds", "every")
    stream_subparsers = add_command(stream).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, stream_fn in STREAMS.items():
        _add_subcommand(stream_subparsers, name, stream_fn, "source", "target", "every")
    query_subparsers = add_command(query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in QUERIES.items():
        query_parser = _add_subcommand(
            query_subparsers, name, query_fn, "source", *_OUTPUT_OPTIONS
        )
        for param in _get_query_parameters(query_fn):
            query_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type={int: int, date: date.fromisoformat}.get(param.annotation, str),
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        args.run(build_session(f"duebook {args.run.__name__}"), args)
    except IngestError as error:
        print(f"Ingestion failed. {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.output or args.format:
        writer = result_df.write.format(args.format or "parquet").options(
            **dict(args.option)
        )
        writer.mode("append" if args.append else "errorifexists").save(args.output)
    else:
        result_df.show(truncate=False)


def _add_subcommand(
    subparsers: argparse._SubParsersAction,
    name: str,
    handler: Callable[..., object],
    *options: str,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for option in options:
        parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _get_query_parameters(
    query_fn: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    params = inspect.signature(query_fn).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]
