"""Streaming ingestion of new stage files into each feed's landing table.

Spark's file source would miss some files, so new files are recorded in an *arrival log* and the
stream reads that log instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import StreamingQuery

from duebook.plans.feed_tables import FeedTables
from duebook.plans.landing import land_lines
from duebook.sources.feeds import (
    FEEDS,
    Feed,
    combine_patterns,
    resolve_feeds,
    route_to_feeds,
)
from duebook.sources.folders import Folder
from duebook.sources.scratch import materialize_and_count, scratch_scope
from duebook.sources.stage import Stage
from duebook.sources.tables import create_df_from_rows
from duebook.sources.warehouse import AppendTable, Warehouse
from duebook.streaming.runner import UNLIMITED_FILE_AGE, BatchSink

BATCH_COUNTS_SCHEMA = {
    "feed_type": "string",
    "rows_landed": "bigint",
    "rows_quarantined": "bigint",
}
MAX_FILES_PER_BATCH = 10_000

_ARRIVAL_SCHEMA = (
    "file_path string, last_modified timestamp_ntz, size_bytes bigint, root string"
)


def open_landing_batches_table(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> AppendTable:
    """Open the table of row counts per micro-batch, whose load ID is the batch number."""
    return warehouse.log(f"{_get_stream_name(feeds)}_batches", BATCH_COUNTS_SCHEMA)


def note_arrivals(
    warehouse: Warehouse,
    stage_folder: str,
    feeds: Sequence[Feed | str] = FEEDS,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> int:
    """List the stage, append the feeds' new files to the arrival log, and return their count."""
    log_dir = _get_arrival_log_folder(warehouse, feeds)
    log_dir.create()
    logged_files = warehouse.spark.read.schema(_ARRIVAL_SCHEMA).parquet(log_dir.path)
    with Stage(warehouse.spark, stage_folder) as stage, scratch_scope():
        files = stage.files(
            combine_patterns(feed.pattern for feed in resolve_feeds(feeds))
        )
        unlogged_files = files.filter(col("size_bytes") > 0).join(
            logged_files, "file_path", "left_anti"
        )
        new_files, file_count = materialize_and_count(unlogged_files)
        if file_count:
            # Each log file is one micro-batch. After a partial write, the next call adds the rest.
            new_files.repartition(ceil(file_count / files_per_batch)).write.mode(
                "append"
            ).parquet(log_dir.path)
    return file_count


def start_landing(
    warehouse: Warehouse,
    stage_folder: str,
    feeds: Sequence[Feed | str] = FEEDS,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest all feeds from a single file stream, quarantining malformed lines.

    The stream processes the files currently in the stage and any that :func:`note_arrivals` finds
    later. The arrival log replaces the manifests, so a feed's tables must be written either by one
    landing stream or by the weekly ingestion. A feed added later needs its own stream.
    """
    selected_feeds = resolve_feeds(feeds)
    batches_table = open_landing_batches_table(warehouse, selected_feeds)
    stage = Stage(warehouse.spark, stage_folder)

    def process_batch(files: DataFrame, batch_number: int) -> None:
        routed_files = route_to_feeds(files, "file_path", selected_feeds)
        files_to_load = routed_files.join(
            _get_excluded_files(warehouse, selected_feeds),
            ["feed_type", "file_path"],
            "left_anti",
        )
        counts_by_feed = land_lines(
            stage.read(files_to_load, "feed_type"),
            warehouse,
            selected_feeds,
            batch_number,
        )
        report_rows = [
            dict(
                zip(
                    BATCH_COUNTS_SCHEMA, (feed.feed_type, *astuple(counts)), strict=True
                )
            )
            for feed, counts in counts_by_feed.items()
        ]
        report_df = create_df_from_rows(
            warehouse.spark, BATCH_COUNTS_SCHEMA, report_rows
        ).coalesce(1)
        batches_table.append(report_df, load_id=batch_number)

    sink = BatchSink(
        warehouse,
        _get_stream_name(selected_feeds),
        process_batch,
        batches_table.last_load,
    )
    if conflicts := list(_find_conflicting_writers(sink, selected_feeds)):
        raise RuntimeError("; ".join(conflicts))
    note_arrivals(warehouse, stage_folder, selected_feeds, files_per_batch)
    reader = warehouse.spark.readStream.schema(_ARRIVAL_SCHEMA)
    reader = reader.options(maxFilesPerTrigger=1, maxFileAge=UNLIMITED_FILE_AGE)
    return sink.start(
        reader.parquet(_get_arrival_log_folder(warehouse, selected_feeds).path), every
    )


def run_landing(
    warehouse: Warehouse,
    stage_folder: str,
    feeds: Sequence[Feed | str] = FEEDS,
    *,
    every: str | None = None,
) -> None:
    """Ingest the files in the stage, and keep polling if given an interval such as ``1 minute``."""
    query = start_landing(warehouse, stage_folder, feeds, every=every)
    try:
        poll_seconds = every and _interval_to_seconds(warehouse, every)
        while query.awaitTermination(poll_seconds) is False:
            note_arrivals(warehouse, stage_folder, feeds)
    finally:
        query.stop()


def _get_arrival_log_folder(
    warehouse: Warehouse, feeds: Sequence[Feed | str]
) -> Folder:
    return warehouse.folder / f"{_get_stream_name(feeds)}_arrivals"


def _get_excluded_files(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    excluded_dfs = (
        FeedTables(warehouse, feed)
        .set_aside.read()
        .select(lit(feed.feed_type), "source_file")
        for feed in feeds
    )
    return reduce(DataFrame.union, excluded_dfs).toDF("feed_type", "file_path")


def _interval_to_seconds(warehouse: Warehouse, interval: str) -> float:
    end_time = timestamp_millis(lit(0)) + lit(interval).cast("interval")
    return (
        max(warehouse.spark.range(1).select(unix_millis(end_time)).first()[0], 1) / 1000
    )


def _find_conflicting_writers(sink: BatchSink, feeds: Sequence[Feed]) -> Iterator[str]:
    for feed in feeds:
        tables = FeedTables(sink.warehouse, feed)
        if tables.manifest.loads():
            yield f"{feed.landing_table} is filled by the weekly ingestion"
        elif tables.landing.loads() and not sink.checkpoint().exists():
            yield f"{feed.landing_table} is filled by another landing stream"


def _get_stream_name(feeds: Sequence[Feed | str]) -> str:
    return "_".join(
        ["landing", *sorted(feed.label.lower() for feed in resolve_feeds(feeds))]
    )
