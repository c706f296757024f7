"""Maintenance of landed data: small-file compaction and withdrawal of incorrect source files."""

from collections.abc import Sequence
from functools import reduce
from itertools import dropwhile
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    substring_index,
)

from duebook.functions.dates import to_utc_timestamp_ntz
from duebook.functions.money import null_to_zero
from duebook.functions.run_states import SUCCESS
from duebook.operators.salting import lookup_with_size_hint
from duebook.operators.spread import broadcast_if_small
from duebook.plans.audit import AuditLog, runs_to_audit_records
from duebook.plans.feed_tables import FeedTables
from duebook.session import run_concurrently
from duebook.sources.feeds import FEEDS, Feed, resolve_feeds
from duebook.sources.folders import Folder
from duebook.sources.scratch import materialize_and_count, scratch_scope
from duebook.sources.tables import create_df_from_rows
from duebook.sources.warehouse import LOAD_ID, AppendTable, Warehouse

TARGET_FILE_BYTES = 128 << 20


def compact_landing(
    warehouse: Warehouse,
    feeds: Sequence[Feed | str] = FEEDS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[Folder]:
    """Compact each landing table's small files into files of about ``file_bytes``.

    Row values and load IDs are preserved. Each table switches to its new files atomically, so an
    interrupted compaction has no effect. Superseded files are deleted if this run wrote them; the
    other superseded folders are returned, to be deleted once no reader needs them.
    """
    tables = [FeedTables(warehouse, feed).landing for feed in resolve_feeds(feeds)]
    run_concurrently(
        warehouse.spark, lambda table: _compact_table(table, file_bytes), tables
    )
    return warehouse.free([folder for table in tables for folder in table.superseded()])


def withdraw_files(
    warehouse: Warehouse, files: DataFrame, feeds: Sequence[Feed | str] = FEEDS
) -> dict[str, int]:
    """Permanently delete the rows of ``files`` (``feed_type``, ``file_path``) from the feed tables.

    The files are recorded as withdrawn so that later runs skip them, and one audit row is written
    per feed. The stage is not modified. Returns the number of landing rows removed per feed. Each
    step is a single idempotent commit, so rerunning completes an interrupted withdrawal.
    """
    selected_feeds = resolve_feeds(feeds)
    audit_log = AuditLog(warehouse)

    def withdraw_from_feed(feed: Feed) -> dict:
        tables = FeedTables(warehouse, feed)
        job_name = f"{feed.feed_type}_WITHDRAWAL"
        file_paths = files.filter(col("feed_type") == feed.feed_type).select(
            "file_path"
        )
        max_run_id = F.max(substring_index("job_run_id", "_", -1).cast("bigint"))
        last_audited_id = (
            audit_log.read()
            .filter(col("job_name") == job_name)
            .agg(max_run_id)
            .first()[0]
            or 0
        )
        with scratch_scope():
            run_id = _record_withdrawn_files(
                tables, file_paths.toDF("source_file").dropna().distinct()
            )
            rows_removed = _delete_withdrawn_rows(
                tables, tables.withdrawn.read_loads(last_audited_id, run_id)
            )
        return {
            "job_name": job_name,
            "run_id": run_id,
            "source_table": feed.landing_table,
            "dest_table": f"{feed.landing_table}_WITHDRAWN",
            "description": f"{feed.label} data json file withdrawal - {rows_removed}rows",
            "removed": rows_removed,
        }

    runs = run_concurrently(warehouse.spark, withdraw_from_feed, selected_feeds)
    string_fields = dict.fromkeys(
        ("job_name", "source_table", "dest_table", "description"), "string"
    )
    now = to_utc_timestamp_ntz(current_timestamp())
    completed_runs = create_df_from_rows(
        warehouse.spark, {**string_fields, "run_id": "bigint"}, runs
    ).withColumns({"state": lit(SUCCESS), "start_date": now, "end_date": now})
    audit_log.append(runs_to_audit_records(completed_runs.coalesce(1)))
    return {
        feed.feed_type: run["removed"]
        for feed, run in zip(selected_feeds, runs, strict=True)
    }


def get_landing_table_stats(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> DataFrame:
    """Return each landing table's row, source file and data file counts and its size in bytes."""

    def get_feed_stats(feed: Feed) -> DataFrame:
        table = FeedTables(warehouse, feed).landing
        file_sizes = [
            size
            for folder in table.folders().values()
            for size in folder.data_file_sizes()
        ]
        return table.read().select(
            lit(feed.feed_type).alias("feed_type"),
            count("*").alias("table_rows"),
            count_distinct("source_file").alias("source_files"),
            lit(len(file_sizes)).cast("bigint").alias("data_files"),
            lit(sum(file_sizes)).cast("bigint").alias("data_bytes"),
        )

    return reduce(DataFrame.unionByName, map(get_feed_stats, resolve_feeds(feeds)))


def build_withdrawal_report(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> DataFrame:
    """Report each manifest file's withdrawal status and its removed and remaining row counts."""

    def build_feed_report(feed: Feed) -> DataFrame:
        tables = FeedTables(warehouse, feed)
        return (
            tables.manifest.read()
            .withColumnRenamed("filename", "source_file")
            .join(tables.withdrawn.read(), "source_file", "left")
            .join(
                tables.landing.read().groupBy("source_file").count(),
                "source_file",
                "left",
            )
            .select(
                lit(feed.feed_type).alias("feed_type"),
                "source_file",
                col("rows_removed").isNotNull().alias("withdrawn"),
                null_to_zero("rows_removed").alias("rows_removed"),
                null_to_zero("count").alias("rows_stored"),
            )
        )

    return reduce(DataFrame.unionByName, map(build_feed_report, resolve_feeds(feeds)))


def _compact_table(table: AppendTable, file_bytes: int) -> None:
    """Compact all commits from the first whose mean file size is under half of ``file_bytes``."""
    sizes_by_commit = {
        commit: folder.data_file_sizes() for commit, folder in table.folders().items()
    }

    def has_large_files(commit: object) -> bool:
        return 2 * sum(sizes_by_commit[commit]) >= file_bytes * len(
            sizes_by_commit[commit]
        )

    commits_to_compact = list(dropwhile(has_large_files, sizes_by_commit))
    file_sizes = [
        size for commit in commits_to_compact for size in sizes_by_commit[commit]
    ]
    target_file_count = ceil(sum(file_sizes) / file_bytes)

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        # Co-locate each source file's rows for better compression; very large files can be split.
        partitioned = df.repartitionByRange(
            target_file_count, LOAD_ID, "source_file", F.hash("payload")
        )
        return partitioned.sortWithinPartitions(LOAD_ID, "source_file")

    if target_file_count < len(file_sizes):
        table.rewrite(
            commits_to_compact[0].first,
            commits_to_compact[-1].number,
            repartition_and_sort,
        )


def _record_withdrawn_files(tables: FeedTables, requested_files: DataFrame) -> int:
    """Append newly withdrawn files with their row counts and landing load IDs to the withdrawn
    table, and return the load ID of that append."""
    new_files, file_count = materialize_and_count(
        requested_files.join(tables.withdrawn.read(), "source_file", "anti")
    )
    landing_stats = (
        tables.landing.read_with_load_id()
        .groupBy("source_file")
        .agg(count("*").alias("rows_removed"), F.min(LOAD_ID).alias("landed_in"))
        .join(broadcast_if_small(new_files, file_count), "source_file", "semi")
    )
    load_id = tables.withdrawn.last_load() + 1
    withdrawals = new_files.join(landing_stats, "source_file", "left").fillna(
        {"rows_removed": 0}
    )
    tables.withdrawn.append(withdrawals, load_id)
    return load_id


def _delete_withdrawn_rows(tables: FeedTables, withdrawals: DataFrame) -> int:
    file_count, row_count, first_load_id, last_load_id = withdrawals.agg(
        count("*"),
        null_to_zero(F.sum("rows_removed")),
        F.min("landed_in"),
        F.max("landed_in"),
    ).first()
    file_names = withdrawals.select("source_file")
    files_to_skip = file_names.join(tables.set_aside.read(), "source_file", "anti")
    tables.set_aside.append(files_to_skip.withColumn("reason", lit("withdrawn")))

    def exclude_withdrawn(df: DataFrame) -> DataFrame:
        return lookup_with_size_hint(df, file_names, file_count, "source_file", "anti")

    if row_count:
        # Flattening writes a landing load under the same load ID or the next one it was run for.
        last_typed_load_id = min(
            (load_id for load_id in tables.typed.loads() if load_id >= last_load_id),
            default=last_load_id,
        )
        tables.typed.rewrite(first_load_id, last_typed_load_id, exclude_withdrawn)
        tables.landing.rewrite(first_load_id, last_load_id, exclude_withdrawn)
    return row_count
