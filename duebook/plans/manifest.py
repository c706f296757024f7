"""Manifests of staged files and their upload times. Only the record manifest reads file contents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index, upper

from duebook.functions.text import is_full_match
from duebook.plans.feed_tables import MANIFEST_SCHEMA, FeedTables
from duebook.session import run_concurrently
from duebook.sources.feeds import AR_FEED, FEEDS, Feed, combine_patterns, resolve_feeds
from duebook.sources.records import check_lines
from duebook.sources.stage import explode_numbered_lines
from duebook.sources.warehouse import AppendTable, Warehouse

# Default file patterns for the metadata table. The dot before "json" matches any character.
METADATA_PATTERNS = (".*AR_DATA_.*.json", ".*PAYMENT_DETAILS_.*.json")

METADATA_SCHEMA = {
    "file_name": "string",
    "is_flattened": "boolean",
    "file_type": "string",
    "last_updated_date": "timestamp_ntz",
}


def list_new_files(files_df: DataFrame, tables: FeedTables) -> int:
    """Append the feed's new, non-empty files to its manifest and return the number added."""
    entries_df = files_df.filter(
        tables.feed.takes(col("file_path")) & _has_content()
    ).select(
        col("file_path").alias("filename"),
        col("last_modified").alias("uploadtime"),
        lit(False).alias("isflattened"),
    )
    return _append_new_entries(tables.manifest, entries_df, "filename")


def update_manifests(
    files_df: DataFrame, warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> dict[str, int]:
    """Update each feed's manifest from one file listing and return the rows added per feed."""
    selected_feeds = resolve_feeds(feeds)
    counts = run_concurrently(
        warehouse.spark,
        lambda feed: list_new_files(files_df, FeedTables(warehouse, feed)),
        selected_feeds,
    )
    return {
        feed.feed_type: count
        for feed, count in zip(selected_feeds, counts, strict=True)
    }


def read_manifests(
    warehouse: Warehouse, feeds: Sequence[Feed | str] = FEEDS
) -> DataFrame:
    """Union the manifests of the given feeds, adding a leading ``manifest_table`` column."""
    manifest_dfs = [
        FeedTables(warehouse, feed)
        .listed_files()
        .select(lit(feed.manifest_table).alias("manifest_table"), "*")
        for feed in resolve_feeds(feeds)
    ]
    return reduce(DataFrame.unionByName, manifest_dfs)


def get_metadata_table(warehouse: Warehouse) -> AppendTable:
    """Return the metadata table, which lists files from multiple feeds with their file type."""
    return warehouse.log("metadata_table", METADATA_SCHEMA)


def update_metadata_table(
    files_df: DataFrame,
    warehouse: Warehouse,
    patterns: Sequence[str] = METADATA_PATTERNS,
) -> int:
    """Append new, non-empty files that match any pattern and return the number added."""
    path = col("file_path")
    entries_df = files_df.filter(
        is_full_match(path, combine_patterns(patterns)) & _has_content()
    ).select(
        path.alias("file_name"),
        lit(False).alias("is_flattened"),
        upper(substring_index(path, ".", -1)).alias("file_type"),
        col("last_modified").alias("last_updated_date"),
    )
    return _append_new_entries(get_metadata_table(warehouse), entries_df, "file_name")


def get_record_manifest_table(warehouse: Warehouse) -> AppendTable:
    """Return the record manifest, which has one row per staged JSON value rather than per file."""
    return warehouse.log("record_manifest", {**MANIFEST_SCHEMA, "line_no": "int"})


def update_record_manifest(
    files_df: DataFrame, warehouse: Warehouse, pattern: str = AR_FEED.pattern
) -> int:
    """Append one row per JSON value in new files matching ``pattern`` and return the row count.

    Files already in the manifest are not read.
    """
    table = get_record_manifest_table(warehouse)
    existing_df = table.read().select(col("filename").alias("file_path")).distinct()
    new_df = files_df.filter(is_full_match(col("file_path"), pattern)).join(
        existing_df, "file_path", "anti"
    )
    return table.append(
        check_lines(explode_numbered_lines(new_df))
        .filter("valid")
        .withColumnsRenamed({"file_path": "filename", "last_modified": "uploadtime"})
        .withColumn("isflattened", lit(False))
    )


def _has_content() -> Column:
    return col("size_bytes") > 0


def _append_new_entries(
    table: AppendTable, entries_df: DataFrame, join_key: str
) -> int:
    return table.append(entries_df.join(table.read(), join_key, "left_anti"))
