"""Catalog views over the committed folders of warehouse tables."""

from collections.abc import Sequence
from enum import StrEnum
from zlib import crc32

from pyspark.sql import SparkSession

from duebook.schemas import Columns, to_ddl
from duebook.sources.folders import Folder


class ViewMode(StrEnum):
    """What a view exposes: a table's rows, its rows with ``load_id``, or its ``last_load``."""

    ROWS = "rows"
    LOADS = "loads"
    PROGRESS = "progress"


def quoted(name: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name such as ``schema.table``."""
    return ".".join(map(quoted, name.split(".")))


def create_or_replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view, creating its schema if needed."""
    _ensure_schema_exists(spark, view)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS {query}")


def register_partitioned_table(
    view: str,
    folder: Folder,
    columns: Columns,
    partition_column: str,
    partition_values: Sequence[str],
) -> str:
    """Register a folder as the external table backing a view.

    Returns the FROM and WHERE clauses that select the partitions ``<partition_column>=<value>``.
    """
    spark, path = folder.spark, folder.full_path()
    table = quote_qualified_name(
        f"{view}_files_{crc32(f'{path} {to_ddl(columns)}'.encode()):08x}"
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    _ensure_schema_exists(spark, view)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(columns)}) "
        f"USING parquet PARTITIONED BY ({partition_column}) LOCATION '{location}'"
    )
    if not partition_values:
        return f"FROM {table} WHERE false"
    partition_specs = " ".join(
        f"PARTITION ({partition_column} = '{value}')" for value in partition_values
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
    return f"FROM {table} WHERE {partition_column} IN ({', '.join(map(repr, partition_values))})"


def _ensure_schema_exists(spark: SparkSession, view: str) -> None:
    schema, _, _ = view.rpartition(".")
    if schema and not spark.catalog.databaseExists(quote_qualified_name(schema)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)}")
