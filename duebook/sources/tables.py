"""Readers for source tables stored in a Parquet folder or in the catalog."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.schemas import SOURCE_SCHEMAS, Columns, to_ddl

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table from a path or from the catalog.

    ``source`` is either a folder containing ``<name>.parquet`` or ``catalog:<database>``. A bare
    ``catalog:`` refers to the session's current database and its temporary views.
    """
    if source.startswith(CATALOG_PREFIX):
        database = source.removeprefix(CATALOG_PREFIX)
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
        f"{source}/{name}.parquet"
    )


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the given order."""
    return [read_table(spark, source, name) for name in names]


def create_df_from_rows(
    spark: SparkSession, columns: Columns, rows: Sequence[Mapping[str, object]] = ()
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
