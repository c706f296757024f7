"""Bulk insert of untyped invoice rows, with each batch accepted or rejected atomically."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, get, struct, when

from duebook.functions.text import read_text
from duebook.operators.spread import broadcast_if_small
from duebook.schemas import RAW_INVOICES_SCHEMA
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import AppendTable, Warehouse

REJECTED_BATCHES_SCHEMA = {
    "batch_id": "bigint",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "first_bad_row": "int",
    "first_error": "string",
}


@dataclass(frozen=True)
class InsertReport:
    """The number of rows inserted, and the rejected batches with their first errors."""

    rows_inserted: int
    rejected_batches: DataFrame


def get_raw_invoice_table(warehouse: Warehouse) -> AppendTable:
    """Return the typed 25-column target table of the bulk insert."""
    return warehouse.log("loaded_raw_data", RAW_INVOICES_SCHEMA)


def get_rejection_log(warehouse: Warehouse) -> AppendTable:
    """Return the log of rejected batches, which has one load per insert with rejections."""
    return warehouse.log("rejected_batches", REJECTED_BATCHES_SCHEMA)


def validate_batches(batches_df: DataFrame) -> DataFrame:
    """Count the invalid rows in each batch and report the row and column of its first error."""
    error = col("error")
    invalid_row = when(error.isNotNull(), struct("row_no", "error"))
    return (
        batches_df.select("batch_id", "row_no", _first_error().alias("error"))
        .groupBy("batch_id")
        .agg(
            count("*").alias("row_count"),
            count(error).alias("bad_rows"),
            F.min(invalid_row).alias("first_bad"),
        )
        .select(
            "batch_id",
            "row_count",
            "bad_rows",
            col("first_bad.row_no").alias("first_bad_row"),
            col("first_bad.error").alias("first_error"),
            (col("bad_rows") == 0).alias("accepted"),
        )
    )


def insert_batches(
    warehouse: Warehouse,
    batches_df: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> InsertReport:
    """Append fully valid batches, mapping cells to columns by position, and log the rejected ones.

    ``preprocess`` optionally cleans the untyped rows before validation.
    """
    if preprocess:
        # The rows are read twice, so materialize them to insert exactly what was validated.
        batches_df = materialize(preprocess(batches_df))
    rejection_log = get_rejection_log(warehouse)
    previous_load_id = rejection_log.last_load()
    rejected_count = rejection_log.append(
        validate_batches(batches_df).filter(~col("accepted"))
    )
    rejected_df = rejection_log.read_loads(previous_load_id, rejection_log.last_load())
    typed_cols = [
        get("cells", position).try_cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(RAW_INVOICES_SCHEMA.items())
    ]
    rejected_ids_df = broadcast_if_small(rejected_df.select("batch_id"), rejected_count)
    accepted_df = batches_df.join(rejected_ids_df, "batch_id", "left_anti").select(
        *typed_cols
    )
    return InsertReport(
        get_raw_invoice_table(warehouse).append(accepted_df), rejected_df
    )


def _first_error() -> Column:
    """Return a row's first validation error (``cell_count`` or a column name), or null if valid."""
    error = when(
        ~array_size("cells").eqNullSafe(len(RAW_INVOICES_SCHEMA)), "cell_count"
    )
    for position, (name, data_type) in enumerate(RAW_INVOICES_SCHEMA.items()):
        if data_type != "string":
            cell = get("cells", position)
            error = error.when(
                cell.isNotNull() & read_text(cell, data_type).isNull(), name
            )
    return error
