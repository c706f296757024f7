"""Streaming job that updates customers' open balances incrementally from invoice versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from duebook.ledger.invoices import RECENCY_COLUMNS, is_open
from duebook.operators.spread import broadcast_if_small
from duebook.schemas import MONEY_TOTAL_TYPE, RAW_INVOICES_SCHEMA, subset_schema
from duebook.sources.scratch import materialize_and_count
from duebook.sources.warehouse import SnapshotTable, Warehouse
from duebook.streaming.runner import BatchSink

ACCOUNT_KEY_COLUMNS = ("customer_id", "base_currency")
POSITION_COLUMNS = (*ACCOUNT_KEY_COLUMNS, "due_date", "total_due_base")
BALANCES_SCHEMA = {
    "customer_id": "bigint",
    "base_currency": "string",
    "open_invoices": "bigint",
    "open_amount": MONEY_TOTAL_TYPE,
    "oldest_due_date": "date",
}


def open_balances(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of open balances per customer and currency."""
    return warehouse.snapshot("open_balances", BALANCES_SCHEMA)


def start_open_balances(
    warehouse: Warehouse, invoice_rows: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates open balances from invoice rows, which may arrive out of order.

    The streaming state holds the latest version of every invoice, including closed ones, so a
    stale version can't reopen them. Open invoices are stored in a table, and each micro-batch
    re-aggregates only the accounts that its invoices belong to or previously belonged to.
    """
    balances_table = open_balances(warehouse)
    open_invoices_table = warehouse.snapshot(
        "open_invoices",
        subset_schema(RAW_INVOICES_SCHEMA, "record_number", *POSITION_COLUMNS),
    )
    latest_invoices = (
        invoice_rows.groupBy("record_number")
        .agg(F.max(struct(*RECENCY_COLUMNS, *POSITION_COLUMNS)).alias("newest"))
        .select("record_number", *(f"newest.{name}" for name in POSITION_COLUMNS))
    )
    account_key = struct(*ACCOUNT_KEY_COLUMNS)

    def write_batch(batch_df: DataFrame, batch_number: int) -> None:
        updates, update_count = materialize_and_count(batch_df)
        previous_invoices = open_invoices_table.read()
        update_lookup = broadcast_if_small(updates, update_count)
        superseded, unchanged = (
            previous_invoices.join(update_lookup, "record_number", how)
            for how in ("semi", "anti")
        )
        open_invoices = unchanged.unionByName(updates.filter(is_open()))
        affected_accounts = (
            updates.unionByName(superseded)
            .select(account_key.alias("affected"))
            .distinct()
        )
        affected_accounts = broadcast_if_small(affected_accounts, 2 * update_count)
        is_affected = account_key == col("affected")
        updated_balances = (
            open_invoices.join(affected_accounts, is_affected, "semi")
            .groupBy(*ACCOUNT_KEY_COLUMNS)
            .agg(
                count("*").alias("open_invoices"),
                F.sum("total_due_base").alias("open_amount"),
                F.min("due_date").alias("oldest_due_date"),
            )
        )
        # Write balances first: they depend on the open invoices from before this batch.
        balances_table.replace(
            balances_table.read()
            .join(affected_accounts, is_affected, "anti")
            .unionByName(updated_balances),
            batch_number,
        )
        open_invoices_table.replace(open_invoices, batch_number)

    sink = BatchSink(
        warehouse, "open_balances", write_batch, open_invoices_table.version
    )
    return sink.start_stateful(latest_invoices, "update", every)
