"""Streaming job entry points, reading new files from ``<source>/<table>.parquet`` folders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.sources.tables import read_tables
from duebook.sources.warehouse import Warehouse
from duebook.streaming import audits, payments, ratings, receivables
from duebook.streaming.runner import read_table_stream


def live_mart(warehouse: Warehouse, source: str, every: str | None) -> StreamingQuery:
    """Update the rating mart as payments arrive."""
    payment_stream = _read_source_stream(warehouse, source, "payment_master")
    dimensions = read_tables(
        warehouse.spark, source, "customer_master", "agency_rating"
    )
    return ratings.start_live_mart(warehouse, payment_stream, *dimensions, every=every)


def bucket_alerts(
    warehouse: Warehouse, source: str, every: str | None
) -> StreamingQuery:
    """Emit an alert whenever payments move a customer into another rating bucket."""
    payment_stream = _read_source_stream(warehouse, source, "payment_master")
    return ratings.start_bucket_alerts(warehouse, payment_stream, every=every)


def distinct_payments(
    warehouse: Warehouse, source: str, every: str | None
) -> StreamingQuery:
    """Deduplicate resent payment rows to avoid double counting."""
    payment_stream = _read_source_stream(warehouse, source, "payment_master")
    return payments.start_deduplication(warehouse, payment_stream, every=every)


def rolling_lateness(
    warehouse: Warehouse, source: str, every: str | None
) -> StreamingQuery:
    """Aggregate payment lateness and amounts over four-week windows that slide weekly."""
    payment_stream = _read_source_stream(warehouse, source, "payment_master")
    return payments.start_rolling_lateness(warehouse, payment_stream, every=every)


def open_balances(
    warehouse: Warehouse, source: str, every: str | None
) -> StreamingQuery:
    """Update each customer's open balance as invoice versions arrive."""
    invoice_stream = _read_source_stream(warehouse, source, "raw_invoices")
    return receivables.start_open_balances(warehouse, invoice_stream, every=every)


def run_audits(warehouse: Warehouse, source: str, every: str | None) -> StreamingQuery:
    """Match finished runs to audit requests to detect runs that were never audited."""
    runs, requests = (
        _read_source_stream(warehouse, source, name)
        for name in ("job_runs", "audit_requests")
    )
    return audits.start_audit_matching(warehouse, runs, requests, every=every)


STREAMS = {
    "live_mart": live_mart,
    "bucket_alerts": bucket_alerts,
    "distinct_payments": distinct_payments,
    "rolling_lateness": rolling_lateness,
    "open_balances": open_balances,
    "run_audits": run_audits,
}


def _read_source_stream(
    warehouse: Warehouse, source: str, table_name: str
) -> DataFrame:
    return read_table_stream(
        warehouse.spark, f"{source}/{table_name}.parquet", table_name
    )
