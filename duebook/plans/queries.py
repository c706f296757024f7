"""Entry points for the load jobs that run against the source tables.

Each job writes to the ``target`` directory (a new one by default) and returns the stored data.
Staged files are read from the ``stage`` directory or, by default, the ``stage_files`` table.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.operators.spread import ensure_parallelism
from duebook.plans import manifest
from duebook.plans.audit import AuditLog
from duebook.plans.bulk_insert import (
    insert_batches,
    get_raw_invoice_table,
    validate_batches,
)
from duebook.plans.customer_versions import build_customer_versions
from duebook.plans.masters import CurrentInvoices, CustomerMaster, PaymentMaster
from duebook.sources.feeds import AR_FEED, CUSTOMER_FEED
from duebook.sources.records import parse_typed_records
from duebook.sources.stage import extract_feed_lines, read_stage_files
from duebook.sources.tables import read_table, read_tables
from duebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def audit_log_append(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    backlog_before: date = date(2024, 7, 1),
) -> DataFrame:
    """Append one audit log row per request, describing the requested job's latest run.

    The backlog is committed first, so it is persisted even if the newer requests fail.
    """
    requests, job_runs = read_tables(spark, source, "audit_requests", "job_runs")
    audit_log = AuditLog(Warehouse(spark, target))
    in_backlog = col("requested_at") < backlog_before
    audit_log.serve(requests.filter(in_backlog), job_runs)
    audit_log.serve(requests.filter(~in_backlog), job_runs)
    return audit_log.read()


def file_manifest_typed(
    spark: SparkSession,
    source: str,
    *,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """List the distinct staged invoice and payment files with their file types."""
    warehouse = Warehouse(spark, target)
    manifest.update_metadata_table(read_stage_files(spark, source, stage), warehouse)
    return manifest.get_metadata_table(warehouse).read()


def record_manifest(
    spark: SparkSession,
    source: str,
    *,
    stage: str | None = None,
    target: str | None = None,
    pattern: str = AR_FEED.pattern,
) -> DataFrame:
    """List every JSON value in the staged invoice files with its file, line and upload time."""
    warehouse = Warehouse(spark, target)
    manifest.update_record_manifest(
        read_stage_files(spark, source, stage), warehouse, pattern
    )
    return manifest.get_record_manifest_table(warehouse).read()


def invoice_batch_validation(spark: SparkSession, source: str) -> DataFrame:
    """Report which batches the bulk insert would reject and the location of each first error."""
    return validate_batches(_read_batches(spark, source))


def raw_invoice_load(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Insert the valid batches of untyped invoice rows into the typed raw invoice table."""
    warehouse = Warehouse(spark, target)
    report = insert_batches(warehouse, _read_batches(spark, source))
    logger.info(
        "Inserted %d rows; see table rejected_batches for the rest",
        report.rows_inserted,
    )
    return get_raw_invoice_table(warehouse).read()


def merge_customer_master(
    spark: SparkSession,
    source: str,
    *,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the customer feed, keeping one current row for each customer in the feed."""
    master = CustomerMaster(Warehouse(spark, target))
    master.start_from(read_table(spark, source, "customer_master"))
    return master.merge_new_files(read_stage_files(spark, source, stage))


def merge_payment_master(
    spark: SparkSession,
    source: str,
    *,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the payment feed, applying corrections and deduplicating resent payments."""
    master = PaymentMaster(Warehouse(spark, target))
    master.start_from(read_table(spark, source, "payment_master"))
    return master.merge_new_files(read_stage_files(spark, source, stage))


def merge_current_invoices(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    first_from: date = date(2024, 1, 1),
    first_through: date = date(2024, 6, 30),
) -> DataFrame:
    """Build the current state of every invoice from the month-end extracts.

    Extracts from ``first_from`` through ``first_through`` are merged first, so they can be
    queried while the rest are backfilled.
    """
    raw_invoices = read_table(spark, source, "raw_invoices")
    current_invoices = CurrentInvoices(Warehouse(spark, target))
    in_first_period = col("as_of_date").between(first_from, first_through)
    current_invoices.merge(raw_invoices.filter(in_first_period))
    return current_invoices.merge(raw_invoices.filter(~in_first_period))


def customer_history(
    spark: SparkSession,
    source: str,
    *,
    stage: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build an SCD Type 2 customer dimension with validity periods from the customer feed."""
    lines = extract_feed_lines(read_stage_files(spark, source, stage), CUSTOMER_FEED)
    versions = build_customer_versions(parse_typed_records(lines, CUSTOMER_FEED.fields))
    return Warehouse(spark, target).publish("customer_history", versions)


def _read_batches(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, source, "invoice_batches"))
