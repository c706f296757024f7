"""Source table schemas. Timestamps are timezone-naive and represent UTC."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
SCORE_TYPE = "decimal(7,6)"

# Column order matters: the bulk insert maps values to these columns by position.
RAW_INVOICES_SCHEMA = {
    "as_of_date": "date",
    "eom_date": "date",
    "created_at_entity_id": "string",
    "customer_id": "bigint",
    "record_number": "bigint",
    "invoice_number": "string",
    "reference_number": "string",
    "document_name": "string",
    "description": "string",
    "state": "string",
    "invoice_date": "date",
    "gl_posting_date": "date",
    "due_date": "date",
    "date_fully_paid": "date",
    "when_modified": "timestamp_ntz",
    "base_currency": "string",
    "transaction_currency": "string",
    "total_transaction_amount": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "total_paid": MONEY_TYPE,
    "total_due": MONEY_TYPE,
    "revised_due_date": "date",
    "total_amount_base": MONEY_TYPE,
    "total_paid_base": MONEY_TYPE,
    "total_due_base": MONEY_TYPE,
}

PAYMENT_MASTER_SCHEMA = {
    "payment_id": "bigint",
    "customerid": "bigint",
    "customername": "string",
    "inv_age": "int",
    "term_days": "int",
    "transaction_amount_in_usd": MONEY_TYPE,
    "age_weighted_amount": MONEY_TOTAL_TYPE,
    "term_weighted_amount": MONEY_TOTAL_TYPE,
    "before_due": "int",
    "payment_date": "date",
    "entered_at": "timestamp_ntz",
}

CUSTOMER_MASTER_SCHEMA = {
    "customer_id": "bigint",
    "customer_name": "string",
    "region": "string",
    "sub_region": "string",
    "country": "string",
    "parent_id": "bigint",
}

AGENCY_RATING_SCHEMA = {
    "customer_name": "string",
    "rating": "string",
    "rated_on": "date",
}

STAGE_FILES_SCHEMA = {
    "file_path": "string",
    "last_modified": "timestamp_ntz",
    "content": "string",
}

INVOICE_BATCHES_SCHEMA = {
    "batch_id": "bigint",
    "row_no": "int",
    "cells": "array<string>",
}

JOB_RUNS_SCHEMA = {
    "run_id": "bigint",
    "job_name": "string",
    "logical_date": "timestamp_ntz",
    "state": "string",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
}

AUDIT_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "dag_id": "string",
    "source_table": "string",
    "dest_table": "string",
    "description": "string",
}

FX_RATES_SCHEMA = {
    "rate_date": "date",
    "currency": "string",
    "usd_rate": "decimal(12,6)",
}

SOURCE_SCHEMAS: Mapping[str, Columns] = {
    "raw_invoices": RAW_INVOICES_SCHEMA,
    "payment_master": PAYMENT_MASTER_SCHEMA,
    "customer_master": CUSTOMER_MASTER_SCHEMA,
    "agency_rating": AGENCY_RATING_SCHEMA,
    "stage_files": STAGE_FILES_SCHEMA,
    "invoice_batches": INVOICE_BATCHES_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "audit_requests": AUDIT_REQUESTS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def subset_schema(schema: Columns, *names: str) -> Columns:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}
