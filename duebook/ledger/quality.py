"""Data quality rules for raw invoice rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    explode,
    lit,
    when,
)

from duebook.functions.money import null_to_zero
from duebook.ledger.invoices import (
    PAID,
    PARTIALLY_PAID,
    POSTED,
    VERSION_KEY,
    deduplicate_versions,
)
from duebook.operators.salting import lookup
from duebook.schemas import RAW_INVOICES_SCHEMA
from duebook.sources.warehouse import SnapshotTable, Warehouse, split_draft


def open_clean_invoices_table(warehouse: Warehouse) -> SnapshotTable:
    """Open the table of deduplicated invoice rows that pass all rules."""
    return warehouse.snapshot("clean_invoices", RAW_INVOICES_SCHEMA)


def open_quarantine_table(warehouse: Warehouse) -> SnapshotTable:
    """Open the table of invalid invoice rows and the rules they violate."""
    schema = {**RAW_INVOICES_SCHEMA, "broken_rules": "array<string>"}
    return warehouse.snapshot("invoice_quarantine", schema)


def with_rule_violations(raw_invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate the rows and add ``broken_rules``, the names of the rules each row violates.

    The customer lookup uses only the key columns, so full rows are shuffled just once, by
    ``VERSION_KEY``, and never by customer.
    """
    known_customers = customers.select("customer_id").distinct()
    unmatched_keys = (
        raw_invoices.select(*VERSION_KEY, "customer_id")
        .dropna(subset="customer_id")
        .transform(lookup, known_customers, "customer_id", "left_anti")
        .select(*VERSION_KEY)
        .distinct()
        .withColumn("is_stranger", lit(True))
    )
    violations = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in _violation_conditions().items()
            )
        )
    )
    flagged = deduplicate_versions(raw_invoices).join(
        unmatched_keys, list(VERSION_KEY), "left"
    )
    return flagged.select(*raw_invoices.columns, violations.alias("broken_rules"))


def quarantine_invalid_rows(
    warehouse: Warehouse, raw_invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Write valid and invalid rows to separate tables, and return the quarantined rows."""
    validated = with_rule_violations(raw_invoices, customers)
    flagged = validated.withColumn("clean", array_size("broken_rules") == 0)
    with split_draft(warehouse.folder, flagged, "clean") as staging_dir:
        open_quarantine_table(warehouse).adopt(staging_dir / "clean=false")
        open_clean_invoices_table(warehouse).adopt(staging_dir / "clean=true")
    return open_quarantine_table(warehouse).read()


def explode_violations(quarantined: DataFrame) -> DataFrame:
    """Explode quarantined rows into one row per rule violation."""
    return quarantined.select(*VERSION_KEY, explode("broken_rules").alias("rule_name"))


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    state = col("state")
    invoice_date = col("invoice_date")
    due_date = col("due_date")
    paid_date = col("date_fully_paid")
    amount = col("total_amount")
    amount_paid = col("total_paid")
    balance = col("total_due")
    requires_balance_check = state.isin(POSTED, PARTIALLY_PAID, PAID)
    return {
        "missing_customer": col("customer_id").isNull(),
        "unknown_customer": col("is_stranger"),
        "missing_date": invoice_date.isNull() | due_date.isNull(),
        "missing_amount": amount.isNull() | balance.isNull(),
        "due_before_invoice": due_date < invoice_date,
        "paid_before_invoice": paid_date < invoice_date,
        "paid_without_date": (state == PAID) & paid_date.isNull(),
        "overpaid": (amount >= 0) & (amount_paid > amount),
        "balance_mismatch": requires_balance_check
        & (balance != amount - null_to_zero(amount_paid)),
    }
