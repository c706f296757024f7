"""Entry points for the ledger reports and audit controls.

Functions that take a ``target`` directory write their result there, or to a new directory by
default. Staged files are read from the ``stage`` directory, or from the ``stage_files`` table by
default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.ledger import (
    aging,
    balances,
    collection,
    controls,
    currency,
    dunning,
    quality,
    write_offs,
)
from duebook.ledger.cash_application import (
    INVOICE_FIELDS,
    PAYMENT_FIELDS,
    propose_matches,
)
from duebook.ledger.reconciliation import PAYMENT_APPLIED_FIELDS, reconcile_payments
from duebook.rating.scores import rate_payers
from duebook.sources.feeds import AR_FEED, PAYMENT_FEED
from duebook.sources.records import parse_typed_records
from duebook.sources.stage import extract_feed_lines, read_stage_files
from duebook.sources.tables import read_table, read_tables
from duebook.sources.warehouse import Warehouse

INVOICES = "raw_invoices"
PAYMENTS = "payment_master"
RATES = "fx_rates"


def receivables_aging(spark: SparkSession, source: str) -> DataFrame:
    """Split each customer's open balance at every month end into 30-day aging buckets."""
    return aging.compute_aging_balances(read_table(spark, source, INVOICES))


def aging_roll_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the rates at which open invoices roll into older buckets or close between month ends."""
    return aging.compute_roll_rates(read_table(spark, source, INVOICES))


def write_off_probabilities(
    spark: SparkSession, source: str, *, months: int = 24
) -> DataFrame:
    """Estimate the write-off probability per entity and aging bucket, as a basis for provisions."""
    return write_offs.estimate_outcome_probabilities(
        read_table(spark, source, INVOICES), months
    )


def expected_credit_loss(
    spark: SparkSession, source: str, *, months: int = 24
) -> DataFrame:
    """Compute the bad-debt provision in USD per entity and aging bucket."""
    return write_offs.compute_provisions(
        *read_tables(spark, source, INVOICES, RATES), months
    )


def customer_balance_roll_forward(spark: SparkSession, source: str) -> DataFrame:
    """Produce monthly statements: opening balance, billed, collected, adjusted and closing."""
    return balances.roll_forward_balances(read_table(spark, source, INVOICES))


def days_sales_outstanding(
    spark: SparkSession, source: str, *, days: int = 90
) -> DataFrame:
    """Compute each billing entity's days sales outstanding (DSO) at every month end."""
    return balances.compute_days_sales_outstanding(
        read_table(spark, source, INVOICES), days
    )


def collection_effectiveness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of collectible receivables that each entity cleared between month ends."""
    return balances.compute_collection_effectiveness(
        read_table(spark, source, INVOICES)
    )


def daily_unpaid_invoices(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Reconstruct daily unpaid and overdue totals from the month-end extracts."""
    return balances.compute_daily_unpaid_totals(
        read_table(spark, source, INVOICES), first_day, last_day
    )


def collection_cohorts(
    spark: SparkSession, source: str, *, months: int = 12
) -> DataFrame:
    """Compute the share of each month's billing collected within 0 to ``months`` months."""
    return collection.compute_collection_cohorts(
        read_table(spark, source, INVOICES), months
    )


def time_to_payment_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that an invoice is still unpaid at each age in days, per entity."""
    return collection.estimate_survival_curve(read_table(spark, source, INVOICES))


def due_date_extensions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize due date extensions per customer, including the late payments they mask."""
    return collection.summarize_extensions(read_table(spark, source, INVOICES))


def derive_payment_facts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Build and publish USD payment facts for customer ratings from fully paid invoices."""
    facts = currency.build_payment_facts(*read_tables(spark, source, INVOICES, RATES))
    return Warehouse(spark, target).publish("payment_facts", facts)


def exposure_by_rating(spark: SparkSession, source: str) -> DataFrame:
    """Sum the outstanding USD balances of Bad, Average, Good and unrated customers."""
    raw_invoices, payments, rates = read_tables(
        spark, source, INVOICES, PAYMENTS, RATES
    )
    return currency.compute_exposure(raw_invoices, rate_payers(payments), rates)


def collection_worklist(spark: SparkSession, source: str) -> DataFrame:
    """Rank customers for collection by overdue USD amount weighted by days overdue."""
    raw_invoices, payments, rates = read_tables(
        spark, source, INVOICES, PAYMENTS, RATES
    )
    return dunning.build_worklist(raw_invoices, rate_payers(payments), rates)


def credit_offsets(spark: SparkSession, source: str) -> DataFrame:
    """Propose offsets of open credits and overpayments against each customer's oldest invoices."""
    return dunning.offset_credits(read_table(spark, source, INVOICES))


def fx_revaluation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the unrealized gain or loss on open foreign-currency invoices at each month end."""
    return currency.revalue_open_invoices(*read_tables(spark, source, INVOICES, RATES))


def invoice_quality_checks(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Split invoice rows into clean and quarantine tables, and return the rule violations."""
    raw_invoices, customers = read_tables(spark, source, INVOICES, "customer_master")
    quarantined = quality.quarantine_invalid_rows(
        Warehouse(spark, target), raw_invoices, customers
    )
    return quality.explode_violations(quarantined)


def invoice_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Derive a field-level change log from each invoice's extracts and corrections."""
    return controls.find_field_changes(read_table(spark, source, INVOICES))


def vanished_open_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Find open invoices that are missing from the next extract without having been closed."""
    return controls.find_vanished_invoices(read_table(spark, source, INVOICES))


def late_posted_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Test the month-end cut-off by finding invoices posted after their accounting period."""
    return controls.find_late_postings(read_table(spark, source, INVOICES))


def duplicate_invoices(
    spark: SparkSession, source: str, *, within_days: int = 7
) -> DataFrame:
    """Find likely duplicates: same customer, currency and amount, at most ``within_days`` apart."""
    return controls.find_likely_duplicates(
        read_table(spark, source, INVOICES), within_days
    )


def invoice_number_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Check invoice numbering for gaps and reused serial numbers."""
    return controls.find_numbering_errors(read_table(spark, source, INVOICES))


def open_invoice_audit_sample(
    spark: SparkSession, source: str, *, draws: int = 100
) -> DataFrame:
    """Draw a deterministic sample of open invoices, weighted by outstanding amount."""
    return controls.draw_monetary_unit_sample(
        read_table(spark, source, INVOICES), draws
    )


def payment_invoice_reconciliation(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Reconcile applied amounts in the payment feed with paid amounts in the invoice feed."""
    files = read_stage_files(spark, source, stage)
    return reconcile_payments(
        extract_feed_lines(files, AR_FEED), extract_feed_lines(files, PAYMENT_FEED)
    )


def match_unapplied_payments(
    spark: SparkSession, source: str, *, stage: str | None = None
) -> DataFrame:
    """Propose open invoice matches for staged payments that reference no known invoice."""
    files = read_stage_files(spark, source, stage)
    invoices = parse_typed_records(extract_feed_lines(files, AR_FEED), INVOICE_FIELDS)
    payments = parse_typed_records(
        extract_feed_lines(files, PAYMENT_FEED),
        {**PAYMENT_FIELDS, **PAYMENT_APPLIED_FIELDS},
    )
    return propose_matches(invoices, payments, read_table(spark, source, RATES))
