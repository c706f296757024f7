"""Audit controls: change log, numbering gaps, sampling, and late, missing or duplicate invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    inline,
    lead,
    lit,
    regexp_extract,
    struct,
    trim,
    unix_date,
    when,
)

from duebook.functions.text import ascii_lower
from duebook.ledger.invoices import (
    RECENCY_COLUMNS,
    VERSION_KEY,
    build_extract_calendar,
    get_invoice_histories,
    is_open,
    is_owed,
    get_latest_extract,
    get_latest_invoices,
    invoice_history_window,
)
from duebook.operators.latest import deduplicate_by_key
from duebook.operators.ordered import (
    max_preceding,
    previous_row,
    sum_over_group,
    sum_preceding,
    with_running,
)

TRACKED_FIELDS = (
    "state",
    "due_date",
    "revised_due_date",
    "date_fully_paid",
    "total_amount",
    "total_paid",
    "total_due",
)
INVOICE_NUMBER_PATTERN = r"(?s)\A(.*)-(\d{1,18})\z"


def find_field_changes(raw_invoices: DataFrame) -> DataFrame:
    """List tracked fields that differ from the invoice's previous version, with values as strings.

    Duplicate rows sort next to each other, so they produce no extra changes.
    """
    versions = with_running(
        raw_invoices.select(*VERSION_KEY, *TRACKED_FIELDS),
        ["record_number"],
        RECENCY_COLUMNS,
        before=previous_row(*TRACKED_FIELDS),
    )

    def build_change_entry(field: str) -> Column:
        old_value = col("before")[field]
        new_value = col(field)
        entry = struct(
            lit(field).alias("field_name"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )
        return when(~old_value.eqNullSafe(new_value), entry)

    return (
        versions.dropna(subset="before")
        .select(*VERSION_KEY, inline(array(*map(build_change_entry, TRACKED_FIELDS))))
        .dropna(subset="field_name")
    )


def find_vanished_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Find invoices that were open in one extract and missing from the next."""
    return (
        get_invoice_histories(raw_invoices)
        .withColumn("seen_again", lead("as_of_date").over(invoice_history_window()))
        .filter(is_open())
        .join(build_extract_calendar(raw_invoices).dropna(), "as_of_date")
        .filter(~col("seen_again").eqNullSafe(col("next_extract")))
        .select(
            "record_number",
            "as_of_date",
            "customer_id",
            "base_currency",
            "total_due_base",
            col("next_extract").alias("missing_from"),
            "seen_again",
        )
    )


def find_late_postings(raw_invoices: DataFrame) -> DataFrame:
    """Find invoices that first appear later than the first extract on or after their invoice date.

    ``missing_from`` is the first extract that should have included the invoice.
    """
    ranked = raw_invoices.withColumn("earliness", -unix_date("as_of_date"))
    extracts_since_issue = F.filter(
        "extract_days", lambda extract_date: extract_date >= col("invoice_date")
    )
    return (
        deduplicate_by_key(ranked, ["record_number"], ["earliness", "when_modified"])
        .withColumn(
            "extract_days", raw_invoices.agg(collect_set("as_of_date")).scalar()
        )
        .withColumn("missing_from", array_min(extracts_since_issue))
        .filter(col("missing_from") < col("as_of_date"))
        .select(
            "record_number",
            "created_at_entity_id",
            "base_currency",
            "total_amount_base",
            "invoice_date",
            "missing_from",
            col("as_of_date").alias("first_listed"),
            datediff("as_of_date", "invoice_date").alias("days_unlisted"),
        )
    )


def find_likely_duplicates(raw_invoices: DataFrame, within_days: int) -> DataFrame:
    """Find invoices with the same customer, currency and amount, at most ``within_days`` apart.

    Each invoice is compared only with the previous one, so a long series yields consecutive
    pairs rather than all combinations.
    """
    match_keys = ["customer_id", "transaction_currency", "total_amount"]
    order_cols = ["invoice_date", "record_number"]
    invoices = (
        get_latest_invoices(raw_invoices)
        .filter(col("total_amount") > 0)
        .dropna(subset=[*match_keys, *order_cols])
        .select(
            *match_keys,
            *order_cols,
            ascii_lower(trim("reference_number")).alias("buyers_order")
        )
    )
    days_apart = datediff("invoice_date", "before.invoice_date")
    same_reference = coalesce(
        col("buyers_order") == col("before.buyers_order"), lit(False)
    )
    return (
        with_running(
            invoices,
            match_keys,
            order_cols,
            before=previous_row(*order_cols, "buyers_order"),
        )
        .filter(days_apart <= within_days)
        .select(
            "record_number",
            "customer_id",
            "total_amount",
            col("before.record_number").alias("previous_record"),
            days_apart.alias("days_apart"),
            same_reference.alias("same_reference"),
        )
    )


def find_numbering_errors(raw_invoices: DataFrame) -> DataFrame:
    """Find gaps and reused serial numbers in each invoice number series."""
    invoice_number = col("invoice_number")
    serial = col("serial")
    previous_serial = col("previous")
    serial_counts = (
        get_latest_invoices(raw_invoices)
        .filter(invoice_number.rlike(INVOICE_NUMBER_PATTERN))
        .groupBy(
            regexp_extract(invoice_number, INVOICE_NUMBER_PATTERN, 1).alias("series"),
            regexp_extract(invoice_number, INVOICE_NUMBER_PATTERN, 2)
            .try_cast("bigint")
            .alias("serial"),
        )
        .agg(count("*").alias("holders"))
    )

    def build_finding(
        finding_type: str,
        first_serial: Column,
        last_serial: Column,
        invoice_count: Column,
    ) -> Column:
        return struct(
            first_serial.alias("first_serial"),
            last_serial.alias("last_serial"),
            lit(finding_type).alias("finding"),
            invoice_count.cast("bigint").alias("invoices"),
        )

    findings = array(
        when(
            serial > previous_serial + 1,
            build_finding("gap", previous_serial + 1, serial - 1, lit(0)),
        ),
        when(
            col("holders") > 1, build_finding("reused", serial, serial, col("holders"))
        ),
    )
    return (
        with_running(
            serial_counts, ["series"], ["serial"], previous=max_preceding(serial)
        )
        .select("series", inline(findings))
        .dropna(subset="finding")
    )


def draw_monetary_unit_sample(raw_invoices: DataFrame, draws: int) -> DataFrame:
    """Sample outstanding invoices at ``draws`` evenly spaced points of each currency's total owed.

    The number of draws up to a cumulative amount is ``floor(draws * amount / total)``. An
    invoice's ``hits`` is the difference between that count after and before adding its balance.
    """
    balance = col("total_due_base")
    outstanding = (
        get_latest_extract(raw_invoices)
        .filter(is_owed())
        .select("record_number", "base_currency", "customer_id", balance)
    )
    running_totals = with_running(
        outstanding,
        ["base_currency"],
        ["record_number"],
        ahead=sum_preceding(balance),
        total=sum_over_group(balance),
    )
    preceding_total = col("ahead")

    def count_draws_up_to(amount: Column) -> Column:
        return call_function("div", amount * draws, col("total"))

    hits = (
        count_draws_up_to(preceding_total + balance)
        - count_draws_up_to(preceding_total)
    ).cast("int")
    return running_totals.select(*outstanding.columns, hits.alias("hits")).filter(
        col("hits") > 0
    )
