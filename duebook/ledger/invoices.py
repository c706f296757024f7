"""Base views over the raw invoice rows, shared by all ledger reports.

The ledger arrives as month-end *extracts*. An invoice appears in every extract while it is open
and once more when it closes, and may be duplicated or corrected within an extract. After
deduplication it has at most one row per extract, so per-invoice window partitions stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    datediff,
    get,
    lit,
    posexplode,
    sort_array,
)

from duebook.functions.sets import null_safe_isin
from duebook.operators.latest import deduplicate_by_key
from duebook.operators.salting import find_hot_keys

# Invoice states.
POSTED = "Posted"
PARTIALLY_PAID = "Partially Paid"
PAID = "Paid"
WRITTEN_OFF = "Written Off"
REVERSED = "Reversed"

# Sort key for an invoice's rows; the highest value is the latest version.
RECENCY_COLUMNS = ("as_of_date", "when_modified")
# Rows with the same values in these columns are duplicates.
VERSION_KEY = ("record_number", *RECENCY_COLUMNS)


def deduplicate_versions(raw_invoices: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing only the ``VERSION_KEY`` columns."""
    return deduplicate_by_key(raw_invoices, VERSION_KEY, ["when_modified"])


def deduplicate_extracts(raw_invoices: DataFrame) -> DataFrame:
    """Keep the latest version of each invoice in every extract."""
    return deduplicate_by_key(
        raw_invoices, ["record_number", "as_of_date"], ["when_modified"]
    )


def get_invoice_histories(raw_invoices: DataFrame) -> DataFrame:
    """Return the result of :func:`deduplicate_extracts`, partitioned by invoice.

    Repartitioning before deduplication lets :func:`invoice_history_window` run without a second
    shuffle. Only hot keys (invoices with very many corrections or duplicates) are deduplicated
    beforehand, to limit skew.
    """
    hot_keys = {
        row["record_number"] for row in find_hot_keys(raw_invoices, "record_number")
    }
    is_hot_key = null_safe_isin("record_number", hot_keys - {None})
    partially_deduplicated = raw_invoices.filter(~is_hot_key).unionByName(
        deduplicate_extracts(raw_invoices.filter(is_hot_key))
    )
    return deduplicate_extracts(partially_deduplicated.repartition("record_number"))


def get_latest_extract(raw_invoices: DataFrame) -> DataFrame:
    """Return the latest version of each invoice in the most recent extract."""
    latest_extract_date = raw_invoices.agg(F.max("as_of_date")).scalar()
    return deduplicate_extracts(
        raw_invoices.filter(col("as_of_date") == latest_extract_date)
    )


def get_latest_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Return the latest version of each invoice across all extracts."""
    return deduplicate_by_key(raw_invoices, ["record_number"], RECENCY_COLUMNS)


def get_paid_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Return fully paid invoices with the payment columns used for customer ratings."""
    return (
        get_latest_invoices(raw_invoices)
        .dropna(subset="date_fully_paid")
        .withColumns(
            {
                "customerid": col("customer_id"),
                "payment_date": col("date_fully_paid"),
                "inv_age": datediff("date_fully_paid", "invoice_date"),
                "term_days": datediff("due_date", "invoice_date"),
            }
        )
    )


def build_extract_calendar(raw_invoices: DataFrame) -> DataFrame:
    """List each ``as_of_date`` with the date of the ``next_extract``.

    The calendar has at most one row per day, so it is broadcast. A shuffle join on the date
    would put a whole extract into one task.
    """
    extract_dates = col("days")
    return broadcast(
        raw_invoices.agg(sort_array(collect_set("as_of_date")).alias("days"))
        .select(
            extract_dates, posexplode(extract_dates).alias("position", "as_of_date")
        )
        .select(
            "as_of_date", get(extract_dates, col("position") + 1).alias("next_extract")
        )
    )


def invoice_history_window() -> WindowSpec:
    """Return a window partitioned by invoice and ordered by extract date."""
    return Window.partitionBy("record_number").orderBy("as_of_date")


def is_open() -> Column:
    """Check whether an invoice has a non-zero balance, either debit or credit."""
    return col("total_due_base") != 0


def is_owed() -> Column:
    """Check whether an invoice has a positive balance, treating null as false."""
    return coalesce(col("total_due_base") > 0, lit(False))
