"""Receivables aging: open balances by aging band and roll rates between bands."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lead, struct, when

from duebook.functions.money import money_total, safe_divide
from duebook.ledger.invoices import (
    build_extract_calendar,
    deduplicate_extracts,
    get_invoice_histories,
    is_open,
    is_owed,
    invoice_history_window,
)

# Inclusive upper bound of each aging band, in days past due.
BAND_LIMITS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}
OLDEST_BAND = "over_90"
DATED_BANDS = (*BAND_LIMITS, OLDEST_BAND)
UNDATED = "undated"
CLOSED = "closed"


def days_past_due() -> Column:
    """Return the days from the due date (the revised one, if set) to the extract date."""
    return datediff("as_of_date", coalesce("revised_due_date", "due_date"))


def aging_band(days: Column) -> Column:
    """Map a number of days past due to its aging band."""
    band = when(days.isNull(), UNDATED)
    for name, limit in BAND_LIMITS.items():
        band = band.when(days <= limit, name)
    return band.otherwise(OLDEST_BAND)


def compute_aging_balances(invoices_df: DataFrame) -> DataFrame:
    """Break down each customer's open balance by aging band, per extract and currency."""
    amount_due = col("total_due_base")
    band_totals = [
        money_total(when(col("band") == band, amount_due)).alias(
            f"days_{band}" if band[0].isdigit() else band
        )
        for band in (*DATED_BANDS, UNDATED)
    ]
    return (
        deduplicate_extracts(invoices_df)
        .filter(is_open())
        .withColumn("band", aging_band(days_past_due()))
        .groupBy("as_of_date", "customer_id", "base_currency")
        .agg(
            count("*").alias("open_invoices"),
            money_total(amount_due).alias("total_open"),
            *band_totals,
        )
    )


def compute_roll_rates(invoices_df: DataFrame) -> DataFrame:
    """Compute the share of each band's balance that rolls into each band in the next extract."""
    band = when(is_owed(), aging_band(days_past_due())).otherwise(CLOSED)
    next_row = lead(struct("as_of_date", "from_band")).over(invoice_history_window())
    is_in_next_extract = col("next_row.as_of_date") == col("next_extract")
    to_band = when(is_in_next_extract, col("next_row.from_band")).otherwise("missing")
    from_band_keys = ["as_of_date", "base_currency", "from_band"]
    from_band_total = F.sum("amount").over(Window.partitionBy(*from_band_keys))
    return (
        get_invoice_histories(invoices_df)
        .withColumn("from_band", band)
        .withColumn("next_row", next_row)
        .filter(col("from_band") != CLOSED)
        .join(build_extract_calendar(invoices_df).dropna(), "as_of_date")
        .groupBy(*from_band_keys, to_band.alias("to_band"))
        .agg(
            count("*").alias("invoices"), money_total("total_due_base").alias("amount")
        )
        .withColumn("roll_rate", safe_divide(col("amount"), from_band_total))
    )
