"""Reconcile payment applications in the payment feed with paid totals in the invoice feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, try_variant_get, when

from duebook.functions.json_values import build_struct_type
from duebook.functions.money import null_to_zero
from duebook.operators.latest import deduplicate_by_key
from duebook.schemas import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    RAW_INVOICES_SCHEMA,
    subset_schema,
)
from duebook.sources.records import parse_typed_records, with_fields

PAYMENT_APPLIED_FIELDS = {"payment_id": "bigint", "applied": "variant"}
# An entry of a payment's "applied" list; the amount is in the invoice's transaction currency.
APPLIED_ENTRY_FIELDS = {"record_number": "bigint", "amount": MONEY_TYPE}


def explode_applied_entries(payment_records: DataFrame) -> DataFrame:
    """Explode ``applied`` into one row per entry, or one row of nulls if there are no entries."""
    entries = try_variant_get(
        "applied", "$", f"array<{build_struct_type(APPLIED_ENTRY_FIELDS)}>"
    )
    exploded_df = payment_records.withColumn("record", explode_outer(entries)).drop(
        "applied"
    )
    return with_fields(exploded_df, APPLIED_ENTRY_FIELDS)


def get_distinct_applications(entries_df: DataFrame) -> DataFrame:
    """Return the distinct ``(payment_id, record_number, amount)`` rows that contain no nulls."""
    return entries_df.select("payment_id", *APPLIED_ENTRY_FIELDS).distinct().dropna()


def reconcile_payments(invoice_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Compare each invoice's latest reported paid total with the sum of its applied payments."""
    order_columns = ["as_of_date", "when_modified", "total_paid"]
    invoices_df = parse_typed_records(
        invoice_lines,
        subset_schema(RAW_INVOICES_SCHEMA, "record_number", *order_columns),
    )
    reported_df = deduplicate_by_key(
        invoices_df.dropna(subset="record_number"), ["record_number"], order_columns
    ).select("record_number", null_to_zero("total_paid").alias("reported"))
    applied_df = (
        get_distinct_applications(
            explode_applied_entries(
                parse_typed_records(payment_lines, PAYMENT_APPLIED_FIELDS)
            )
        )
        .groupBy("record_number")
        .agg(F.sum("amount").alias("applied"), count("*").alias("applications"))
    )
    difference = null_to_zero("reported") - null_to_zero("applied")
    outcome = (
        when(col("reported").isNull(), "unknown_invoice")
        .when(difference == 0, "matched")
        .otherwise("mismatch")
    )
    return reported_df.join(applied_df, "record_number", "full").select(
        "record_number",
        null_to_zero("reported").alias("reported_paid"),
        null_to_zero("applied").alias("applied_amount"),
        null_to_zero("applications").alias("applications"),
        difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
        outcome.alias("outcome"),
    )
