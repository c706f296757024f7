"""Time-to-payment metrics: collection cohorts, survival curves and due date extensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    posexplode,
    product,
    when,
    year,
)

from duebook.functions.dates import period_start
from duebook.functions.money import money_total, safe_divide
from duebook.ledger.invoices import get_latest_invoices


def compute_collection_cohorts(raw_invoices: DataFrame, months: int) -> DataFrame:
    """Compute the share of each month's billing that was fully paid within 0 to ``months`` months."""
    amount = col("total_amount_base")
    cohort = col("cohort_month")
    paid_date = col("date_fully_paid")
    invoice_date = col("invoice_date")
    months_to_pay = (
        (year(paid_date) - year(invoice_date)) * 12
        + F.month(paid_date)
        - F.month(invoice_date)
    )
    collected_by_month = array(
        *(
            money_total(when(col("paid_after") <= month, amount))
            for month in range(months + 1)
        )
    )
    latest_extract_date = raw_invoices.agg(F.max("as_of_date")).scalar()
    return (
        get_latest_invoices(raw_invoices)
        .filter(invoice_date.isNotNull() & (amount > 0))
        .withColumn("paid_after", months_to_pay)
        .groupBy(
            "base_currency", period_start(invoice_date, "month").alias("cohort_month")
        )
        .agg(money_total(amount).alias("billed"), collected_by_month.alias("by_month"))
        .select("*", posexplode("by_month").alias("months_after", "collected"))
        .filter(add_months(cohort, "months_after") <= latest_extract_date)
        .select(
            "base_currency",
            cohort,
            "months_after",
            "billed",
            "collected",
            safe_divide(col("collected"), col("billed")).alias("collected_share"),
        )
    )


def estimate_survival_curve(raw_invoices: DataFrame) -> DataFrame:
    """Estimate the share of invoices still unpaid at each age, per entity (Kaplan-Meier).

    Open invoices are right-censored at the age they were last observed. The windows run over
    aggregated rows (one per age in days), not over individual invoices.
    """
    age = datediff(coalesce("date_fully_paid", "as_of_date"), "invoice_date")
    entity_window = Window.partitionBy("created_at_entity_id")
    survival_rate = 1 - col("paid") / col("at_risk")
    return (
        get_latest_invoices(raw_invoices)
        .filter((col("total_amount") > 0) & (age >= 0))
        .groupBy("created_at_entity_id", age.alias("age_days"))
        .agg(count("*").alias("leaving"), count("date_fully_paid").alias("paid"))
        .withColumn(
            "at_risk", F.sum("leaving").over(entity_window.orderBy(desc("age_days")))
        )
        .filter(col("paid") > 0)
        .select(
            "created_at_entity_id",
            "age_days",
            "at_risk",
            "paid",
            product(survival_rate)
            .over(entity_window.orderBy("age_days"))
            .alias("unpaid_share"),
        )
    )


def summarize_extensions(raw_invoices: DataFrame) -> DataFrame:
    """Count each customer's invoices with an extended due date, by when they were paid."""
    due_date = col("due_date")
    revised_due_date = col("revised_due_date")
    paid_date = col("date_fully_paid")
    is_extended = revised_due_date > due_date
    return (
        get_latest_invoices(raw_invoices)
        .groupBy("customer_id")
        .agg(
            count("*").alias("invoices"),
            count_if(is_extended).alias("extended_invoices"),
            avg(when(is_extended, datediff(revised_due_date, due_date))).alias(
                "mean_extension_days"
            ),
            count_if(
                is_extended & (paid_date > due_date) & (paid_date <= revised_due_date)
            ).alias("paid_in_extension"),
            count_if(is_extended & (paid_date > revised_due_date)).alias(
                "paid_after_extension"
            ),
            count_if(is_extended & paid_date.isNull()).alias("not_paid"),
        )
        .filter(col("extended_invoices") > 0)
    )
