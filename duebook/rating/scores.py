"""Per-payer scores computed from the payment master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from duebook.functions.money import money_total, safe_divide
from duebook.functions.scoring import (
    MAX_SCORE,
    delay_days,
    delay_score,
    is_late,
    on_time_score,
    payment_counts,
    rating_bucket,
)
from duebook.operators.latest import deduplicate_by_key


def flag_delays(payments: DataFrame) -> DataFrame:
    """Return each payment with its late flag (1 or 0) and signed delay in days."""
    return payments.select(
        "payment_id",
        is_late().cast("int").alias("delayed_pay"),
        delay_days().alias("delayed_time"),
        "inv_age",
        "term_days",
        "customerid",
        "customername",
        "age_weighted_amount",
        "term_weighted_amount",
        "transaction_amount_in_usd",
        "before_due",
    )


def get_latest_payments(payment_versions: DataFrame) -> DataFrame:
    """Return the rating inputs from each payment's latest record; the greatest values break ties."""
    order_cols = ["entered_at", "customerid", "inv_age", "term_days"]
    valid_versions = payment_versions.select("payment_id", *order_cols).dropna(
        subset="payment_id"
    )
    return deduplicate_by_key(valid_versions, ["payment_id"], order_cols)


def count_per_payer(payments: DataFrame) -> DataFrame:
    """Count ``payments`` and ``late_payments`` for each non-null ``customerid``."""
    return (
        payments.dropna(subset="customerid")
        .groupBy("customerid")
        .agg(*payment_counts())
    )


def with_rating(counts: DataFrame) -> DataFrame:
    """Add ``sys_rating`` and ``rating_bucket`` to counts of payments and late payments."""
    scored = counts.withColumn("sys_rating", on_time_score())
    return scored.withColumn("rating_bucket", rating_bucket(col("sys_rating")))


def rate_payers(payments: DataFrame) -> DataFrame:
    """Compute each payer's payment counts, score and rating bucket."""
    return with_rating(count_per_payer(payments))


def summarize_payers(payments: DataFrame) -> DataFrame:
    """Return each payer's totals, on-time score (``rating``) and delay score (``rating1``)."""
    return (
        payments.groupBy("customerid")
        .agg(
            *payment_counts(),
            F.sum("transaction_amount_in_usd").alias(
                "total_transaction_amnt_weightage"
            ),
            avg(delay_days()).alias("avg_delayed_time"),
        )
        .select(
            "customerid",
            col("late_payments").alias("total_delayed_pays"),
            col("payments").alias("total_invoice_pays"),
            "total_transaction_amnt_weightage",
            on_time_score().alias("rating"),
            "avg_delayed_time",
            delay_score(col("avg_delayed_time")).alias("rating1"),
        )
    )


def compute_weighted_scores(payments: DataFrame) -> DataFrame:
    """Compute amount-weighted payer metrics, so one large late payment outweighs many small ones."""
    amount = col("transaction_amount_in_usd")
    total_amount = col("amount_usd")
    age_sum = col("dollar_days_taken")
    term_sum = col("dollar_days_allowed")
    return (
        payments.filter(amount > 0)
        .dropna(subset=["age_weighted_amount", "term_weighted_amount"])
        .groupBy("customerid")
        .agg(
            money_total(amount).alias("amount_usd"),
            money_total(when(~is_late(), amount)).alias("on_time_usd"),
            money_total(when(col("before_due") == 1, amount)).alias("early_usd"),
            F.sum("age_weighted_amount").alias("dollar_days_taken"),
            F.sum("term_weighted_amount").alias("dollar_days_allowed"),
        )
        .select(
            "customerid",
            total_amount,
            safe_divide(age_sum, total_amount).alias("weighted_age"),
            safe_divide(term_sum, total_amount).alias("weighted_term"),
            safe_divide(age_sum - term_sum, total_amount).alias("weighted_delay"),
            safe_divide(col("on_time_usd") * MAX_SCORE, total_amount).alias(
                "weighted_rating"
            ),
            safe_divide(col("early_usd"), total_amount).alias("early_share"),
        )
    )
