"""Payment behaviour analysis: late streaks, amount outliers and share of total receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct, when

from duebook.functions.money import null_to_zero, safe_divide
from duebook.functions.scoring import is_late
from duebook.operators.ordered import (
    count_preceding,
    sum_following,
    sum_over_group,
    sum_preceding,
    with_running,
)
from duebook.operators.ranks import select_values_at_ranks
from duebook.operators.salting import lookup

# Tukey's "far out" fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3
MIN_PAYMENTS_FOR_OUTLIERS = 8


def find_late_streaks(payments: DataFrame) -> DataFrame:
    """Find each customer's longest and current streak of consecutive late payments.

    Uses gaps-and-islands grouping: late payments followed by the same number of on-time payments
    belong to one streak. On-time payments sort first among rows with the same date and ID.
    """
    order_cols = ["payment_date", "payment_id", "late"]
    flagged_payments = (
        payments.dropna(subset=["customerid", "payment_date"])
        .withColumn("late", is_late())
        .select("customerid", *order_cols)
    )
    late = col("late")
    late_payment_date = when(late, col("payment_date"))
    streaks = (
        with_running(
            flagged_payments,
            ["customerid"],
            order_cols,
            on_time_later=sum_following((~late).cast("int")),
        )
        # Keep the last on-time payment so that customers who were never late still get a row.
        .filter(late | (col("on_time_later") == 0))
        .groupBy("customerid", "on_time_later")
        .agg(
            count_if(late).alias("length"),
            F.min(late_payment_date).alias("first_day"),
            F.max(late_payment_date).alias("last_day"),
        )
    )
    longest_then_earliest = struct("length", "on_time_later")
    current_streak_length = when(col("on_time_later") == 0, col("length"))
    return streaks.groupBy("customerid").agg(
        count_if(col("length") > 0).alias("streaks"),
        F.max("length").alias("longest_streak"),
        max_by("first_day", longest_then_earliest).alias("longest_from"),
        max_by("last_day", longest_then_earliest).alias("longest_to"),
        null_to_zero(F.max(current_streak_length)).alias("current_streak"),
    )


def find_amount_outliers(payments: DataFrame) -> DataFrame:
    """Return positive payments outside their payer's Tukey fences, using exact quartiles."""
    amount = col("transaction_amount_in_usd")
    positive_payments = (
        payments.dropna(subset="customerid")
        .filter(amount > 0)
        .select("payment_id", "customerid", amount)
    )
    quartiles = select_values_at_ranks(
        positive_payments,
        ["customerid"],
        "transaction_amount_in_usd",
        lower_quartile=lambda count: count / 4,
        upper_quartile=lambda count: count * 3 / 4,
    ).filter(col("value_count") >= MIN_PAYMENTS_FOR_OUTLIERS)
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    fence_offset = (q3 - q1) * IQR_MULTIPLIER
    outlier_side = when(amount > q3 + fence_offset, "high").when(
        amount < q1 - fence_offset, "low"
    )
    return (
        lookup(positive_payments, quartiles, "customerid", "inner")
        .select(*positive_payments.columns, q1, q3, outlier_side.alias("side"))
        .dropna(subset="side")
    )


def rank_by_receipts(payments: DataFrame) -> DataFrame:
    """Rank payers with positive total receipts, with their individual and cumulative shares."""
    amount = col("amount_usd")
    payer_totals = (
        payments.dropna(subset="customerid")
        .groupBy("customerid")
        .agg(F.sum("transaction_amount_in_usd").alias("amount_usd"))
        .filter(amount > 0)
        .withColumn("largest_first", -amount)
    )
    ranked = with_running(
        payer_totals,
        [],
        ["largest_first", "customerid"],
        payers_ahead=count_preceding(),
        amount_ahead=sum_preceding(amount),
        total=sum_over_group(amount),
    )
    cumulative_amount = col("amount_ahead") + amount
    total_amount = col("total")
    return ranked.select(
        "customerid",
        amount,
        (col("payers_ahead") + 1).alias("rank_no"),
        safe_divide(amount, total_amount).alias("share"),
        safe_divide(cumulative_amount, total_amount).alias("cumulative_share"),
    )
