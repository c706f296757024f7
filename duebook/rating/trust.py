"""Rating reliability: confidence intervals, deduplicated or cross-source comparisons, backtests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt

from duebook.functions.money import clamp, safe_divide
from duebook.functions.scoring import (
    MAX_SCORE,
    UNRATED,
    on_time_score,
    rating_bucket,
    summed_payment_counts,
)
from duebook.rating.history import count_per_period
from duebook.rating.scores import rate_payers

# The z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_confidence_intervals(payments: DataFrame) -> DataFrame:
    """Compute each score's 95% Wilson interval and flag whether it lies within a single bucket.

    The mart's rating ignores sample size; the interval distinguishes one payment from a thousand.
    """
    payment_count = col("payments")
    on_time_count = payment_count - col("late_payments")
    center = on_time_count + Z_95**2 / 2
    margin = Z_95 * sqrt(
        on_time_count / payment_count * col("late_payments") + Z_95**2 / 4
    )

    def to_score(bound: Column) -> Column:
        return clamp(bound / (payment_count + Z_95**2) * MAX_SCORE, 0, MAX_SCORE)

    is_same_bucket = rating_bucket(col("lowest_rating")) == rating_bucket(
        col("highest_rating")
    )
    return (
        rate_payers(payments)
        .withColumn("lowest_rating", to_score(center - margin))
        .withColumn("highest_rating", to_score(center + margin))
        .withColumn("bucket_is_sure", is_same_bucket)
    )


def compare_ratings(
    payments: DataFrame, other_payments: DataFrame, prefix: str
) -> DataFrame:
    """Rate each payer on two payment datasets, adding ``prefix`` to the columns of the second.

    A payer missing from a dataset gets 0 payments, a null score and the ``Unrated`` bucket for it.
    """
    rating_cols = ["payments", "sys_rating", "rating_bucket"]
    prefixed_cols = [f"{prefix}_{name}" for name in ("payments", "rating", "bucket")]
    ratings, other_ratings = (
        rate_payers(df).select("customerid", *rating_cols)
        for df in (payments, other_payments)
    )
    return (
        ratings.join(
            other_ratings.toDF("customerid", *prefixed_cols), "customerid", "full"
        )
        .fillna(0, ["payments", f"{prefix}_payments"])
        .fillna(UNRATED)
    )


def backtest(payments: DataFrame) -> DataFrame:
    """Compute each quarter's late-payment rate by the payers' rating bucket from prior quarters.

    ``expected_late_share`` is the rate expected if every payer had kept its historical late rate.
    """
    history_window = (
        Window.partitionBy("customerid")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_bucket = coalesce(
        rating_bucket(on_time_score("before", "late_before")), lit(UNRATED)
    )
    expected_late = col("payments") * safe_divide(col("late_before"), col("before"))
    return (
        count_per_period(payments, "quarter")
        .withColumn("before", F.sum("payments").over(history_window))
        .withColumn("late_before", F.sum("late_payments").over(history_window))
        .groupBy(
            col("period").alias("quarter_start"), prior_bucket.alias("prior_bucket")
        )
        .agg(
            count("*").alias("customers"),
            *summed_payment_counts(),
            safe_divide(F.sum("late_payments"), F.sum("payments")).alias("late_share"),
            safe_divide(F.sum(expected_late), F.sum("payments")).alias(
                "expected_late_share"
            ),
        )
    )
