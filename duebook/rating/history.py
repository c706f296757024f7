"""Monthly and quarterly rating history.

Payments are pre-aggregated by customer and period, so downstream steps read at most one row per
customer and period, regardless of payment volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from duebook.functions.dates import period_start
from duebook.functions.scoring import payment_counts, summed_payment_counts
from duebook.rating.scores import with_rating

MONTHS_PER_QUARTER = 3


def count_per_period(payments: DataFrame, period: str) -> DataFrame:
    """Count payments per payer and ``period`` (month or quarter), excluding null IDs and dates."""
    start_date = period_start(col("payment_date"), period).alias("period")
    return (
        _filter_dated_payments(payments)
        .groupBy("customerid", start_date)
        .agg(*payment_counts())
    )


def compute_trailing_ratings(payments: DataFrame, months: int) -> DataFrame:
    """Rate each customer monthly over a trailing window of ``months``, including that month."""
    return (
        count_per_period(payments, "month")
        # Partition by customer so that aggregating the exploded rows needs no further shuffle.
        .repartition("customerid")
        .withColumn("months_later", explode(sequence(lit(0), lit(months - 1))))
        .withColumn("month_start", add_months("period", "months_later"))
        .filter(col("month_start") <= _get_last_period(payments, "month"))
        .groupBy("customerid", "month_start")
        .agg(*summed_payment_counts())
        .transform(with_rating)
    )


def count_bucket_transitions(payments: DataFrame) -> DataFrame:
    """Count quarter-over-quarter bucket transitions, including transitions to ``Inactive``."""
    customer_window = Window.partitionBy("customerid").orderBy("period")
    is_active_next_quarter = lead("period").over(customer_window) == add_months(
        "period", MONTHS_PER_QUARTER
    )
    next_bucket = when(
        is_active_next_quarter, lead("rating_bucket").over(customer_window)
    )
    from_bucket_window = Window.partitionBy("quarter_start", "from_bucket")
    return (
        with_rating(count_per_period(payments, "quarter"))
        .select(
            col("period").alias("quarter_start"),
            col("rating_bucket").alias("from_bucket"),
            next_bucket.otherwise("Inactive").alias("to_bucket"),
        )
        .filter(col("quarter_start") < _get_last_period(payments, "quarter"))
        .groupBy("quarter_start", "from_bucket", "to_bucket")
        .agg(count("*").alias("customers"))
        .withColumn(
            "share", col("customers") / F.sum("customers").over(from_bucket_window)
        )
    )


def _filter_dated_payments(payments: DataFrame) -> DataFrame:
    return payments.dropna(subset=["customerid", "payment_date"])


def _get_last_period(payments: DataFrame, period: str) -> Column:
    return (
        _filter_dated_payments(payments)
        .agg(period_start(F.max("payment_date"), period))
        .scalar()
    )
