"""Mann-Kendall test for increasing or decreasing trends in a payer's delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    shiftright,
    sqrt,
    unix_date,
    when,
)

from duebook.functions.money import null_to_zero, safe_divide
from duebook.functions.scoring import delay_days
from duebook.operators.ordered import sum_preceding, with_running

# A trend is significant if the S statistic is more than this many standard deviations from zero.
CRITICAL_VALUE = 1.96

# Approximate maximum rows aggregated per task, regardless of table and input split size.
_ROWS_PER_TASK = 500_000
_PERIOD_KEYS = ("customerid", "level", "period")


def compute_delay_trends(payments: DataFrame) -> DataFrame:
    """Count each payer's concordant (slower) and discordant (faster) pairs and classify the trend.

    Pairs are counted without a self-join. The date range is bisected recursively, so any two dates
    fall into opposite halves of exactly one *period*. Running counts of each half, ordered by
    delay, then give the number of concordant and discordant pairs in that period.
    """
    rows = payments.dropna(
        subset=["customerid", "payment_date", "inv_age", "term_days"]
    )
    first_half = col("early")
    second_half = col("late")
    n = col("payments").cast("double")
    s_statistic = col("slower") - col("faster")
    threshold = CRITICAL_VALUE * sqrt(n * (n - 1) * (2 * n + 5) / 18)
    direction = when(s_statistic > threshold, "worsening").when(
        -s_statistic > threshold, "improving"
    )
    running_counts = {
        "quicker_early": sum_preceding("early"),
        "quicker_late": sum_preceding("late"),
    }
    return (
        with_running(
            _count_delays_by_period(rows), _PERIOD_KEYS, ["delay"], **running_counts
        )
        .groupBy("customerid")
        .agg(
            F.sum(when(col("level") == 0, first_half + second_half)).alias("payments"),
            F.sum(first_half * second_half).alias("tied"),
            F.sum(second_half * col("quicker_early")).alias("slower"),
            F.sum(first_half * col("quicker_late")).alias("faster"),
        )
        .withColumn("pairs", col("tied") + col("slower") + col("faster"))
        .select(
            "customerid",
            "payments",
            "pairs",
            "slower",
            "faster",
            safe_divide(s_statistic, col("pairs")).alias("trend"),
            direction.otherwise("none").alias("direction"),
        )
    )


def _count_delays_by_period(rows: DataFrame) -> DataFrame:
    """Count payments per payer and ``delay`` in the ``early`` and ``late`` half of each period.

    Each payment is counted once per bisection level. The exploded rows are repartitioned before
    aggregation, as the task that produces them would otherwise hold many times its input.
    """
    day = unix_date("payment_date").cast("bigint")
    payments = col("count")
    min_day, max_day, num_rows = rows.agg(
        null_to_zero(F.min(day)), null_to_zero(F.max(day)), count("*")
    ).first()
    num_levels = max((max_day - min_day).bit_length(), 1)
    num_partitions = max(
        num_rows * num_levels // _ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    half_index = call_function("shiftright", day - min_day, col("level"))
    second_half = payments * (half_index % 2)
    return (
        # Pre-aggregate by day and delay so that a high-volume payer doesn't skew one task.
        rows.groupBy("customerid", "payment_date", delay_days().alias("delay"))
        .count()
        .withColumn("level", explode(lit(list(range(num_levels)))))
        .withColumn("period", shiftright(half_index, 1))
        .repartition(num_partitions, *_PERIOD_KEYS, "delay")
        .groupBy(*_PERIOD_KEYS, "delay")
        .agg(
            F.sum(payments - second_half).alias("early"),
            F.sum(second_half).alias("late"),
        )
    )
