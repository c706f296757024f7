"""Rating rules for late payments, scores and rating buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from duebook.schemas import SCORE_TYPE

# The rating scale: the maximum score, the upper bounds of the two lower buckets, and the mean
# delay in days at which the delay score reaches the maximum.
MAX_SCORE = 5
BAD_MAX_SCORE = 2.5
AVERAGE_MAX_SCORE = 4
DELAY_SCALE_DAYS = 270
BUCKETS = ("Bad", "Average", "Good")
UNRATED = "Unrated"


def is_late() -> Column:
    """Check whether a payment exceeded its term. A null age or term counts as on time."""
    return coalesce(col("inv_age") > col("term_days"), lit(False))


def delay_days() -> Column:
    """Return the number of days by which a payment exceeded its term, negative if early."""
    return col("inv_age").cast("bigint") - col("term_days")


def payment_counts() -> list[Column]:
    """Return aggregate expressions that count ``payments`` and ``late_payments``."""
    return [count("*").alias("payments"), count_if(is_late()).alias("late_payments")]


def summed_payment_counts() -> list[Column]:
    """Roll up ``payments`` and ``late_payments`` counts from a finer grain."""
    return [F.sum(name).alias(name) for name in ("payments", "late_payments")]


def on_time_score(
    payments_col: str = "payments", late_payments_col: str = "late_payments"
) -> Column:
    """Scale the on-time rate to 0-5, rounded half up to six decimals; null with no payments."""
    points = ((col(payments_col) - col(late_payments_col)) * MAX_SCORE).cast(
        "decimal(20,0)"
    )
    return try_divide(points, col(payments_col)).cast(SCORE_TYPE)


def delay_score(mean_delay: Column) -> Column:
    """Scale a mean delay so that 270 days maps to 5. Higher is worse; the score is not clamped."""
    return mean_delay * MAX_SCORE / DELAY_SCALE_DAYS


def rating_bucket(score: Column) -> Column:
    """Map a score to its rating bucket. A score on a boundary falls into the lower bucket."""
    bad, average, good = BUCKETS
    return (
        when(score > AVERAGE_MAX_SCORE, good)
        .when(score > BAD_MAX_SCORE, average)
        .when(score >= 0, bad)
    )
