"""Exact monetary sums and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from duebook.schemas import MONEY_TOTAL_TYPE


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def money_total(amount: Column | str) -> Column:
    """Sum amounts to the cent, ignoring nulls; return 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
