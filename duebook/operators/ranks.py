"""Exact order statistics for groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from duebook.operators.ordered import count_preceding, sum_over_group, with_running


def select_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column]
) -> DataFrame:
    """Select each group's non-null values at the given ranks, counted in ascending order.

    Each keyword names an output column and maps the group's value count to a 1-based rank.
    Fractional ranks are rounded up. The count is also returned, as ``value_count``.
    """
    values = df.select(*keys, value_col).dropna(subset=value_col)
    ranked = with_running(
        values,
        keys,
        [value_col],
        _ahead=count_preceding(),
        _size=sum_over_group(lit(1)),
    )
    agg_exprs = [
        F.min(when(col("_ahead") + 1 >= rank_fn(col("_size")), col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    return ranked.groupBy(*keys).agg(count("*").alias("value_count"), *agg_exprs)
