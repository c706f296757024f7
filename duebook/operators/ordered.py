"""Skew-resistant running aggregates over ordered groups of any size.

A plain window sends all rows of a key to one task. This module first range-partitions large groups
into *slices* by sort order. Window functions run within each slice, and the results are combined
with the aggregates of the group's other slices. Rows are shuffled once, as for a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    struct,
)

from duebook.functions.money import null_to_zero
from duebook.operators.slices import SliceBoundaries
from duebook.sources.scratch import materialize_and_count

_GROUP_COL = "_group"
_SLICE_COL = "_slice"
_ROW_COL = "_row"
_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate of ``value`` over the preceding, following or all rows of a group.

    ``combine`` merges the cross-slice aggregate (null if the group was not split) with the
    aggregate within the row's own slice.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    reach: Literal["before", "after", "all"] = "before"

    def over_slice(self, order_by: Sequence[str]) -> Column:
        """Aggregate all rows of one slice."""
        if self.aggregate is last:
            return max_by(self.value, struct(*order_by))
        return self.aggregate(self.value)

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window spec for ``reach``.

        Following rows use a reversed sort, as Spark evaluates growing frames in linear time but
        not shrinking ones.
        """
        direction = desc if self.reach == "after" else asc
        frame_end = Window.unboundedFollowing if self.reach == "all" else -1
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def sum_preceding(value: Column | str) -> RunningAggregate:
    """Sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_following(value: Column | str) -> RunningAggregate:
    """Sum over the following rows; 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, "after")


def sum_over_group(value: Column | str) -> RunningAggregate:
    """Sum over the whole group; null if all values are null."""
    return RunningAggregate(value, F.sum, coalesce, "all")


def count_preceding() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_preceding(lit(1))


def max_preceding(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows; null if they have no non-null value."""
    return RunningAggregate(value, F.max, greatest)


def min_following(value: Column | str) -> RunningAggregate:
    """Take the minimum over the following rows; null if they have no non-null value."""
    return RunningAggregate(value, F.min, least, "after")


def previous_row(*columns: str) -> RunningAggregate:
    """Take the previous row's columns as a struct, like ``lag``; null for the first row."""
    return RunningAggregate(
        struct(*columns), last, lambda carried, own: coalesce(own, carried)
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    Each keyword names an output column. Null keys form their own group, and with no keys all rows
    form one group. Ties are broken arbitrarily, but consistently across all aggregates. The input
    is materialized first, so pass only the columns you need.
    """
    if not keys:
        single_group = rows.withColumn("_everything", lit(0))
        return with_running(single_group, ["_everything"], order_by, **aggregates).drop(
            "_everything"
        )
    # The materialized row id breaks ties, so even duplicate rows can be split across slices.
    materialized, row_count = materialize_and_count(
        rows.withColumn(_ROW_COL, monotonically_increasing_id())
    )
    order_by = [*order_by, _ROW_COL]
    if boundaries := SliceBoundaries(materialized, row_count, keys, order_by):
        # Safe to broadcast: one row per slice, and the slice count scales with shuffle partitions.
        slice_offsets = _compute_slice_offsets(
            boundaries.large_groups(_SLICE_COL), keys, order_by, aggregates
        )
        windowed = (
            _add_window_aggregates(
                boundaries.all_rows(_SLICE_COL),
                [*keys, _SLICE_COL],
                order_by,
                aggregates,
            )
            .withColumn(_GROUP_COL, struct(*keys))
            .join(broadcast(slice_offsets), [_GROUP_COL, _SLICE_COL], "left")
        )
        offset_cols = {name: col("_carried")[name] for name in aggregates}
    else:
        windowed = _add_window_aggregates(materialized, keys, order_by, aggregates)
        offset_cols = dict.fromkeys(aggregates, lit(None))
    combined_cols = (
        agg.combine(offset_cols[name], col(name)) for name, agg in aggregates.items()
    )
    return windowed.select(*rows.columns, *combined_cols).toDF(
        *rows.columns, *aggregates
    )


def add_trailing_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add ``trailing``: the non-null values of up to ``window_size`` preceding rows, oldest first.

    Each group is numbered and split into chunks. The last rows of a chunk are replicated into the
    next one so that windows can span chunk boundaries.
    """
    chunk_size = max(_CHUNK_ROWS, window_size)
    row_chunk = floor(col("_position") / chunk_size)
    last_chunk = floor((col("_position") + window_size) / chunk_size)
    trailing_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_position")
        .rowsBetween(-window_size, -1)
    )
    return (
        with_running(rows, keys, order_by, _position=count_preceding())
        .withColumn("_chunk", explode(sequence(row_chunk, last_chunk)))
        .withColumn("trailing", collect_list(value_col).over(trailing_window))
        .filter(col("_chunk") == row_chunk)
        .drop("_position", "_chunk")
    )


def join_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the n-th row of ``left`` to the n-th row of ``right`` within each non-null key.

    Each side is sorted by all its columns in schema order, and unmatched rows are dropped. The
    matched rows are returned as the structs ``left`` and ``right``.
    """
    sides = [
        df.dropna(subset=keys).select(*keys, struct(*df.columns).alias(name))
        for name, df in (("left", left), ("right", right))
    ]
    unioned = sides[0].unionByName(sides[1], allowMissingColumns=True)
    numbered = with_running(
        unioned.withColumn("_is_left", col("left").isNotNull()),
        [*keys, "_is_left"],
        ["left", "right"],
        _position=count_preceding(),
    )
    return (
        numbered.groupBy(*keys, "_position")
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
        .select("left", "right")
        .dropna()
    )


def _add_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(agg.frame(keys, order_by))
            for name, agg in aggregates.items()
        }
    )


def _compute_slice_offsets(
    sliced_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice of a large group, aggregate the slices in its window frame."""
    offset_cols = [
        agg.aggregate(name).over(agg.frame([_GROUP_COL], [_SLICE_COL])).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        sliced_rows.groupBy(struct(*keys).alias(_GROUP_COL), _SLICE_COL)
        .agg(
            *(agg.over_slice(order_by).alias(name) for name, agg in aggregates.items())
        )
        .select(_GROUP_COL, _SLICE_COL, struct(*offset_cols).alias("_carried"))
    )


def _null_safe_add(carried: Column, own: Column) -> Column:
    return null_to_zero(carried) + null_to_zero(own)
