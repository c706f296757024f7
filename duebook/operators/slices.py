"""Range-partition the large groups of an ordered table into slices that each fit one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, get, row_number, struct, when, xxhash64

from duebook.functions.sets import serialize_struct, array_literal, null_safe_isin
from duebook.operators.spread import (
    SAMPLES_PER_GROUP,
    get_shuffle_partitions,
    get_small_group_threshold,
)

# Slices are hash-partitioned, so having several per partition balances the load.
SLICES_PER_PARTITION = 4


class SliceBoundaries:
    """Range boundaries on ``order_by`` that split the large groups of a materialized table.

    The boundaries come from a sample whose size scales with the number of shuffle partitions, not
    the row count. An unrepresentative sample can skew slice sizes but never affects correctness.
    """

    def __init__(
        self,
        df: DataFrame,
        row_count: int,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        self._columns = df.columns
        hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
        self._place_type = hashed_df.select(
            "_key_hash", *order_by
        ).schema.simpleString()
        # Cast to the boundary type once to avoid a cast in every comparison.
        sort_key = struct("_key_hash", *order_by).cast(self._place_type)
        self._placed = hashed_df.withColumn("_place", sort_key)
        rows_per_slice = max(
            get_small_group_threshold(df),
            row_count // (SLICES_PER_PARTITION * get_shuffle_partitions(df)),
        )
        self._cuts = self._choose(rows_per_slice) if row_count > rows_per_slice else []

    def __len__(self) -> int:
        return len(self._cuts)

    def all_rows(self, output_col: str) -> DataFrame:
        """Add a slice number that increases with the sort order and is null for small groups."""
        return self._number_slices(self._placed, output_col)

    def large_groups(self, output_col: str) -> DataFrame:
        """Return only the rows of split groups, with the same slice numbers as :meth:`all_rows`."""
        return self._number_slices(self._placed.filter(self._is_cut()), output_col)

    def _choose(self, rows_per_slice: int) -> list[Row]:
        """Pick every n-th sampled row of each group as a boundary, leaving small groups unsplit."""
        samples_per_slice = min(SAMPLES_PER_GROUP, rows_per_slice)
        group_window = Window.partitionBy("_key_hash").orderBy("_place")
        return (
            self._placed.sample(samples_per_slice / rows_per_slice, seed=0)
            # The sample has about 40 rows per shuffle partition, regardless of table size.
            .repartition(1)
            .withColumn("position", row_number().over(group_window))
            .filter(col("position") % samples_per_slice == 0)
            .sortWithinPartitions("_place")
            .select("_key_hash", serialize_struct(col("_place")).alias("place"))
            .collect()
        )

    def _is_cut(self) -> Column:
        return null_safe_isin(
            "_key_hash", {boundary["_key_hash"] for boundary in self._cuts}
        )

    def _number_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Count the boundaries before each row by binary search, resolving one bit per step."""
        slice_number = col(output_col)
        df = df.withColumn(output_col, when(self._is_cut(), 0))
        for power in reversed(range(len(self).bit_length())):
            pivots = self._constant(self._cuts[2**power - 1 :: 2 ** (power + 1)])
            bit = when(get(pivots, slice_number) < col("_place"), 1).otherwise(0)
            df = df.withColumn(output_col, slice_number * 2 + bit)
        return df.select(*self._columns, output_col)

    def _constant(self, boundaries: Sequence[Row]) -> Column:
        return array_literal(
            [boundary["place"] for boundary in boundaries], self._place_type
        )
