"""Deduplication and upserts that keep the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc_nulls_last, row_number

from duebook.operators.spread import MAX_BROADCAST_ROWS


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` descending with nulls last.

    Spark applies the window group limit in each task before the shuffle, so even a heavily skewed
    key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter(col("_place") == 1).drop("_place")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Merge ``updates`` into ``target``, keeping the latest row per key by ``order_by``.

    ``target`` must have unique, non-null keys. ``updates`` is counted first, so it should be a
    plain scan. If it is small, its keys are broadcast and unaffected target rows are not shuffled.
    Otherwise both sides are shuffled together.
    """
    if updates.count() > max_broadcast_rows:
        return deduplicate_by_key(target.unionByName(updates), [key], order_by)
    updated_keys = broadcast(updates.select(key))
    candidates = target.join(updated_keys, key, "left_semi").unionByName(updates)
    merged = target.join(updated_keys, key, "left_anti").unionByName(
        deduplicate_by_key(candidates, [key], order_by)
    )
    return merged.select(*target.columns)
