"""Salted joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join partition only if it is large in bytes. It misses
rows that compress well, and many-to-many keys with small inputs but a large output. This module
detects hot keys by sampling, assigns each of their rows a *salt*, and replicates the matching rows
on the other side once per salt.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from duebook.functions.sets import serialize_struct, array_literal
from duebook.operators.spread import (
    MAX_BROADCAST_ROWS,
    SAMPLES_PER_GROUP,
    get_shuffle_partitions,
    get_small_group_threshold,
)


def find_hot_keys(
    rows: DataFrame, *keys: str, row_count: int | None = None
) -> list[Row]:
    """Return the keys estimated to have too many rows for one task, with their sample ``count``.

    This triggers a Spark job unless ``row_count`` shows the input is small, so ``rows`` should be
    a plain scan.
    """
    group_threshold = get_small_group_threshold(rows)
    if row_count is not None and row_count <= group_threshold:
        return []
    sample_threshold = min(SAMPLES_PER_GROUP, group_threshold)
    sampled = rows.select(*keys).sample(sample_threshold / group_threshold, seed=0)
    return collect_most_frequent_keys(
        sampled.groupBy(*keys).count(), above=sample_threshold
    )


def collect_most_frequent_keys(key_counts: DataFrame, above: int) -> list[Row]:
    """Collect the keys whose ``count`` exceeds ``above``, most frequent first.

    The result is capped at the number of shuffle partitions, as any further key has fewer rows
    than an average partition.
    """
    frequent_keys = key_counts.filter(col("count") > above).orderBy(desc("count"))
    serialized_key = serialize_struct(struct(*key_counts.drop("count").columns))
    return (
        frequent_keys.limit(get_shuffle_partitions(key_counts))
        .withColumn("_key_text", serialized_key)
        .collect()
    )


def lookup(
    rows: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: list[Row] | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``summary`` with few rows per key, salting the hot keys.

    ``how`` is ``inner`` or any left join type. Pass the ``hot`` keys if they are already known.
    The salt is hashed from all columns of ``rows``, so pass only the columns you need.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot = find_hot_keys(rows, *join_keys) if hot is None else hot
    rows, summary, salt_cols = _add_salt(rows, summary, hot, "_salt")
    return rows.join(summary, [*join_keys, *salt_cols], how).drop(*salt_cols)


def lookup_with_size_hint(
    rows: DataFrame,
    summary: DataFrame,
    summary_row_count: int,
    on: str,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup`, but broadcast a small, narrow ``summary`` to avoid a shuffle."""
    if summary_row_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(summary), on, how)
    return lookup(rows, summary, on, how)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_left: list[Row],
    hot_right: list[Row] | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on the join key.

    The hot keys from :func:`find_hot_keys` are passed in so that they can be computed from a
    cheaper table. If ``hot_right`` is omitted, it is computed from ``right``.
    """
    hot_right = find_hot_keys(right, on) if hot_right is None else hot_right
    left, right, left_salt_cols = _add_salt(left, right, hot_left, "_left_salt")
    right, left, right_salt_cols = _add_salt(right, left, hot_right, "_right_salt")
    return left.join(right, [on, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def _add_salt(
    rows: DataFrame, other: DataFrame, hot: list[Row], salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``rows``, replicate ``other`` per salt, and return both with the salt column names.

    With no hot keys, both inputs are returned unchanged with an empty list.
    """
    if not hot:
        return rows, other, []
    # Hot keys share a budget of one salt per shuffle partition, which also bounds replication.
    salts_per_sample = get_shuffle_partitions(rows) / sum(row["count"] for row in hot)
    join_keys = [name for name in hot[0].asDict() if name not in ("count", "_key_text")]
    key_type = rows.select(*join_keys).schema.simpleString()
    hot_key_array = array_literal([row["_key_text"] for row in hot], key_type)
    salt_count_array = array_literal(
        [str(ceil(row["count"] * salts_per_sample)) for row in hot], "int"
    )
    salt_counts = rows.sparkSession.range(1, numPartitions=1).select(
        inline(arrays_zip(hot_key_array, salt_count_array)).alias("_hot_key", "_salts")
    )
    is_hot = struct(*join_keys) == col("_hot_key")
    num_salts = coalesce("_salts", lit(1))
    # Unlike a random salt, this is deterministic across task retries. Adding the partition id
    # spreads duplicate rows across salts.
    row_salt = pmod(
        F.hash(*rows.columns).cast("bigint") + spark_partition_id(), num_salts
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    rows, other = (
        side.join(broadcast(salt_counts), is_hot, "left").select(
            *side.columns, salt.alias(salt_col)
        )
        for side, salt in ((rows, row_salt), (other, all_salts))
    )
    return rows, other, [salt_col]
