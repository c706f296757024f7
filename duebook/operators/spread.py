"""Partitioning and broadcast helpers for distributing work evenly across the cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    lit,
    pmod,
    spark_partition_id,
)

# Groups with up to this many rows run in a single task, regardless of their share of the table.
SMALL_GROUP_ROWS_CONF = "spark.duebook.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 20_000
# Number of sampled rows required to treat a group as exceeding that threshold.
SAMPLES_PER_GROUP = 10
# This many rows of a few short columns use about 100 MB of executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; else Spark uses a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    An input with few partitions can be heavily skewed, e.g. when one Parquet row group holds all
    the data. Given at least half as many partitions as cores, rows are counted and shuffled only if
    one partition exceeds twice the per-core average; with fewer, they are always shuffled.
    A large input has enough partitions to keep all cores busy and is neither counted nor shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= 2 * cores:
        return df
    if num_partitions >= cores / 2:
        sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        if max(sizes, default=0) <= 2 * sum(sizes) / cores:
            return df
    return df.repartition(cores)


def build_hash_bucket_filters(hash_col: str, num_buckets: int) -> list[Column]:
    """Return one filter per bucket, splitting rows evenly by the non-null hash in ``hash_col``."""
    # Unlike a scalar literal, an array is not inlined by codegen, so all buckets reuse the same code.
    return [
        array_contains(lit([i]), pmod(hash_col, num_buckets))
        for i in range(num_buckets)
    ]


def get_small_group_threshold(df: DataFrame) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(
        df.sparkSession.conf.get(SMALL_GROUP_ROWS_CONF, str(DEFAULT_SMALL_GROUP_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
