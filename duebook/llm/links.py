"""Helpers shared by the line-level and document-level similarity joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from duebook.operators.salting import find_hot_keys, lookup
from duebook.sources.scratch import materialize_and_count


def attach_to_pairs(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``one_value`` and ``other_value`` onto the distinct ``(one, other)`` key pairs.

    ``values`` has two columns: a unique key and its value. Hot keys are spread out to avoid skew.
    """
    distinct_pairs, pair_count = materialize_and_count(pairs.distinct())
    pairs = distinct_pairs
    for key_col in ("one", "other"):
        hot_keys = find_hot_keys(distinct_pairs, key_col, row_count=pair_count)
        pairs = lookup(
            pairs, values.toDF(key_col, f"{key_col}_value"), key_col, "inner", hot_keys
        )
    return pairs


def with_component_label(
    df: DataFrame, node_col: str, components: DataFrame, label_col: str
) -> DataFrame:
    """Add each node's component root as ``label_col``, defaulting to the node itself."""
    joined = lookup(
        df, components.select("node", "root").toDF(node_col, label_col), node_col
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))
