"""Graph algorithms that resolve links of any depth in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from duebook.operators.salting import find_hot_keys, lookup
from duebook.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
)


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``(node, root)`` rows.

    A path ends at an id with no parent. If it enters a cycle, the root is the cycle's minimum id.

    Uses pointer jumping: each iteration doubles a node's path by appending the path of the node it
    has reached. If both paths have the same minimum id, that id was visited twice, so the combined
    path covers a full cycle and that id is the cycle's minimum.
    """
    null_root = lit(None).cast(links.schema["parent"].dataType)
    paths = links.select(
        "node",
        col("parent").alias("reached"),
        col("parent").alias("least"),
        null_root.alias("root"),
    )
    paths, unresolved_count = materialize_and_count(paths, col("root").isNull())
    while unresolved_count:
        previous_paths = paths
        extended_paths = _apply_pointer_jumping(paths, unresolved_count)
        paths, unresolved_count = materialize_and_count(
            extended_paths, col("root").isNull()
        )
        delete_materialized(previous_paths)
    return paths.select("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``(one, other)`` edges as ``(node, root)`` rows.

    A component's root is its minimum id, and only non-root nodes get a row. Each iteration links
    every node to its minimum neighbour and contracts the resulting trees, as in Boruvka's
    algorithm, so the edge count only decreases and adjacency lists are never collected.
    """
    edges, edge_count = _normalize_edges(edges)
    contractions = []
    while edge_count:
        neighbours = edges.union(edges.select("other", "one")).toDF("node", "neighbour")
        parent_links = neighbours.groupBy("node").agg(
            F.min("neighbour").alias("parent")
        )
        roots = find_roots(parent_links).filter(col("node") != col("root"))
        contractions.append(roots)
        previous_edges = edges
        contracted_edges = _contract_edges(edges, edge_count, roots)
        edges, edge_count = _normalize_edges(contracted_edges)
        delete_materialized(previous_edges)
    # Merge the contractions in reverse order, smallest first, so each is joined only once.
    components = contractions.pop() if contractions else edges.toDF("node", "root")
    for roots in reversed(contractions):
        components = materialize(merge_components(roots, components))
    return components


def merge_components(components: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Remap the roots of ``(node, root)`` rows using ``root_mapping``, and append its rows."""
    joined = lookup(components, root_mapping.toDF("root", "final"), "root")
    return joined.select("node", coalesce("final", "root").alias("root")).unionByName(
        root_mapping
    )


def _apply_pointer_jumping(paths: DataFrame, unresolved_count: int) -> DataFrame:
    unresolved = paths.filter(col("root").isNull())
    hot_keys = find_hot_keys(unresolved, "reached", row_count=unresolved_count)
    next_paths = paths.select("node", struct("reached", "least", "root")).toDF(
        "reached", "onward"
    )
    root = (
        when(col("onward").isNull(), col("reached"))
        .when(col("onward.root").isNotNull(), col("onward.root"))
        .when(col("least") == col("onward.least"), col("least"))
    )
    extended_paths = lookup(unresolved, next_paths, "reached", hot=hot_keys).select(
        "node",
        "onward.reached",
        least("least", "onward.least").alias("least"),
        root.alias("root"),
    )
    return paths.dropna(subset="root").unionByName(extended_paths)


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges, without self-loops and with the larger id first."""
    oriented = edges.filter(col("one") != col("other")).select(
        greatest("one", "other").alias("one"), least("one", "other").alias("other")
    )
    return materialize_and_count(oriented.distinct())


def _contract_edges(edges: DataFrame, edge_count: int, roots: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its root, if it has one."""
    hot_keys_by_endpoint = {
        endpoint: find_hot_keys(edges, endpoint, row_count=edge_count)
        for endpoint in ("one", "other")
    }
    for endpoint, hot_keys in hot_keys_by_endpoint.items():
        joined = lookup(edges, roots.toDF(endpoint, "root"), endpoint, hot=hot_keys)
        edges = joined.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
    return edges
