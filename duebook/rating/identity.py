"""Entity resolution: corporate groups, ID clustering by shared name, and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from duebook.functions.money import null_to_zero
from duebook.functions.scoring import on_time_score, summed_payment_counts
from duebook.functions.text import normalize_company_name
from duebook.operators.fuzzy import fuzzy_match_labels
from duebook.operators.graphs import connected_components, find_roots
from duebook.operators.salting import lookup
from duebook.rating.scores import count_per_payer
from duebook.sources.scratch import materialize


def rate_groups(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Group customers by ultimate parent and rate each group on all of its payments.

    If a customer has several parents, the smallest ID is used. Unknown parents and
    self-references are ignored.
    """
    nodes = customers.select(col("customer_id").alias("node")).dropna().distinct()
    parent_edges = (
        customers.select(
            col("customer_id").alias("node"), col("parent_id").alias("parent")
        )
        .filter(col("node") != col("parent"))
        .transform(lookup, nodes.toDF("parent"), "parent", "left_semi")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    members = materialize(_label_members(nodes, find_roots(parent_edges), "group_id"))
    payer_counts = count_per_payer(payments).withColumnRenamed(
        "customerid", "customer_id"
    )
    group_totals = (
        members.join(payer_counts, "customer_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), *summed_payment_counts())
    )
    return lookup(members, group_totals, "group_id").select(
        "customer_id",
        "group_id",
        "group_size",
        null_to_zero("payments").alias("group_payments"),
        on_time_score().alias("group_rating"),
    )


def cluster_by_name(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Cluster customer IDs linked, directly or transitively, by a shared normalized name.

    Each ID is linked only to the smallest ID with that name, which avoids all-pairs edges.
    """
    raw_names = customers.select("customer_id", "customer_name").union(
        payments.select("customerid", "customername")
    )
    normalized_names = materialize(
        raw_names.dropna(subset="customer_id")
        .distinct()
        .select("customer_id", normalize_company_name(col("customer_name")))
        .toDF("node", "name")
    )
    non_empty_names = normalized_names.filter(col("name") != "")
    shared_names = (
        non_empty_names.groupBy("name")
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter(col("other") < col("greatest"))
    )
    edges = lookup(non_empty_names, shared_names, "name", "inner").select(
        col("node").alias("one"), "other"
    )
    nodes = normalized_names.select("node").distinct()
    members = materialize(
        _label_members(nodes, connected_components(edges), "cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup(members, cluster_sizes, "cluster_id").select(
        "customer_id", "cluster_id", "cluster_size"
    )


def propose_agency_names(customers: DataFrame, agency: DataFrame) -> DataFrame:
    """Suggest the closest agency name, if any, for each customer name with no exact match.

    Names are normalized before comparison and must be within an edit distance of two. Ties are
    broken by taking the first name in code point order.
    """
    normalized_name = normalize_company_name(col("customer_name"))
    agency_names = agency.select("customer_name").dropna().distinct()
    unmatched_names = materialize(
        customers.select("customer_name")
        .dropna()
        .distinct()
        .join(agency_names, "customer_name", "left_anti")
        .withColumn("text", normalized_name)
    )
    candidates = materialize(
        agency.groupBy(normalized_name.alias("match")).agg(
            F.min("customer_name").alias("agency_name")
        )
    )
    best_matches = fuzzy_match_labels(unmatched_names.select("text"), candidates)
    return lookup(unmatched_names, best_matches, "text").select(
        "customer_name", col("label").alias("agency_name"), "distance"
    )


def _label_members(nodes: DataFrame, roots: DataFrame, label_col: str) -> DataFrame:
    """Label each ``customer_id`` with its root node, defaulting to the ID itself."""
    return nodes.join(roots, "node", "left").select(
        col("node").alias("customer_id"), coalesce("root", "node").alias(label_col)
    )
