"""Exact Jaccard self-join of documents using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical sets of shingles (*tokens*), and drop tokens that occur in only one set.
2. Partition similar sets into groups, each known to be internally connected.
3. Store the union of each group's tokens in the matrix, splitting large groups into *cells*.
4. Use every set as a query. Its overlap with a union is an upper bound on its overlap with each
   member, and its rarest tokens identify the only groups for which that bound can be high enough.
5. Compare the query with the members of only those cells that pass the bound.

No edge between groups is missed, regardless of the partition quality in step 2. Pairs within a
group are never enumerated, so a large cluster of near-duplicates costs about as much as the same
number of unrelated documents.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    least,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.llm.corpus import document_key, join_by_document
from duebook.llm.links import attach_to_pairs, with_component_label
from duebook.llm.shingles import summarise_shingle_sets, find_shared_tokens
from duebook.operators.graphs import connected_components, merge_components
from duebook.operators.salting import find_hot_keys, join_many_to_many, lookup
from duebook.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_cleanup,
)

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75

_BANDS = 8
_CELL_SIZE = 32


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it is
    shorter. Shingles are compared by 64-bit hash. Documents are connected if their Jaccard
    similarity is at least ``min_similarity``, and a component's id is its minimum ``doc_id``.

    Null texts and texts without words match nothing. Long texts are not truncated. Every row gets a
    result, even with a duplicate or null id; a component with only null ids has a null id. Empty
    input returns empty output, and other columns are ignored.
    """
    return _find_components(docs, shingle_words, min_similarity).select(
        "doc.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep one row, with all its columns, per component of :func:`jaccard_components`.

    The row with the smallest id is kept, nulls last. Ties are broken by the hash of the text and
    then by the hash of the whole row. Identical rows are reduced to one.
    """
    labelled = _find_components(docs, shingle_words, min_similarity)
    representatives = labelled.filter(col("doc") == col("first")).groupBy("doc").count()
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    unique_rows = join_by_document(
        rows, representatives.filter(col("count") == 1), "left_semi"
    )
    duplicate_keys, duplicate_count = materialize_and_count(
        representatives.filter(col("count") > 1)
    )
    if duplicate_count:
        min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduplicated = (
            join_by_document(rows, duplicate_keys, "left_semi")
            .groupBy("doc")
            .agg(min_hash_row)
        )
        unique_rows = unique_rows.unionByName(deduplicated)
    return unique_rows.select("row.*")


class _JaccardThreshold:
    """Overlap checks for a minimum Jaccard similarity, in integer arithmetic so ties are exact."""

    def __init__(self, similarity: float) -> None:
        if not 0 < similarity <= 1:
            raise ValueError("The least similarity must be above 0 and at most 1")
        self._part, self._whole = (
            Fraction(similarity).limit_denominator().as_integer_ratio()
        )

    def links(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether sets with these sizes and this overlap meet the threshold."""
        union_size = left_size + right_size - overlap
        return overlap.cast("bigint") * self._whole >= union_size * self._part

    def may_link(self, overlap: Column, size: Column) -> Column:
        """Check whether an overlap meets the threshold in the best case: a match with a subset."""
        return self.links(overlap, size, overlap)


def _find_components(
    docs: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return each row's ``doc`` and ``size``, with its component's ``first`` document and size."""
    threshold = _JaccardThreshold(min_similarity)

    def label_documents() -> DataFrame:
        set_summaries = materialize(summarise_shingle_sets(docs, shingle_words))
        total_size = set_summaries.agg(zeroifnull(F.sum("size"))).first()[0]
        sizes = set_summaries.select("key", "size").distinct()
        shared_tokens = find_shared_tokens(docs, shingle_words, total_size).join(
            sizes, "key"
        )
        sets = materialize(
            shared_tokens.filter(threshold.may_link(F.size("tokens"), col("size")))
        )
        groups = _partition(sets, threshold)
        queries = _build_query_sets(
            materialize(with_component_label(sets, "key", groups, "group")), threshold
        )
        components = merge_components(
            groups, connected_components(_find_group_edges(queries, threshold))
        )
        rows = with_component_label(set_summaries, "key", components, "component")
        component_id = when(col("size") == 0, xxhash64("doc")).otherwise(
            col("component")
        )
        return rows.select("doc", "size", component_id.alias("component"))

    rows = materialize_with_cleanup(label_documents)
    component_stats = rows.groupBy("component").agg(
        F.min("doc").alias("first"), count("*").alias("component_size")
    )
    return lookup(rows, materialize(component_stats), "component", "inner")


def _partition(sets: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Cluster similar sets into ``(node, root)`` groups, using a few comparisons per set.

    Sets share a bucket if their two smallest tokens in a hash band are equal. Each bucket's leader
    is the set with the lowest fraction of unshared tokens, most likely the original, and is
    compared with the other members.
    """

    def band_signature(band: int) -> Column:
        return F.slice(
            F.filter("tokens", lambda token: pmod(token, _BANDS) == band), 1, 2
        )

    rank = struct((-F.size("tokens") / col("size")).alias("oddness"), "size", "key")
    signatures = explode(array(*map(band_signature, range(_BANDS))))
    buckets = sets.select(rank.alias("rank"), signatures.alias("least")).filter(
        F.size("least") > 0
    )
    buckets = materialize(buckets.select("rank", xxhash64("least").alias("place")))
    leaders = buckets.groupBy("place").agg(F.min("rank")["key"].alias("other"))
    pairs = lookup(buckets, leaders, "place", "inner").select("rank.key", "other")
    candidate_pairs = pairs.toDF("one", "other").filter(col("one") != col("other"))
    return connected_components(_filter_similar_pairs(candidate_pairs, sets, threshold))


def _build_query_sets(members: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Keep the sets that may match outside their group, and assign each a ``cell`` of its group.

    Their ``tokens`` are reduced to those that also occur in another group, sorted rarest first.
    """
    entries = members.select(
        "key", "size", "group", explode_outer("tokens").alias("token")
    )
    group_counts = entries.groupBy("token").agg(count_distinct("group").alias("groups"))
    cross_group_tokens = materialize(group_counts.filter(col("groups") > 1)).hint(
        "shuffle_hash"
    )
    rarest_first = sort_array(collect_list(struct("groups", "token")))["token"]
    queries = materialize(
        lookup(entries, cross_group_tokens, "token", "inner")
        .groupBy("key", "size", "group")
        .agg(rarest_first.alias("tokens"))
        .filter(threshold.may_link(F.size("tokens"), col("size")))
    )
    cell_counts = queries.groupBy("group").agg(
        ceil(count("*") / _CELL_SIZE).alias("cells")
    )
    cell_id = xxhash64("group", pmod("key", "cells"))
    return materialize(
        lookup(queries, cell_counts, "group").withColumn("cell", cell_id).drop("cells")
    )


def _find_group_edges(queries: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Probe the matrix with all queries and return the pairs of groups with a verified match."""
    matrix = materialize(
        queries.groupBy(col("group").alias("other_group"), "cell").agg(
            array_distinct(flatten(collect_list("tokens"))).alias("union"),
            F.min("size").alias("least_size"),
        )
    )
    candidates = materialize(_find_candidate_groups(queries, threshold))
    probes = lookup(candidates, queries.drop("cell"), "key", "inner")
    probed_cells = join_many_to_many(
        probes, matrix, "other_group", find_hot_keys(candidates, "other_group")
    )
    max_overlap = F.size(array_intersect("union", "tokens"))
    passes_bound = threshold.links(max_overlap, col("size"), col("least_size"))
    candidate_cells = materialize(
        probed_cells.filter(passes_bound).select(
            col("key").alias("one"), "group", "cell"
        )
    )
    members = queries.select("cell", "key", "group").toDF(
        "cell", "other", "other_group"
    )
    edges = _filter_similar_pairs(
        lookup(candidate_cells, members, "cell", "inner"), queries, threshold
    )
    return edges.select("group", "other_group").toDF("one", "other")


def _find_candidate_groups(
    queries: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the ``(key, other_group)`` pairs where the group may contain a match for the query.

    The overlap of two sets is bounded by the number of tokens each has from their rarest shared
    token onward (the ``left`` column). Each match only needs to be found from its larger set, so
    only groups containing a set no larger than the query are considered.
    """
    suffix_size, size = col("left"), col("size")
    entries = (
        queries.withColumn("count", F.size("tokens"))
        .select(
            "key",
            "size",
            "group",
            "count",
            posexplode("tokens").alias("place", "token"),
        )
        .select(
            "key", "size", "group", "token", (col("count") - col("place")).alias("left")
        )
    )
    probes = entries.filter(threshold.may_link(suffix_size, size))
    postings = (
        entries.filter(threshold.links(suffix_size, size, size))
        .groupBy("token", col("group").alias("other_group"))
        .agg(F.min("size").alias("least_size"), F.max("left").alias("most_left"))
    )
    return (
        join_many_to_many(
            probes, materialize(postings), "token", find_hot_keys(probes, "token")
        )
        .filter((col("group") != col("other_group")) & (col("least_size") <= size))
        .filter(
            threshold.links(least(suffix_size, "most_left"), size, col("least_size"))
        )
        .select("key", "other_group")
        .distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Keep the pairs of sets that meet the Jaccard threshold."""
    pairs_with_sets = attach_to_pairs(
        pairs, sets.select("key", struct("size", "tokens"))
    )
    overlap = F.size(array_intersect("one_value.tokens", "other_value.tokens"))
    is_similar = threshold.links(
        overlap, col("one_value.size"), col("other_value.size")
    )
    return pairs_with_sets.filter(is_similar).drop("one_value", "other_value")
