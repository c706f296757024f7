"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised to their lowercase words. Two lines match if they are equal or within a small
word-level edit distance. Only the first occurrence in each connected group of matches is kept.

Any two similar lines share a candidate *bucket*, which is never expanded into all its pairs. Its
lines are first compared with a single leader, as are near-duplicates that share a block of their
SimHash signatures. Only lines that remain outside their bucket's largest group are then compared
with the rest, so the groups are the same as an all-pairs comparison of the corpus would produce.

Words are materialized once, as hashes, and later steps shuffle only a subset of them at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from duebook.functions.sets import null_safe_isin
from duebook.llm.corpus import document_key, join_by_document
from duebook.llm.edit_candidates import (
    EditThreshold,
    build_candidate_buckets,
    materialize_selected_texts,
)
from duebook.llm.edit_distance import is_within_edit_threshold, encode_words_as_chars
from duebook.llm.expressions import let
from duebook.llm.links import attach_to_pairs, with_component_label
from duebook.llm.simhash import MAX_SHORT_TEXT_WORDS, SimHash
from duebook.operators.graphs import connected_components, merge_components
from duebook.operators.salting import find_hot_keys, join_many_to_many, lookup
from duebook.operators.spread import build_hash_bucket_filters
from duebook.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    materialize_sequentially,
    materialize_with_cleanup,
)

MIN_SIMILARITY = 0.8

# Texts and their signatures are shuffled in sequential passes that reuse the same disk space.
_NUM_PASSES = 3
# Word hashes are stored compactly as long as they all fit in the Parquet row group's dictionary.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
}

_LATIN_1_LOWERCASE = "".join(filter(str.islower, map(chr, range(256))))
# Matches words separated by single spaces. Common letters are listed only for performance, as Java
# then matches them with a lookup table.
_WORDS_PATTERN = rf"[\p{{LD}}\p{{M}}](?: ?[{_LATIN_1_LOWERCASE}]+|[\p{{LD}}\p{{M}}])*+"


def deduplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    simhash: SimHash = SimHash(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. The similarity of two lines is 1 minus their word-level edit
    distance divided by the word count of the longer. The occurrence with the smallest ``doc_id``,
    then line number, is kept. Null ids sort last, and ties between different texts with the same id
    are broken by text hash. No similar pair is missed: ``simhash`` only affects which pairs are
    matched early.

    Lines without a letter or digit are always kept, so null and empty texts are unchanged. A text
    with all its lines removed becomes empty. Long texts and lines are not truncated. Rows with the
    same id and text count as one document and each get the same result. Empty input returns empty
    output. Result columns replace ``keep`` columns of the same name; other columns are ignored.
    """
    threshold = EditThreshold(min_similarity)
    removals = materialize_with_cleanup(
        lambda: _find_lines_to_remove(docs, threshold, simhash)
    )
    passthrough_cols = [
        name for name in keep if name not in ("text", "n_lines", "n_removed")
    ]
    rows = docs.select(
        document_key().alias("doc"), struct(*passthrough_cols).alias("kept"), "text"
    )
    remaining_text = when(col("removed").isNull(), col("text")).otherwise(
        let(split("text", "\n"), _join_remaining_lines)
    )
    cleaned = join_by_document(rows, removals).select(
        "kept",
        remaining_text.alias("text"),
        zeroifnull(regexp_count("text", lit("\n")) + 1).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("bigint").alias("n_removed"),
    )
    return cleaned.select("kept.*", "text", "n_lines", "n_removed")


def _find_lines_to_remove(
    docs: DataFrame, threshold: EditThreshold, simhash: SimHash
) -> DataFrame:
    """Return each ``doc`` that has lines to remove, with their line numbers in ``removed``."""
    is_long = array_size("words") > MAX_SHORT_TEXT_WORDS
    line_table, long_line_count = materialize_and_count(
        _build_line_table(docs, threshold), is_long, **_COMPACT_WRITE_OPTIONS
    )
    lines = line_table.filter(~col("is_text")).select("line", "place")
    texts = line_table.filter("is_text").select("line", "words", "widths")
    simhash_buckets = _drop_singleton_buckets(
        _build_simhash_buckets(texts, long_line_count, simhash)
    )
    candidate_buckets = materialize_with_cleanup(
        lambda: build_candidate_buckets(texts, threshold)
    )
    groups = materialize_with_cleanup(
        lambda: _cluster_similar_lines(
            texts, simhash_buckets, candidate_buckets, threshold
        )
    )
    exact_duplicates = (
        lines.groupBy("line").count().filter(col("count") > 1).select("line", "line")
    )
    labels = (
        exact_duplicates.union(groups)
        .union(groups.select("root", "root"))
        .toDF("line", "group")
    )
    # A group's id is its smallest line hash.
    line_groups = materialize(labels.groupBy("line").agg(F.min("group").alias("group")))
    labelled_lines = lookup(lines, line_groups.hint("shuffle_hash"), "line", "inner")
    occurrences = materialize(labelled_lines.select("group", "place"))
    delete_materialized(line_table, simhash_buckets, candidate_buckets)
    first_occurrences = materialize(
        occurrences.groupBy("group").agg(F.min("place").alias("first"))
    )
    occurrences_with_first = lookup(occurrences, first_occurrences, "group", "inner")
    duplicates = occurrences_with_first.filter(col("place") != col("first")).select(
        "place.*"
    )
    return duplicates.groupBy("doc").agg(collect_set("line_no").alias("removed"))


def _build_line_table(docs: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return, per ``line``, a row for each ``place`` and one ``is_text`` row with its word hashes."""
    is_text = col("is_text")
    return (
        _explode_normalised_lines(docs)
        .withColumn("is_text", explode_outer(lit([False, True])))
        .withColumn("place", when(~is_text, col("place")))
        .withColumn("words", when(is_text, col("words")))
        .distinct()
        .withColumn(
            "words", transform(split("words", " "), lambda word: xxhash64(word))
        )
        .withColumn("widths", threshold.widths(array_size("words")))
    )


def _explode_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return the ``place``, normalised ``words`` and hash key (``line``) of each line with a word."""
    keyed_docs = docs.select(document_key().alias("doc"), "text")
    lines = keyed_docs.select(
        "doc", posexplode_outer(split("text", "\n")).alias("line_no", "raw")
    )
    words = concat_ws(" ", regexp_extract_all(lower("raw"), lit(_WORDS_PATTERN), 0))
    return (
        lines.filter(col("raw").rlike(r"\p{LD}"))
        .select(struct("doc", "line_no").alias("place"), words.alias("words"))
        .withColumn("line", xxhash64("words"))
    )


def _build_simhash_buckets(
    texts: DataFrame, long_line_count: int, simhash: SimHash
) -> DataFrame:
    """Materialize ``(bucket, line)`` per SimHash block. Only long lines use wide vote counters."""

    def compute_buckets(condition: Column, is_short: bool) -> DataFrame:
        # Repartition first, because the words are cheaper to shuffle than their SimHash votes.
        repartitioned = texts.filter(condition).repartition("line")
        blocks = simhash.sign_hashes(repartitioned, "line", "words", is_short)
        return blocks.select(xxhash64("number", "block").alias("bucket"), "line")

    is_long = array_size("words") > MAX_SHORT_TEXT_WORDS
    length_classes = (
        [(~is_long, True), (is_long, False)] if long_line_count else [(~is_long, True)]
    )
    return materialize_sequentially(
        compute_buckets(pass_filter & length_filter, is_short)
        for length_filter, is_short in length_classes
        for pass_filter in build_hash_bucket_filters("line", _NUM_PASSES)
    )


def _cluster_similar_lines(
    texts: DataFrame,
    simhash_buckets: DataFrame,
    candidate_buckets: DataFrame,
    threshold: EditThreshold,
) -> DataFrame:
    """Return ``(node, root)`` components for the bucketed lines that match a different line."""
    all_buckets = simhash_buckets.unionByName(
        candidate_buckets, allowMissingColumns=True
    )
    encoded_lines = materialize_selected_texts(
        texts, all_buckets, encode_words_as_chars("words")
    )

    def filter_similar(pairs: DataFrame) -> DataFrame:
        is_similar = is_within_edit_threshold(
            col("one_value"), col("other_value"), threshold
        )
        return attach_to_pairs(pairs, encoded_lines).filter(is_similar)

    groups = connected_components(
        filter_similar(_pair_with_bucket_leader(all_buckets, threshold))
    )
    labelled = materialize(
        with_component_label(candidate_buckets, "line", groups, "group")
    )
    group_edges = filter_similar(_find_cross_group_pairs(labelled, threshold)).select(
        "one_group", "other_group"
    )
    return merge_components(
        groups, connected_components(group_edges.toDF("one", "other"))
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the ``(bucket, line)`` entries of multi-line buckets, and delete the materialized input.

    Nearly all buckets hold a single line, so map-side aggregation would not help. Hot buckets are
    detected by sampling and skip the shuffle entirely.
    """
    is_hot = null_safe_isin(
        "bucket", [row["bucket"] for row in find_hot_keys(entries, "bucket")]
    )
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    cold_batches = (
        entries.filter(pass_filter & ~is_hot)
        .withColumn("size", bucket_size)
        .filter("size > 1")
        .drop("size")
        for pass_filter in build_hash_bucket_filters("bucket", _NUM_PASSES)
    )
    members = materialize_sequentially([entries.filter(is_hot), *cold_batches])
    delete_materialized(entries)
    return members


def _pair_with_bucket_leader(buckets: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Pair each line with its bucket's smallest line hash, unless their sketches rule out a match."""
    leaders = buckets.groupBy("bucket").agg(
        F.min(struct("line", "outline")).alias("leader")
    )
    return (
        lookup(buckets, leaders, "bucket")
        .filter(col("line") != col("leader.line"))
        .filter(threshold.may_link(col("outline"), col("leader.outline")))
        .select(col("line").alias("one"), col("leader.line").alias("other"))
    )


def _find_cross_group_pairs(members: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Pair each line outside its bucket's largest group with the bucket's lines in other groups."""
    group_sizes = members.groupBy("bucket", "group").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("main")
    )
    hot_keys = find_hot_keys(members, "bucket")
    members_with_main = lookup(members, largest_groups, "bucket", "inner", hot_keys)
    minority_members = materialize(
        members_with_main.filter(col("group") != col("main"))
    )
    left_renames = {"line": "one", "group": "one_group", "outline": "one_outline"}
    pairs = join_many_to_many(
        members.withColumnsRenamed(left_renames),
        minority_members.withColumnsRenamed({"line": "other", "group": "other_group"}),
        "bucket",
        hot_keys,
    )
    needs_comparison = (col("one_group") == col("main")) | (
        col("one_group") < col("other_group")
    )
    may_match = threshold.may_link(col("one_outline"), col("outline"))
    return pairs.filter(needs_comparison & may_match).select(
        "one", "other", "one_group", "other_group"
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
