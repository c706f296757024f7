"""Exact string similarity join for edit distances up to 2, without a cross join.

When a string is split into five segments, any two edits leave at least three of them unchanged.
Two strings are therefore a candidate pair only if they match outside two segments (based on Li et
al., "Pass-Join", VLDB 2011). In oversized blocks, the remaining characters must also match after
up to two deletions from each string (based on Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). Neither filter produces false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, pairwise, product
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    overlay,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from duebook.operators.salting import lookup
from duebook.operators.spread import broadcast_if_small, get_shuffle_partitions
from duebook.sources.scratch import materialize_and_count

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 5
# Blocks with more dictionary strings per signature than this are split into sub-blocks.
MAX_BLOCK_SIZE = 32


class _GapLayout(NamedTuple):
    """Two gaps in a string, each a segment range and its length change (stretch) due to edits."""

    start1: int
    end1: int
    stretch1: int
    start2: int
    end2: int
    stretch2: int


def fuzzy_match_labels(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each string to the ``label`` of the closest dictionary entry within two edits.

    ``dictionary`` is a materialized table of distinct strings and their labels. Ties resolve to
    the smallest label. Returns ``(text, distance, label)``. Distances are tried in ascending order
    on the strings still unmatched, and only the last pass generates candidate pairs.
    """
    entries = dictionary.toDF("text", "label").filter(col("text") != "")
    unmatched = texts.toDF("text").filter(col("text") != "").distinct()
    matches = []
    for distance, matcher in enumerate(
        (_match_exact, _match_one_edit, _match_two_edits)
    ):
        results, unmatched_count = materialize_and_count(
            matcher(unmatched, entries), col("label").isNull()
        )
        matches.append(
            results.dropna().select("text", lit(distance).alias("distance"), "label")
        )
        unmatched = results.filter(col("label").isNull()).select("text")
        if not unmatched_count:
            break
    return reduce(DataFrame.unionByName, matches)


def similar_texts(
    texts: DataFrame, dictionary: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Join two single-column DataFrames on a Levenshtein distance of at most 2.

    Returns distinct ``(text, match, distance)`` rows. Null and empty strings never match.
    """
    layouts = list(_generate_gap_layouts())
    probe_signatures = _build_two_edit_signatures(texts, layouts)
    entry_signatures = _build_two_edit_signatures(
        dictionary,
        [layout for layout in layouts if layout.stretch1 == layout.stretch2 == 0],
    )
    blocks = entry_signatures.groupBy("signature").agg(
        (count("*") > max_block_size).alias("crowded")
    )
    oversized_blocks = broadcast_if_small(
        *materialize_and_count(blocks.filter("crowded"))
    )
    return (
        _build_blocking_keys(probe_signatures, oversized_blocks)
        .join(
            _build_blocking_keys(entry_signatures, oversized_blocks).toDF(
                "match", "key"
            ),
            "key",
        )
        .select(
            "text",
            "match",
            levenshtein("text", "match", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _match_exact(texts: DataFrame, entries: DataFrame) -> DataFrame:
    return texts.join(entries, "text", "left")


def _match_one_edit(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each string to the smallest label among the entries within one edit.

    Two strings are within one edit if and only if they match around a gap of at most one
    character. They then also match outside the segment (one of three) that contains the gap. A
    string has two gaps per character, so gaps are generated only for segments whose signature
    also occurs on the other side. The merge hints force sort-merge joins, because Spark would
    underestimate the exploded segments and gaps and broadcast them.
    """

    def explode_gap_keys(
        signatures: DataFrame, other_signatures: DataFrame
    ) -> DataFrame:
        other_hashes = other_signatures.select("outside").distinct().hint("merge")
        candidates = lookup(signatures, other_hashes, "outside", "left_semi")
        text, gap = col("text"), col("gap")
        prefix = left(text, shiftright(gap, 1))
        suffix = substr(text, shiftright(gap + 1, 1) + 1)
        gaps = explode(sequence(2 * col("start"), 2 * col("end")))
        return (
            candidates.withColumn("gap", gaps)
            .withColumn("key", array(prefix, suffix))
            .drop("gap")
        )

    probe_signatures = _build_one_edit_signatures(texts, stretches=[-1, 0, 1])
    entry_signatures = _build_one_edit_signatures(entries, stretches=[0])
    min_labels = (
        explode_gap_keys(entry_signatures, probe_signatures)
        .groupBy("key")
        .agg(F.min("label").alias("label"))
    )
    matches = explode_gap_keys(probe_signatures, entry_signatures).join(
        min_labels.hint("merge"), "key"
    )
    return texts.join(
        matches.groupBy("text").agg(F.min("label").alias("label")), "text", "left"
    )


def _build_one_edit_signatures(rows: DataFrame, stretches: list[int]) -> DataFrame:
    """Split ``text`` into three segments and return a signature row per segment and stretch.

    ``start`` and ``end`` bound the segment, and ``outside`` hashes the characters around it. A
    stretch is the length change caused by an edit. Boundaries are based on the length of the
    matching dictionary string, which is the length of ``text`` minus the stretch.
    """
    text = col("text")
    segment_index = col("third")
    length_delta = col("stretch")
    dictionary_length = F.length(text) - length_delta
    start = floor(segment_index * dictionary_length / 3).cast("int")
    end = floor((segment_index + 1) * dictionary_length / 3).cast("int") + length_delta
    signature = xxhash64(
        dictionary_length, segment_index, left(text, start), substr(text, end + 1)
    )
    return (
        rows.withColumn("third", explode(lit([0, 1, 2])))
        .withColumn("stretch", explode(lit(stretches)))
        .filter(start <= end)
        .select(
            *rows.columns,
            start.alias("start"),
            end.alias("end"),
            signature.alias("outside"),
        )
    )


def _match_two_edits(texts: DataFrame, entries: DataFrame) -> DataFrame:
    pairs = similar_texts(texts, entries.select("text"))
    labelled_pairs = pairs.join(entries.toDF("match", "label"), "match")
    return labelled_pairs.groupBy("text").agg(F.min("label").alias("label"))


def _generate_gap_layouts() -> Iterator[_GapLayout]:
    """Yield a layout for each pair of excluded segments and each possible length change.

    Adjacent segments form a single gap, which also covers both edits falling in one segment.
    """
    for first, second in combinations(range(NUM_SEGMENTS), 2):
        if second == first + 1:
            for length_delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1):
                yield _GapLayout(first, first, 0, first, second + 1, length_delta)
        else:
            for first_delta, second_delta in product((-1, 0, 1), repeat=2):
                yield _GapLayout(
                    first, first + 1, first_delta, second, second + 1, second_delta
                )


def _build_two_edit_signatures(
    texts: DataFrame, layouts: Sequence[_GapLayout]
) -> DataFrame:
    """Hash the characters outside each layout's gaps, and return those inside as ``rest``.

    Segment boundaries are based on the length of the matching dictionary string, which is the
    length of ``text`` minus both stretches.
    """
    text, length = col("text"), col("length")
    first_delta = col("stretch1")
    total_delta = col("stretch1") + col("stretch2")
    dictionary_length = length - total_delta

    def segment_offset(segment_col: str) -> Column:
        return floor(col(segment_col) * dictionary_length / NUM_SEGMENTS).cast("int")

    split_points = {
        "cut0": lit(0),
        "cut1": segment_offset("start1"),
        "cut2": segment_offset("end1") + first_delta,
        "cut3": segment_offset("start2") + first_delta,
        "cut4": segment_offset("end2") + total_delta,
        "cut5": length,
    }
    spans = [(col(start), col(end)) for start, end in pairwise(split_points)]
    substrings = [text.substr(start + 1, end - start) for start, end in spans]
    layout_array = expr(
        f"array({', '.join(f'struct{tuple(layout)}' for layout in layouts)})"
    )
    return (
        texts.toDF("text")
        .filter(text != "")
        .distinct()
        # Spark would size partitions by the input strings, not the many signatures each expands to.
        .repartition(get_shuffle_partitions(texts))
        .select(text, F.length(text).alias("length"))
        .select("*", inline(layout_array).alias(*_GapLayout._fields))
        .withColumns(split_points)
        .filter(reduce(and_, (start <= end for start, end in spans)))
        .select(
            text,
            xxhash64(dictionary_length, "start1", "end2", *substrings[0::2]).alias(
                "signature"
            ),
            concat(*substrings[1::2]).alias("rest"),
        )
    )


def _build_blocking_keys(
    signatures: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    """Key strings by signature and, in oversized blocks, by each deletion variant of ``rest``."""
    return (
        signatures.join(oversized_blocks, "signature", "left")
        .withColumn("rest", when(col("crowded"), col("rest")).otherwise(""))
        .withColumn("deleted", F.length("rest") + 1)
        .transform(_expand_deletions)
        .transform(_expand_deletions)
        .select("text", xxhash64("signature", "rest").alias("key"))
        # Deduplicate, as different deletions often yield the same key. The join reuses this shuffle.
        .repartition("key")
        .distinct()
    )


def _expand_deletions(rows: DataFrame) -> DataFrame:
    """Explode ``rest`` into its single-character deletions before position ``deleted``.

    The unchanged value is also kept, with ``deleted`` set to 0.
    """
    position = col("deleted")
    positions = sequence(lit(0), greatest(position - 1, lit(0)))
    deletion_variant = when(position > 0, overlay("rest", lit(""), position, 1))
    return rows.withColumn("deleted", explode(positions)).withColumn(
        "rest", deletion_variant.otherwise(col("rest"))
    )
