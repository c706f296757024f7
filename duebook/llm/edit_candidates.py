"""Candidate generation (blocking) for an edit-similarity self-join of lines, with no false negatives.

Each line is split into more *segments* than its edit budget, so any similar line of equal or
shorter length contains one of them as a word n-gram near the same position (Li, Deng, Wang and
Feng, 2011). Each such pair becomes a bucket. Hot segments, such as a passage that many lines quote,
are not expanded into pairs. Those lines are bucketed by their rarest words instead (prefix
filtering), at least one of which must survive the edits. In a large corpus even a rare word occurs
in many unrelated lines, so each line carries a *sketch* (the ``outline`` column) that prunes most
false positives before any pair is materialized or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.functions.sets import null_safe_isin
from duebook.operators.salting import find_hot_keys, lookup, lookup_with_size_hint
from duebook.operators.spread import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    build_hash_bucket_filters,
)
from duebook.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
    materialize_sequentially,
)

_SEGMENT_WORDS = 4
# A segment with more probes than this is hot: its potential matches are bucketed by rare words.
_SMALL_PROBE_COUNT = 32
# Data with one entry per word is shuffled in sequential passes that reuse the same disk space.
_NUM_PASSES = 8
# Each word of a line sets one bit in one of these 64-bit masks of the line's sketch.
_MASK_COLUMNS = [f"mask{i}" for i in range(8)]


@dataclass(frozen=True)
class EditThreshold:
    """Edit, length and segment bounds implied by a minimum similarity. Sizes are in words."""

    similarity: float

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("The least similarity must be above 0 and at most 1")

    def edits(self, size: Column) -> Column:
        """Return the edit budget: the maximum distance to a match of equal or shorter length."""
        return (size * (1 - self.similarity) + 1e-9).cast("int")

    def reach(self, overlap: Column) -> Column:
        """Return the maximum size of similar lines that have ``overlap`` words in common."""
        return ((overlap + 1e-6) / self.similarity).cast("int")

    def width(self, size: Column) -> Column:
        """Return a segment width that splits a line into more segments than its edit budget."""
        return least((size / (self.edits(size) + 1)).cast("int"), lit(_SEGMENT_WORDS))

    def widths(self, size: Column) -> Column:
        """Return the distinct segment widths of a line and of any longer line that may match it."""
        sizes_with_edits = F.filter(
            sequence(size, self.reach(size)), lambda n: self.edits(n) > 0
        )
        distinct_widths = array_distinct(transform(sizes_with_edits, self.width))
        # If the maximum width fits without rounding the edit budget down, it fits all longer lines.
        fits_max_width = (
            size > _SEGMENT_WORDS * (size * (1 - self.similarity) + 1) + 1e-6
        )
        return when(
            fits_max_width & (self.edits(size) > 0), lit([_SEGMENT_WORDS])
        ).otherwise(distinct_widths)

    def may_link(self, left: Column, right: Column) -> Column:
        """Check whether two sketches allow a match in their bucket. Null sketches always pass.

        Each bit set in only one sketch represents a distinct word that requires an edit.
        """
        max_edits = self.edits(greatest(left["size"], right["size"]))

        def is_within_budget(a: Column, b: Column) -> Column:
            exclusive_bit_counts = (
                bit_count(a[mask].bitwiseAND(bitwise_not(b[mask])))
                for mask in _MASK_COLUMNS
            )
            return sum(exclusive_bit_counts) <= max_edits

        sizes_compatible = (left["size"] <= right["reach"]) & (
            right["size"] <= left["reach"]
        )
        return coalesce(
            sizes_compatible
            & is_within_budget(left, right)
            & is_within_budget(right, left),
            lit(True),
        )


def build_candidate_buckets(texts: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return ``(bucket, line, outline)`` rows for a materialized table of distinct lines.

    ``texts`` holds each ``line`` with its hashed ``words`` and its ``widths`` under the threshold.
    Any two similar lines share a bucket in which their sketches pass ``may_link``. The sketch is
    null in buckets that do not need this filter.
    """
    ngrams = _find_shared_ngrams(texts, threshold)
    probes = materialize(_select_probe_segments(ngrams, threshold))
    size = col("size")
    probe_stats = probes.groupBy("run").agg(
        F.min(size - threshold.edits(size)).alias("shortest"),
        F.max(size).alias("longest"),
        (count("*") > _SMALL_PROBE_COUNT).alias("is_crowded"),
    )
    probed_ngrams = lookup_with_size_hint(
        ngrams, *materialize_and_count(probe_stats), "run", "inner"
    )
    length_filtered = probed_ngrams.filter(
        size.between(col("shortest"), col("longest"))
    )
    postings = materialize(
        length_filtered.select("run", "line", "size", "place", "is_crowded")
    )
    delete_materialized(ngrams)
    pair_buckets = materialize(
        _build_pair_buckets(probes, postings.filter(~col("is_crowded")), threshold)
    )
    hot_texts = materialize_selected_texts(
        texts, postings.filter("is_crowded"), col("words")
    )
    delete_materialized(probes, postings)
    return pair_buckets.unionByName(
        _build_rare_word_buckets(hot_texts, threshold), allowMissingColumns=True
    )


def materialize_selected_texts(
    texts: DataFrame, selection: DataFrame, words_expr: Column
) -> DataFrame:
    """Materialize each ``line`` in ``selection``, with ``words_expr`` as its ``words`` column.

    The texts are never shuffled all at once, however many lines are selected.
    """
    line_ids, line_count = materialize_and_count(selection.select("line").distinct())
    num_passes = min(line_count // MAX_BROADCAST_ROWS + 1, _NUM_PASSES)

    def select_batch(pass_filter: Column) -> DataFrame:
        batch_ids = broadcast_if_small(
            line_ids.filter(pass_filter), line_count // num_passes
        )
        batch = texts.filter(pass_filter).join(batch_ids, "line", "left_semi")
        return batch.select("line", words_expr.alias("words"))

    return materialize_sequentially(
        map(select_batch, build_hash_bucket_filters("line", num_passes))
    )


def _hash_ngrams(texts: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Hash each word n-gram (``run``) at the segment widths of its line and of longer matches."""
    size = col("size")
    position = col("place")
    width = col("width")
    words = (
        when(width > offset, get("words", position + offset))
        for offset in range(_SEGMENT_WORDS)
    )
    is_segment = (width == threshold.width(size)) & (position % width == 0)
    first_word = get("words", position)
    last_word = get("words", position + width - 1)
    return (
        texts.withColumn("size", F.size("words"))
        .withColumn("width", explode_outer("widths"))
        .filter(width <= size)
        .withColumn("place", explode_outer(sequence(lit(0), size - width)))
        .select(
            xxhash64(*words).alias("run"),
            "line",
            "size",
            "place",
            (is_segment & (threshold.edits(size) > 0)).alias("is_segment"),
            # Equal n-grams share their first and last words, so each pass can filter on this key
            # without hashing every n-gram. The key is non-negative, which makes the modulo cheaper.
            shiftrightunsigned(
                first_word.bitwiseXOR(shiftright(last_word, 32)), 1
            ).alias("ends"),
        )
    )


def _find_shared_ngrams(texts: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Return n-grams found in multiple lines, at least once as a segment, with their ``frequency``.

    Hot n-grams are detected by sampling. They skip the shuffle and are kept with a null frequency.
    """
    ngrams = _hash_ngrams(texts, threshold)
    ngram_window = Window.partitionBy("run")
    hot_keys = [row["run"] for row in find_hot_keys(ngrams, "run")]
    is_hot = null_safe_isin("run", hot_keys)
    is_shared = F.min("line").over(ngram_window) != F.max("line").over(ngram_window)
    is_shared_segment = is_shared & F.max("is_segment").over(ngram_window)

    def filter_shared(pass_filter: Column) -> DataFrame:
        counted = ngrams.filter(pass_filter & ~is_hot).withColumn(
            "frequency", count("*").over(ngram_window)
        )
        # Most n-grams occur only once, so drop them before computing the other aggregates.
        repeated = counted.filter(col("frequency") > 1)
        return (
            repeated.withColumn("is_kept", is_shared_segment)
            .filter("is_kept")
            .drop("is_kept")
        )

    batches = [
        filter_shared(pass_filter)
        for pass_filter in build_hash_bucket_filters("ends", _NUM_PASSES)
    ]
    if hot_keys:
        batches.append(
            ngrams.filter(is_hot).withColumn("frequency", lit(None).cast("bigint"))
        )
    return materialize_sequentially(batch.drop("ends") for batch in batches)


def _select_probe_segments(ngrams: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Select the segments to probe. If n must survive the edits, skip the n - 1 most frequent."""
    size = col("size")
    min_intact = (size / threshold.width(size)).cast("int") - threshold.edits(size)
    frequency_window = Window.partitionBy("line").orderBy(
        desc_nulls_first("frequency"), "place"
    )
    ranked = ngrams.filter("is_segment").withColumn(
        "rank", row_number().over(frequency_window)
    )
    return ranked.filter(col("rank") >= min_intact).select(
        "run", "line", "size", "place"
    )


def _build_pair_buckets(
    probes: DataFrame, postings: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Build one bucket per pair of lines whose shared n-gram passes the position filter.

    The differences in word count before and after the n-gram must together fit the edit budget.
    """
    probe_structs = probes.select("run", struct("line", "size", "place").alias("probe"))
    position_diff = col("probe.place") - col("place")
    size_diff = col("probe.size") - col("size")
    return (
        lookup(postings, probe_structs, "run", "inner")
        .filter(
            (size_diff > 0) | ((size_diff == 0) & (col("line") < col("probe.line")))
        )
        .filter(
            F.abs(position_diff) + F.abs(size_diff - position_diff)
            <= threshold.edits(col("probe.size"))
        )
        .select("line", col("probe.line").alias("other"))
        .distinct()
        .select(
            xxhash64("line", "other").alias("bucket"),
            explode(array("line", "other")).alias("line"),
        )
    )


def _build_rare_word_buckets(texts: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Bucket each line by its k + 1 rarest words, where k is its edit budget (prefix filtering).

    With words ordered rarest first, the overlap of two lines is bounded by the number of words
    each has from their first shared word onward.
    """
    texts_with_size = texts.withColumn("size", F.size("words"))
    words = texts_with_size.select(
        "line", "size", explode_outer("words").alias("bucket")
    )
    word_counts = materialize_and_count(words.groupBy("bucket").count())
    words_with_counts = lookup_with_size_hint(words, *word_counts, "bucket")
    rarity_window = Window.partitionBy("line").orderBy("count", "bucket")
    size, num_rarer = col("size"), col("rarer")
    mask_index = pmod(shiftright("bucket", 6), len(_MASK_COLUMNS))
    bit = expr("shiftleft(1L, int(bucket & 63))")
    masks = {
        mask: bit_or(when(mask_index == i, bit).otherwise(0)).over(
            Window.partitionBy("line")
        )
        for i, mask in enumerate(_MASK_COLUMNS)
    }
    sketch = struct("size", threshold.reach(size - num_rarer).alias("reach"), *masks)
    return (
        words_with_counts.withColumn("rarer", rank().over(rarity_window) - 1)
        .withColumns(masks)
        .filter((num_rarer <= threshold.edits(size)) & (col("count") > 1))
        .select("bucket", "line", sketch.alias("outline"))
        .distinct()
    )
