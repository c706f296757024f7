"""Find documents that contain benchmark items, even when their passages are reordered.

Documents and items are joined on *seeds*: hashed word n-grams, where n is the minimum tile length.
The seeds that a pair shares give an upper bound on the item's coverage. Greedy string tiling runs
only on pairs whose bound reaches the coverage threshold, and the item counts as leaked if its
actual coverage does too.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from duebook.llm.batches import (
    build_list_array,
    map_texts,
    offsets_to_row_indices,
    broadcast_model,
)
from duebook.llm.corpus import document_key, join_by_document
from duebook.llm.tiling import find_greedy_tiles
from duebook.llm.words import (
    RaggedArray,
    sort_and_deduplicate,
    hash_windows,
    hash_words,
    normalise_texts,
)
from duebook.operators.salting import find_hot_keys, join_many_to_many, lookup
from duebook.sources.scratch import materialize, materialize_with_cleanup

MIN_MATCH = 5
MIN_COVERAGE = 0.5
# The index uses about five times the benchmark's size in memory in every Python worker.
MAX_BROADCAST_BYTES = 16 << 20

_LEAK_SCHEMA = (
    "struct<item_id: bigint, coverage: double, "
    "tiles: array<struct<item_start: int, doc_start: int, length: int>>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns and its ``leaks``, sorted by the benchmark's ``item_id``.

    A leak is ``(item_id, coverage, tiles)``: an item with at least ``min_coverage`` of its words
    covered by tiles of ``min_match`` words or more. Case and punctuation are ignored, each Chinese
    or Japanese character counts as a word, and tile positions are zero-based word offsets.

    A benchmark of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the corpus. A
    larger one uses a shuffle join on the seeds, with the same result.

    A text or item that is null or shorter than ``min_match`` words has no leaks, and long ones are
    not truncated. Duplicate documents each get a result, duplicate items count once, and ids may be
    null. An empty corpus returns no rows, and an empty benchmark no leaks. Other columns are
    ignored.
    """
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    size_bytes = items.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0]
    search_fn = (
        _find_leaks_by_broadcast
        if size_bytes <= broadcast_bytes
        else _find_leaks_by_seed_join
    )
    leaks_df = search_fn(docs, items.distinct(), min_match, min_coverage, keep)
    return leaks_df.withColumn("leaks", sort_array("leaks"))


class _SeedIndex:
    """An inverted index from seeds to benchmark items, along with each item's word hashes."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float) -> None:
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._ids = items["item_id"].to_pylist()
        self._words = _words(items["text"].combine_chunks().cast(pa.string()))
        self._lengths = self._words.lengths()
        seeds = hash_windows(self._words, min_match)
        order = np.argsort(seeds.values)
        self._seeds = seeds.values[order]
        self._items = offsets_to_row_indices(seeds.offsets)[order]
        # Nearly all document seeds miss, so prefilter on their leading bits to skip the search.
        prefix_bits = max(len(order).bit_length() + 2, 20)
        self._shift = np.uint64(64 - prefix_bits)
        self._may_hit = np.zeros(1 << prefix_bits, bool)
        self._may_hit[self._seeds >> self._shift] = True

    def __call__(self, texts: pa.Array) -> list[list]:
        words = _words(texts)
        seeds = hash_windows(words, self._min_match)
        positions = np.flatnonzero(self._may_hit[seeds.values >> self._shift])
        insertion_points = np.searchsorted(self._seeds, seeds.values[positions])
        is_match = (
            self._seeds.take(insertion_points, mode="clip") == seeds.values[positions]
        )
        matched_seeds = RaggedArray(
            seeds.values[positions[is_match]],
            np.searchsorted(positions[is_match], seeds.offsets),
        )
        leaks = [[] for _ in range(len(texts))]
        for doc_index in np.flatnonzero(matched_seeds.lengths()):
            for item_index in self._candidates(np.unique(matched_seeds.row(doc_index))):
                pair = (
                    self._ids[item_index],
                    self._words.row(item_index),
                    words.row(doc_index),
                )
                leaks[doc_index] += _detect_leak(
                    *pair, self._min_match, self._min_coverage
                )
        return [leaks]

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        ranges = zip(
            *(np.searchsorted(self._seeds, seeds, side) for side in ("left", "right"))
        )
        matched_items = np.concatenate(
            [self._items[start:end] for start, end in ranges]
        )
        items, match_counts = np.unique(matched_items, return_counts=True)
        return items[
            match_counts * self._min_match / self._lengths[items] >= self._min_coverage
        ]


def _find_leaks_by_broadcast(
    docs: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    keep: Sequence[str],
) -> DataFrame:
    index = _SeedIndex(items.toArrow(), min_match, min_coverage)
    index_broadcast = broadcast_model(docs, index)
    return map_texts(
        docs, lambda: index_broadcast.value, f"leaks array<{_LEAK_SCHEMA}>", keep
    )


def _find_leaks_by_seed_join(
    docs: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    keep: Sequence[str],
) -> DataFrame:
    passthrough_struct = struct(*(name for name in keep if name != "leaks")).alias(
        "kept"
    )
    keyed_docs = docs.select(document_key().alias("doc"), "text", passthrough_struct)
    items = items.withColumn("item", struct("item_id", xxhash64("text")))

    def find_leaks_per_document() -> DataFrame:
        candidates = materialize(
            _find_candidate_pairs(keyed_docs, items, min_match, min_coverage)
        )
        pairs = lookup(
            candidates, keyed_docs.select("doc", "text").distinct(), "doc", "inner"
        )
        item_texts = items.select("item", "item_id", col("text").alias("item_text"))
        pairs = lookup(
            pairs, item_texts, "item", "inner", find_hot_keys(candidates, "item")
        )
        leaks_df = _tile_pairs(pairs, min_match, min_coverage).where(size("leaks") > 0)
        return leaks_df.groupBy("doc").agg(
            flatten(collect_list("leaks")).alias("leaks")
        )

    joined_df = join_by_document(
        keyed_docs, materialize_with_cleanup(find_leaks_per_document)
    )
    return joined_df.select("kept.*", coalesce("leaks", array()).alias("leaks"))


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    def extract_seeds(df: DataFrame, key: str, distinct: bool) -> DataFrame:
        def compute_seeds(texts: pa.Array) -> list:
            words = _words(texts)
            seeds = hash_windows(words, min_match)
            seeds = sort_and_deduplicate(seeds) if distinct else seeds
            return [
                words.lengths(),
                build_list_array(seeds.values.view(np.int64), seeds.offsets),
            ]

        seeds_df = map_texts(
            df, lambda: compute_seeds, "n_words bigint, seeds array<bigint>", [key]
        )
        return materialize(seeds_df).select(
            key, "n_words", explode("seeds").alias("seed")
        )

    doc_seeds = extract_seeds(docs, "doc", distinct=True).drop("n_words")
    item_seeds = extract_seeds(items, "item", distinct=False)
    matched_seeds = join_many_to_many(
        doc_seeds, item_seeds, "seed", find_hot_keys(doc_seeds, "seed")
    )
    match_counts = matched_seeds.groupBy("doc", "item", "n_words").count()
    is_candidate = col("count") * min_match / col("n_words") >= min_coverage
    return match_counts.where(is_candidate).select("doc", "item")


def _tile_pairs(pairs: DataFrame, min_match: int, min_coverage: float) -> DataFrame:
    leaks_type = DataType.fromDDL(f"array<{_LEAK_SCHEMA}>")
    arrow_type = to_arrow_type(leaks_type)

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for item_id, *texts in zip(
                *(batch[name] for name in ("item_id", "item_text", "text"))
            ):
                words = _words(pa.array([text.as_py() for text in texts]))
                pair = item_id.as_py(), words.row(0), words.row(1)
                leaks.append(_detect_leak(*pair, min_match, min_coverage))
            yield pa.record_batch(
                [batch["doc"], pa.array(leaks, arrow_type)], ["doc", "leaks"]
            )

    schema = StructType([pairs.schema["doc"]]).add("leaks", leaks_type)
    return pairs.drop("item").mapInArrow(tile_batches, schema)


def _detect_leak(
    item_id: int | None,
    item_words: np.ndarray,
    doc_words: np.ndarray,
    min_match: int,
    min_coverage: float,
) -> list[tuple]:
    """Tile an item against a document; return ``[leak]``, or ``[]`` if coverage is too low."""
    tiles = find_greedy_tiles(item_words, doc_words, min_match)
    coverage = sum(tile.length for tile in tiles) / len(item_words)
    return [(item_id, coverage, sorted(tiles))] if coverage >= min_coverage else []


def _words(texts: pa.Array) -> RaggedArray:
    cjk_pattern = r"([\p{Han}\p{Hiragana}\p{Katakana}])"
    return hash_words(
        pc.replace_substring_regex(normalise_texts(texts), cjk_pattern, r" \1 ")
    )
