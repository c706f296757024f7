"""Represent documents as sets of hashed word shingles and find the shingles that sets share.

Most shingles in a corpus occur in only one set and cannot contribute to an intersection. Filtering
them out requires shuffling all shingles. They are shuffled in *packets*, rows holding two parallel
arrays, and each task processes one fixed-size *shard* of the hash range at a time. A packet is
marked ``settled`` once its shingles are known to be shared.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.llm.batches import (
    SLICE_BYTES,
    build_list_array,
    split_row_ranges,
    map_texts,
    get_offsets,
)
from duebook.llm.corpus import document_key, text_or_empty
from duebook.llm.words import (
    RaggedArray,
    sort_and_deduplicate,
    hash_windows,
    hash_words,
    flag_run_starts,
)
from duebook.operators.spread import get_shuffle_partitions
from duebook.sources.scratch import materialize

_SHARD_ENTRIES = 3_000_000
_PACKET_SCHEMA = (
    "shard int, settled boolean, tokens array<bigint>, owners array<bigint>"
)
# Sentinel owner for a token that is already known to occur in multiple sets.
_MULTIPLE_OWNERS = 0


class _Entries(NamedTuple):
    """Parallel arrays of shingle hashes (``tokens``) and the keys of their sets (``owners``)."""

    tokens: np.ndarray
    owners: np.ndarray

    def pick(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(self.tokens[indexer], self.owners[indexer])


def summarise_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc``, its shingle set ``size`` and a ``key`` shared by identical sets."""

    def summarise_batch(texts: pa.Array) -> list[np.ndarray]:
        sets, keys = _build_shingle_sets(texts, shingle_words)
        return [sets.lengths(), keys]

    keyed_docs = docs.select(document_key().alias("doc"), "text")
    return map_texts(
        keyed_docs, lambda: summarise_batch, "size bigint, key bigint", ["doc"]
    )


def find_shared_tokens(
    docs: DataFrame, shingle_words: int, total_size: int
) -> DataFrame:
    """Return each set's ``key`` and its sorted ``tokens`` that also occur in a different set.

    ``total_size``, the sum of all set sizes, determines the number of shards. Each slice of the
    corpus sends a token to its shard only once, so frequent tokens do not cause skew.
    """
    num_partitions = get_shuffle_partitions(docs)
    num_shards = num_partitions * max(
        ceil(total_size / _SHARD_ENTRIES / num_partitions), 1
    )

    def scatter_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch.column(0).cast(pa.string()) for batch in batches):
            for start, end in split_row_ranges(get_offsets(texts), SLICE_BYTES):
                sets, keys = _build_shingle_sets(texts[start:end], shingle_words)
                entries = _Entries(
                    sets.values.view(np.int64), np.repeat(keys, sets.lengths())
                )
                representatives, shared = _find_shared_entries(entries)
                yield _build_packets(
                    representatives, representatives.tokens % num_shards, settled=False
                )
                yield _build_packets(
                    shared, (shared.owners ^ keys.sum()) % num_shards, settled=True
                )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for settled, chunks in _iter_shard_chunks(batches):
            representatives = []
            for entries in chunks:
                if not settled:
                    seen, entries = _find_shared_entries(
                        _concat_entries([*representatives, entries])
                    )
                    representatives = [seen]
                yield _build_packets(entries, entries.owners % num_shards, settled=True)

    def gather_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _iter_shard_chunks(batches):
            accumulated = []
            for entries in chunks:
                keys, sets = _group_by_owner(_concat_entries([*accumulated, entries]))
                accumulated = [_Entries(sets.values, np.repeat(keys, sets.lengths()))]
            yield pa.record_batch([keys, build_list_array(*sets)], ["key", "tokens"])

    def map_shards(packets: DataFrame, map_fn: Callable, schema: str) -> DataFrame:
        repartitioned = packets.repartitionById(
            num_partitions, col("shard") % num_partitions
        )
        return repartitioned.sortWithinPartitions("shard", "settled").mapInArrow(
            map_fn, schema
        )

    shingle_packets = docs.select(text_or_empty().alias("text")).mapInArrow(
        scatter_shingles, _PACKET_SCHEMA
    )
    shared_packets = materialize(
        map_shards(shingle_packets, filter_shared, _PACKET_SCHEMA)
    )
    return map_shards(
        shared_packets, gather_by_owner, "key bigint, tokens array<bigint>"
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[RaggedArray, np.ndarray]:
    sets = sort_and_deduplicate(
        hash_windows(hash_words(pc.ascii_lower(texts)), shingle_words, keep_short=True)
    )
    digests = (xxhash.xxh3_64_intdigest(sets.row(index)) for index in range(len(texts)))
    return sets, np.fromiter(digests, np.uint64, len(texts)).view(np.int64)


def _find_shared_entries(entries: _Entries) -> tuple[_Entries, _Entries]:
    """Return one representative entry per token, and all entries of tokens with multiple owners.

    Both preserve the input order, in which equal owners are adjacent and compress well.
    """
    order = np.argsort(entries.tokens)
    starts = np.flatnonzero(flag_run_starts(entries.tokens[order]))
    owners = entries.owners[order]
    has_multiple_owners = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_representative, is_shared = np.zeros((2, len(order)), bool)
    is_representative[order[starts]] = True
    is_shared[
        order[np.repeat(has_multiple_owners, np.diff(starts, append=len(order)))]
    ] = True
    representatives = entries.pick(is_representative)
    representatives.owners[is_shared[is_representative]] = _MULTIPLE_OWNERS
    return representatives, entries.pick(
        is_shared & (entries.owners != _MULTIPLE_OWNERS)
    )


def _group_by_owner(entries: _Entries) -> tuple[np.ndarray, RaggedArray]:
    tokens, owners = entries.pick(np.argsort(entries.owners))
    starts = np.flatnonzero(flag_run_starts(owners))
    return owners[starts], sort_and_deduplicate(
        RaggedArray(tokens, np.append(starts, len(owners)))
    )


def _build_packets(
    entries: _Entries, shard_ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    # Downcast because NumPy radix-sorts small integer types in linear time.
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    starts = np.flatnonzero(flag_run_starts(shard_ids))
    list_arrays = (
        build_list_array(values, np.append(starts, len(order)))
        for values in entries.pick(order)
    )
    columns = [
        shard_ids[starts].astype(np.int32),
        np.full(len(starts), settled),
        *list_arrays,
    ]
    return pa.record_batch(columns, ["shard", "settled", *_Entries._fields])


def _iter_shard_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bool, Iterator[_Entries]]]:
    """Unpack sorted packets and yield the entries of each (shard, settled) group in bounded chunks."""
    packets = chain.from_iterable(map(_unpack_packets, batches))
    for (_, settled), group in groupby(packets, key=lambda packet: packet[:2]):
        yield settled, _iter_entry_chunks(entries for _, _, entries in group)


def _unpack_packets(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, _Entries]]:
    tokens, owners = (
        RaggedArray(batch[name].flatten().to_numpy(), get_offsets(batch[name]))
        for name in _Entries._fields
    )
    for row, group_key in enumerate(
        zip(batch["shard"].to_pylist(), batch["settled"].to_pylist())
    ):
        yield *group_key, _Entries(tokens.row(row), owners.row(row))


def _iter_entry_chunks(packets: Iterable[_Entries]) -> Iterator[_Entries]:
    buffer, buffer_size = [], 0
    for entries in packets:
        buffer.append(entries)
        # Each packet's Python object overhead takes about as much memory as 20 entries.
        buffer_size += len(entries.tokens) + 20
        if buffer_size > _SHARD_ENTRIES:
            yield _concat_entries(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _concat_entries(buffer)


def _concat_entries(parts: list[_Entries]) -> _Entries:
    return parts[0] if len(parts) == 1 else _Entries(*map(np.concatenate, zip(*parts)))
