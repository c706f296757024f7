"""Pre-tokenization into chunks that byte-level BPE encodes independently, with per-chunk caching."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.batches import (
    get_byte_buffer,
    build_binary_array,
    split_row_ranges,
    get_offsets,
)

# Pre-tokenization pattern of the byte-level vocabularies; no token spans two of its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every whitespace character starts with one of these bytes in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_COMPUTE_BYTES = 128 << 10
_REMEMBERED_BYTES = 32 << 20


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces followed by a visible character, where the pattern always splits.

    Returns the flattened chunks of all texts, and the offset of each text's first chunk.
    """
    data = get_byte_buffer(texts)
    offsets = get_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices[~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """Size-bounded cache for a batch function over chunks, which is called only on cache misses."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > _REMEMBERED_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        encoded = chunks.dictionary_encode()
        cache_indices = np.array(
            pc.index_in(encoded.dictionary, self._chunks).fill_null(-1)
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = [
            self._compute(misses[start:end].to_numpy(zero_copy_only=False).tolist())
            for start, end in split_row_ranges(get_offsets(misses), _COMPUTE_BYTES)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._results = pa.concat_arrays([self._results, *computed])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])


def build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]
