"""Tokenise batches of texts into flat arrays of 64-bit word hashes and hash their n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.batches import (
    get_byte_buffer,
    build_binary_array,
    lengths_to_offsets,
    get_offsets,
)

# Base of the polynomial hash modulo 2**64. Any odd number with well-mixed bits works.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_NON_ALNUM_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class RaggedArray(NamedTuple):
    """Variable-length rows of hashes, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every character except letters, marks and digits with a space."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return build_binary_array(
        _NON_ALNUM_TO_SPACE.take(get_byte_buffer(lowered)),
        get_offsets(lowered),
        pa.string(),
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split texts on ASCII whitespace and hash the words, computing each distinct hash once."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    token_ids = encoded.indices.to_numpy()
    is_word = np.diff(get_offsets(encoded.dictionary)).take(token_ids) > 0
    return RaggedArray(
        hashes.take(token_ids[is_word]),
        lengths_to_offsets(is_word)[get_offsets(tokens)],
    )


def hash_windows(
    words: RaggedArray, window_size: int, keep_short: bool = False
) -> RaggedArray:
    """Hash every sliding window of ``window_size`` words in each row.

    Shorter rows produce no windows. With ``keep_short``, they produce one unless they are empty.
    """
    lengths = words.lengths()
    # Zero-pad each row so that its windows do not overlap the next row.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], window_size), 0)
    hashes = np.zeros(len(padded), np.uint64)
    for shift in range(window_size):
        hashes *= HASH_BASE
        hashes[: len(padded) - shift] += padded[shift:]
        hashes ^= hashes >> np.uint64(29)
    counts = np.maximum(lengths - window_size + 1, np.minimum(lengths, keep_short))
    offsets = lengths_to_offsets(counts)
    row_shifts = lengths_to_offsets(lengths + window_size)[:-1] - offsets[:-1]
    return RaggedArray(
        hashes.take(np.arange(offsets[-1]) + np.repeat(row_shifts, counts)), offsets
    )


def sort_and_deduplicate(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.offsets)
    for index in range(len(rows.offsets) - 1):
        sorted_rows.row(index).sort()
    is_first = flag_run_starts(sorted_rows.values)
    is_first[rows.offsets[:-1][rows.lengths() > 0]] = True
    return RaggedArray(
        sorted_rows.values[is_first], lengths_to_offsets(is_first)[rows.offsets]
    )


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
