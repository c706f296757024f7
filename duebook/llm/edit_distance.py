"""Word-level edit distance checks for pairs of lines.

Levenshtein distance is quadratic in line length, so both lines are first split at the same offsets
and compared chunk by chunk, in linear time. This gives an upper bound that confirms most
near-duplicates. All other pairs fall back to a comparison of the full lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat_ws,
    decode,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    sequence,
    substring,
    transform,
    unhex,
    when,
)

from duebook.llm.edit_candidates import EditThreshold
from duebook.llm.expressions import let

# UTF-8 uses this many bytes for every character outside the Basic Multilingual Plane.
_WORD_BYTES = 4
# An inserted word adds two edits to every later chunk, which should stay under 20% of the chunk.
_CHUNK_BYTES = 12 * _WORD_BYTES


def encode_words_as_chars(hashes_col: str) -> Column:
    """Encode each word hash as one of 2^20 characters, so that edit distance counts words.

    The result is binary, which unlike a string can be sliced without scanning from the start.
    """

    def to_code_point(word_hash: Column) -> Column:
        return lpad(F.hex(pmod(word_hash, 0x100000) + 0x10000), 8, "0")

    code_points = transform(hashes_col, to_code_point)
    return decode(unhex(concat_ws("", code_points)), "UTF-32").cast("binary")


def is_within_edit_threshold(
    left: Column, right: Column, threshold: EditThreshold
) -> Column:
    """Check whether two encoded lines are within the edit budget of the longer one."""
    max_length = greatest(length(left), length(right))
    max_edits = threshold.edits(max_length / _WORD_BYTES)
    upper_bound = let(
        left, lambda a: let(right, lambda b: _chunked_edit_distance(a, b, max_length))
    )
    return (upper_bound <= max_edits) | (
        _bounded_edit_distance(left, right, max_edits) >= 0
    )


def _chunked_edit_distance(left: Column, right: Column, max_length: Column) -> Column:
    def add_chunk_distance(acc: Column, start: Column) -> Column:
        left_chunk, right_chunk = (
            substring(line, start, _CHUNK_BYTES) for line in (left, right)
        )
        return when(left_chunk == right_chunk, acc).otherwise(
            acc + _bounded_edit_distance(left_chunk, right_chunk)
        )

    chunk_starts = sequence(lit(1), max_length + 1, lit(_CHUNK_BYTES))
    return aggregate(chunk_starts, lit(0), add_chunk_distance)


def _bounded_edit_distance(
    left: Column, right: Column, *max_distance: Column
) -> Column:
    """Return the Levenshtein distance, or -1 if it exceeds the optional ``max_distance``."""
    return call_function(
        "levenshtein", left.cast("string"), right.cast("string"), *max_distance
    )
