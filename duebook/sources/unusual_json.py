"""Fallback parser for the few lines that Spark's JSON parser rejects.

Spark rejects some valid JSON: objects with duplicate keys, very deep nesting, and very long
strings, keys or numbers.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, VariantType
from pyspark.sql.variant_utils import VariantBuilder

# Nested values are validated this many levels at a time. No field is read from deeper levels.
_MAX_NESTING_DEPTH = 100
# Maximum variant size that Spark supports.
_MAX_VARIANT_BYTES = 128 << 20
_STRING_BRACKET_OR_HUGE_INTEGER = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|(?<![\d.eE+-])-?\d{100,}+(?![.eE])', re.DOTALL
)


def is_json(text: Column) -> Column:
    """Return whether a string is exactly one valid JSON value; false for null."""

    def validate_batch(texts: pa.Array) -> pa.Array:
        is_valid = [
            _truncate_nesting(value) is not None
            for value in texts.drop_null().to_pylist()
        ]
        return _restore_null_positions(texts, pa.array(is_valid, pa.bool_())).fill_null(
            False
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into downstream filters.
    return arrow_udf(validate_batch, BooleanType()).asNondeterministic()(text)


def parse_json(text: Column) -> Column:
    """Parse a text as a variant; null if it isn't JSON. Of a repeated name the last counts."""
    arrow_type = to_arrow_type(VariantType())

    def parse_batch(texts: pa.Array) -> pa.Array:
        documents = map(_truncate_nesting, texts.drop_null().to_pylist())
        variants = [
            doc and _LargeVariantBuilder(_MAX_VARIANT_BYTES).build(doc)
            for doc in documents
        ]
        return _restore_null_positions(texts, pa.array(variants, arrow_type))

    return arrow_udf(parse_batch, VariantType()).asNondeterministic()(text)


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder that accepts wide offsets and lone surrogates, as the JVM builder does."""

    def _get_integer_size(self, value: int) -> int:
        return max((value.bit_length() + 7) // 8, 1)

    def _append_string(self, text: str) -> None:
        super()._append_string(text.encode(errors="replace").decode())

    def _add_key(self, key: str) -> int:
        return super()._add_key(key.encode(errors="replace").decode())


def _restore_null_positions(texts: pa.Array, results: pa.Array) -> pa.Array:
    """Align the results for non-null inputs with ``texts``, reinserting the nulls."""
    not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))


def _truncate_nesting(text: str) -> str | None:
    """Return the JSON with containers at the depth limit emptied, or None if it is invalid."""
    fragment_stack, depth, position = [[]], 0, 0
    for match in _STRING_BRACKET_OR_HUGE_INTEGER.finditer(text):
        first_char = text[match.start()]
        if first_char == '"':
            continue
        fragment_stack[-1].append(text[position : match.end()])
        position = match.end()
        if first_char in "[{":
            depth += 1
            if depth % _MAX_NESTING_DEPTH == 0:
                fragment_stack.append([first_char])
        elif first_char in "]}":
            if depth % _MAX_NESTING_DEPTH == 0:
                if not depth or not _is_valid_json("".join(fragment_stack.pop())):
                    return None
                fragment_stack[-1].append(first_char)
            depth -= 1
        else:
            fragment_stack[-1].append("e0")
    truncated = "".join([*fragment_stack[0], text[position:]])
    return truncated if _is_valid_json(truncated) else None


def _is_valid_json(text: str) -> bool:
    try:
        # Python accepts NaN and Infinity by default; parsing them with int rejects them.
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True
