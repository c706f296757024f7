"""Parse JSON lines into values, records and typed columns.

A *record* is a line's top-level JSON object, or an object directly inside its top-level array.

Spark's parsers stop after the first value and ignore trailing content. Each line is therefore
wrapped and parsed as ``[line,checksum]``: if the second element is the checksum, the line holds
exactly one value. Lines that Spark's parser rejects fall back to a Python parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from duebook.functions.json_values import build_struct_type, parse_fields
from duebook.schemas import Columns
from duebook.sources import unusual_json

# VARIANT drops trailing zeros, so 1.500 would be accepted as an amount with two decimal places.
# Appending an exponent preserves the value of such numbers but marks them as invalid amounts.
_EXTRA_DECIMALS_PATTERN = r"\.\d{3,}+(?![eE])"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_EXTRA_DECIMALS_PATTERN = rf'\G(?:[^".]++|{_JSON_STRING_PATTERN}|(?!{_EXTRA_DECIMALS_PATTERN})\.)*+{_EXTRA_DECIMALS_PATTERN}'


def check_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid``: whether the ``line`` is exactly one JSON value, without a byte-order mark."""
    parsed, line = col("parsed"), col("line")
    is_valid = _has_valid_checksum(parsed) | unusual_json.is_json(
        when(parsed.isNull(), line)
    )
    parsed_lines = lines.withColumn("parsed", try_parse_json(_wrap_with_checksum(line)))
    return parsed_lines.withColumn("valid", is_valid).drop("parsed")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``parsed`` and ``valid`` for :func:`cast_line_value` and :func:`extract_line_items`."""
    parsed = col("parsed")
    wrapped = _wrap_with_checksum(_mark_extra_decimals(col("line")))
    fallback = unusual_json.parse_json(when(parsed.isNull(), wrapped))
    return (
        lines.withColumn("parsed", try_parse_json(wrapped))
        .withColumn("parsed", coalesce(parsed, fallback))
        .withColumn("valid", _has_valid_checksum(parsed))
    )


def cast_line_value(data_type: str) -> Column:
    """Cast a parsed line's value to ``data_type``; null if it is malformed or incompatible."""
    return when(col("valid"), try_variant_get("parsed", "$[0]", data_type))


def extract_line_items(data_type: str) -> Column:
    """Return a parsed line's candidate records: its array elements, or else the value itself.

    Only objects can be cast to a struct or a map, so with those types all other items are null.
    """
    return coalesce(
        cast_line_value(f"array<{data_type}>"), array(cast_line_value(data_type))
    )


def explode_records(lines: DataFrame, data_type: str) -> DataFrame:
    """Explode ``line`` into one row per ``record`` (a struct or map), dropping malformed lines."""
    return (
        parse_lines(lines)
        .withColumn("record", explode(extract_line_items(data_type)))
        .dropna(subset="record")
        .drop("line", "parsed", "valid")
    )


def with_fields(rows: DataFrame, fields: Columns) -> DataFrame:
    """Flatten ``record``, whose layout must match ``fields``, into typed columns.

    Field names are case-sensitive. Missing or unparseable fields are null.
    """
    return rows.withColumns(parse_fields(col("record"), fields)).drop("record")


def parse_typed_records(lines: DataFrame, fields: Columns) -> DataFrame:
    """Parse ``line`` into one row per record, with the given top-level fields as typed columns."""
    return with_fields(explode_records(lines, build_struct_type(fields)), fields)


def _checksum() -> Column:
    return xxhash64("line")


def _wrap_with_checksum(text: Column) -> Column:
    return concat(lit("["), text, lit(","), _checksum(), lit("]"))


def _has_valid_checksum(parsed: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(_checksum())


def _mark_extra_decimals(line: Column) -> Column:
    marked = regexp_replace(line, _NEXT_EXTRA_DECIMALS_PATTERN, "$0e0")
    return when(line.rlike(_EXTRA_DECIMALS_PATTERN), marked).otherwise(line)
