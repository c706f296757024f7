"""Helpers for embedding large collections of values in a query plan as literals."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, to_json

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def null_safe_isin(col_name: str, values: Collection[int]) -> Column:
    """Like ``isin``, but return false for null and avoid several JVM calls per value."""
    if not values:
        return lit(False)
    in_list = ", ".join(f"{value:d}L" for value in values)
    return expr(f"`{col_name}` IS NOT NULL AND `{col_name}` IN ({in_list})")


def serialize_struct(struct: Column) -> Column:
    """Serialize a struct to the JSON format that :func:`array_literal` expects."""
    return to_json(struct, _JSON_TIMESTAMP_OPTIONS)


def array_literal(json_strings: Sequence[str], element_type: str) -> Column:
    """Build a single array literal from JSON-encoded values, regardless of their count or type."""
    return from_json(
        lit(f"[{','.join(json_strings)}]"),
        f"array<{element_type}>",
        _JSON_TIMESTAMP_OPTIONS,
    )
