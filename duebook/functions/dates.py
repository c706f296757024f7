"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    dayofweek,
    floor,
    lit,
    rpad,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

_TIMESTAMP_LENGTH_WITH_FRACTION = len("2024-03-31 00:01:02.688860")


def utc_epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz`` literal."""
    return lit("1970-01-01").cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), utc_epoch())


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``2024-03-31 00:01:02.688860+00:00``, omitting a zero fraction."""
    text = timestamp.cast("string")
    padded = when(
        text.contains("."), rpad(text, _TIMESTAMP_LENGTH_WITH_FRACTION, "0")
    ).otherwise(text)
    return concat(padded, lit("+00:00"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate a date or timestamp to the first day of its ``month``, ``quarter`` or ``year``."""
    return trunc(timestamp.cast("date"), period)


def week_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the Sunday that starts its week."""
    day = timestamp.cast("date")
    return date_sub(day, dayofweek(day) - 1)
