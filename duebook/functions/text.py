"""String matching, normalization and strict parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, translate

_INTEGER_PATTERN = r"-?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required format for each type. Spark's casts alone would also accept padding, exponents,
# partial dates and amounts that need rounding.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(?:\.\d\d?)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:\d\d",
}

# Characters that vary between spellings of the same name: space, no-break space, period, comma.
_NAME_PUNCTUATION = " \u00a0.,"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches the entire string."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return is_full_match(line, r"[ \t]*+")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_company_name(name: Column) -> Column:
    """Lowercase a company name and remove spaces, periods and commas. Accents are preserved."""
    return translate(lower(name), _NAME_PUNCTUATION, "")


def read_text(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``; return null if it is malformed or out of range."""
    if data_type == "string":
        return text
    base_type = data_type.partition("(")[0]
    if base_type not in _TYPE_PATTERNS:
        raise ValueError(f"Text cannot be read as {data_type}")
    return regexp_extract(text, rf"\A{_TYPE_PATTERNS[base_type]}\z", 0).try_cast(
        data_type
    )
