"""Fuzz the JSON reader against Python's parser using randomly generated and corrupted lines."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col

from duebook.monitoring.staged_files import profile_field_types
from duebook.sources.records import check_lines, parse_typed_records
from duebook.sources.tables import create_df_from_rows
from tests.builders import frame, make_staged_file
from tests.compare import collect_sorted_rows

FIELDS = {
    "s": "string",
    "i": "int",
    "m": "decimal(18,2)",
    "d": "date",
    "t": "timestamp_ntz",
}
SCALARS = [
    "0",
    "-0",
    "12",
    "-2147483648",
    "2147483647",
    "1.5",
    "-0.05",
    "1.00",
    "0.000",
    "12.340",
]
SCALARS += [
    "1e2",
    "1.25E+1",
    "1e999",
    "9" * 16 + ".99",
    "9" * 45,
    "0." + "0" * 50 + "1",
]
SCALARS += [f'"{text}"' for text in SCALARS] + [
    "null",
    "true",
    '"é 1.500\\"\\\\ \\u5546📦"',
]
SCALARS += [
    '"2024-02-29"',
    '"1500-03-01"',
    '"2024-12-31 23:59:59"',
    '"2024-03-10 02:30:00"',
] * 3


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def generate_json_value(rng, depth):
    type_selector = rng.random() + depth * 0.4
    if type_selector < 0.6:
        field_names = rng.choices([*FIELDS, "S", "", "a.b"], k=rng.randrange(8))
        members = (
            f'"{name}": {generate_json_value(rng, depth + 2)}' for name in field_names
        )
        return "{" + ",".join(members) + "}"
    if type_selector < 0.9:
        return f"[{','.join(generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4)))}]"
    return rng.choice(SCALARS)


def corrupt_line(rng, line):
    for _ in range(rng.choice([0, 0, 1, 2])):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos] + rng.choice(["", *'{}[],:"\\ \t.-e019']) + line[pos + pos % 2 :]
        )
    return line


def parse(line):
    """Return the parsed JSON value in a one-element list, or an empty list if it is malformed."""
    try:
        return [json.loads(line, parse_int=RawJsonNumber, parse_float=RawJsonNumber)]
    except ValueError:
        return []


def parse_expected_records(line):
    items = (
        item
        for value in parse(line)
        for item in (value if type(value) is list else [value])
    )
    return [item for item in items if type(item) is dict]


def read(value, field_name):
    if not isinstance(value, str):
        return None
    if field_name == "s":
        return None if type(value) is RawJsonNumber else value
    pattern, convert, in_range = {
        "i": (r"-?\d+", int, lambda number: -(2**31) <= number < 2**31),
        "m": (r"-?\d+(\.\d\d?)?", Decimal, lambda amount: abs(amount) < 10**16),
        "d": (r"\d{4}-\d\d-\d\d", date.fromisoformat, bool),
        "t": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat, bool),
    }[field_name]
    try:
        return (
            convert(value)
            if re.fullmatch(pattern, value) and in_range(convert(value))
            else None
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    return sorted(
        {corrupt_line(rng, generate_json_value(rng, 0)) for _ in range(20_000)}
    )


@pytest.fixture
def lines(spark, texts):
    rows = [{"line": text} for text in texts]
    return create_df_from_rows(spark, {"line": "string"}, rows).repartition(4)


def test_line_validation_matches_python_parser(lines, texts):
    assert collect_sorted_rows(check_lines(lines)) == [
        (text, bool(parse(text))) for text in texts
    ]


def test_parsed_values_match_python_parser(lines, texts):
    expected = [
        (text, *(read(record.get(name), name) for name in FIELDS))
        for text in texts
        for record in parse_expected_records(text)
    ]
    actual = collect_sorted_rows(
        parse_typed_records(lines.withColumn("text", col("line")), FIELDS)
    )
    assert (len(actual), set(actual)) == (len(expected), set(expected))


def test_profiled_field_types_match_python_parser(spark, texts):
    json_type_names = {
        type(None): "null",
        bool: "boolean",
        RawJsonNumber: "number",
        str: "string",
    }
    json_type_names |= {list: "array", dict: "object"}
    field_types = [
        (name, json_type_names[type(value)])
        for text in texts
        for record in parse_expected_records(text)
        for name, value in record.items()
    ]
    files_df = frame(
        spark, "stage_files", [make_staged_file("ar_details_1.json", *texts)]
    )
    actual = collect_sorted_rows(
        profile_field_types(files_df), "field_name", "json_type", "record_count"
    )
    assert actual == [
        (*field_type, field_types.count(field_type))
        for field_type in sorted(set(field_types))
    ]


def test_parses_multi_megabyte_line_without_truncation(spark):
    line = "[" + '{"s":"a \\"1.500\\"","m":1.5},' * 200_000 + '{"m":1.500},{"m":7}]'
    lines_df = create_df_from_rows(
        spark, {"line": "string"}, [{"line": line}]
    ).repartition(2)
    amount_counts_df = parse_typed_records(lines_df, FIELDS).groupBy("m").count()
    assert collect_sorted_rows(amount_counts_df) == [
        (None, 1),
        (Decimal("1.5"), 200_000),
        (7, 1),
    ]
