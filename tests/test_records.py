"""Tests for JSON line validation and typed value parsing. The malformed input is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from duebook.sources.records import check_lines, parse_lines, parse_typed_records
from duebook.sources.tables import create_df_from_rows
from tests.compare import collect_sorted_rows

VALID_JSON = [
    "{}",
    "[]",
    "null",
    "true",
    "-0.5e3",
    '"text"',
    ' {"a": [1, {"b": null}]}\t',
]
VALID_JSON += ['{"a":1,"a":2}', '{"a":"1.5000 \\" ]"}', "[1.2345,1.2345e2,0.000]"]
MALFORMED_JSON = [
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},',
    '{"a":1}]',
    "1,2",
    "1],[2",
    "[1",
    '"open',
]
MALFORMED_JSON += [
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"\t"}',
    "truex",
    "1.000.0",
    ".",
]

# For each data type, map a raw JSON literal to its expected parsed value.
PARSE_CASES_BY_TYPE = {
    "bigint": {
        "7": 7,
        '"-007"': -7,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "7.0", "7e0", '" 7"', '"+7"', '"7\\n"', '"٧"']
        ),
        **dict.fromkeys(['""', "true", "null", "[7]"]),
    },
    "int": {"-2147483648": -(2**31), "2147483648": None},
    "decimal(18,2)": {
        "100": Decimal(100),
        "100.00": Decimal(100),
        '"-0.5"': Decimal("-0.5"),
        "12345678.90": Decimal("12345678.9"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["10000000000000000", "1.234", "1.500", "1e2", '"1."', '".5"', '"1,000"']
        ),
    },
    "decimal(28,2)": {
        "9" * 26: Decimal("9" * 26),
        "9" * 26 + ".01": Decimal("9" * 26 + ".01"),
    },
    "string": {
        '" caf\\u00e9\\n"': " café\n",
        '"1.500 \\"2.500\\\\"': '1.500 "2.500\\',
        '""': "",
        **dict.fromkeys(["7", "true", "null", '["a"]', '{"a":"b"}']),
    },
    "date": {
        '"2024-02-29"': date(2024, 2, 29),
        **dict.fromkeys(
            ['"2023-02-29"', '"2024-2-9"', '"2024-02-29 00:00:00"', '"0000-01-01"']
        ),
        "20240229": None,
    },
    "timestamp_ntz": {
        '"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ['"2024-03-10"', '"2024-03-10T02:30:00"', '"2024-03-10 24:00:00"']
        ),
        **dict.fromkeys(['"2024-03-10 02:30:60"', '"2024-03-10 02:30:00.5"']),
    },
}


def lines(spark, lines_by_case):
    rows = [{"case": case, "line": line} for case, line in lines_by_case.items()]
    return create_df_from_rows(
        spark, {"case": "string", "line": "string"}, rows
    ).repartition(2)


@pytest.mark.parametrize("check", [check_lines, parse_lines])
def test_valid_line_contains_exactly_one_json_value(spark, check):
    validated_df = check(
        lines(spark, {text: text for text in VALID_JSON + MALFORMED_JSON})
    )
    assert dict(collect_sorted_rows(validated_df, "line", "valid")) == {
        t: t in VALID_JSON for t in VALID_JSON + MALFORMED_JSON
    }


@pytest.mark.parametrize("data_type", PARSE_CASES_BY_TYPE)
def test_parses_only_values_matching_type_format(spark, data_type):
    lines_by_case = {
        literal: f'{{"rate":0.1234,"field":{literal}}}'
        for literal in PARSE_CASES_BY_TYPE[data_type]
    }
    parsed_df = parse_typed_records(lines(spark, lines_by_case), {"field": data_type})
    assert dict(collect_sorted_rows(parsed_df)) == PARSE_CASES_BY_TYPE[data_type]


def test_parses_very_large_and_deeply_nested_records(spark):
    extra_values = {
        "deep": '[{"a":' * 20_000 + "1" + "}]" * 20_000,
        "long name": f'{{"{"n" * 60_000}": 1}}',
        "long number": "9" * 5000,
        "unbalanced": '[{"a":' * 2000 + "1" + "]}" * 2000,
    }
    lines_by_case = {
        case: f'{{"extra": {extra}, "text": "short"}}'
        for case, extra in extra_values.items()
    }
    lines_by_case["long text"] = f'{{"text": "{"é" * 20_000_001}"}}'
    parsed_df = parse_typed_records(lines(spark, lines_by_case), {"text": "string"})
    assert dict(
        collect_sorted_rows(parsed_df.selectExpr("`case`", "length(text)"))
    ) == {
        "deep": 5,
        "long name": 5,
        "long number": 5,
        "long text": 20_000_001,
    }
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_extracts_records_from_top_level_objects_and_arrays(spark):
    lines_by_case = {
        "array": '[{"id":1}, 2, null, "{\\"id\\":3}", [{"id":4}], {"id":5}]',
        "cut off": '{"id":6',
        "nested": '{"inner":{"id":7}}',
        "repeated name": '{"id":8,"id":9}',
        "scalar": "10",
        "upper case": '{"ID":11}',
    }
    assert collect_sorted_rows(
        parse_typed_records(lines(spark, lines_by_case), {"id": "bigint"})
    ) == [
        ("array", 1),
        ("array", 5),
        ("nested", None),
        ("repeated name", 9),
        ("upper case", None),
    ]
