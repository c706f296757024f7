"""Tests that every staged file is listed and read in full. The malformed lines are synthetic."""

import gzip
from datetime import datetime
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from duebook.monitoring import staged_files
from duebook.plans.ingest import ingest_feeds
from duebook.plans.landing import count_lines_per_file
from duebook.sources import storage
from duebook.sources.stage import Stage, explode_numbered_lines
from duebook.streaming.landing import run_landing
from tests.compare import collect_sorted_rows

EDGE_CASE_FILE_NAMES = [
    ".in/ar_details_4.json",
    "_ar_details_3.json",
    "_backfill/ar_details_2.json",
    "ar_details_1.json",
    "ar_details_2024-01-01T10:00:00.json",
    "ar_details_{a,b}*?.json",
]


@pytest.mark.parametrize("load", [ingest_feeds, run_landing])
def test_ingests_edge_case_file_names_and_preserves_mtime_microseconds(
    warehouse, stage, load
):
    for name in EDGE_CASE_FILE_NAMES:
        stage.upload(name, {}, modified="2024-01-01 00:00:00.123456")
    load(warehouse, stage.path, ["AR_DATA"])
    assert collect_sorted_rows(count_lines_per_file(warehouse)) == [
        ("AR_DATA", name, datetime(2024, 1, 1, 0, 0, 0, 123456), 1, 0)
        for name in EDGE_CASE_FILE_NAMES
    ]


def test_lists_large_directory_tree_iteratively_including_empty_files(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(storage, "FOLDERS_PER_TASK", 1)
    names = [f"{year}/{month}/x/.keep" for year in "abc" for month in "123"]
    for name in names:
        stage.upload(name)
    unmatched_df = staged_files.find_unmatched_files(Stage(spark, stage.path).files())
    assert collect_sorted_rows(unmatched_df, "file_path", "size_bytes") == [
        (name, 0) for name in names
    ]


def test_line_numbers_are_correct_across_byte_range_boundaries(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(storage, "RANGE_BYTES", 7)
    rng = Random(0)
    fragments = ["\n", "\n", "\r\n", "é", "a", "a long stretch without an end"]
    contents = {f"{i}.txt": "".join(rng.choices(fragments, k=i)) for i in range(40)}
    for name, content in contents.items():
        (stage.folder / name).write_bytes(content.encode())
    contents["packed.gz"] = contents["39.txt"]
    (stage.folder / "packed.gz").write_bytes(
        gzip.compress(contents["packed.gz"].encode())
    )
    lines = explode_numbered_lines(Stage(spark, stage.path).files())
    assert collect_sorted_rows(lines, "file_path", "line_no", "line") == sorted(
        (name, line_no, line.removesuffix("\r"))
        for name, content in contents.items()
        for line_no, line in enumerate(content.split("\n"), start=1)
    )


def test_large_file_is_split_across_tasks_and_its_duplicate_is_detected(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(storage, "RANGE_BYTES", 1 << 20)
    for i, last_line in enumerate("112"):
        stage.upload(f"ar_details_{i}.json", *["1" * 999] * 9000, last_line)
    stage_reader = Stage(spark, stage.path)
    partition_sizes = collect_sorted_rows(
        stage_reader.lines(".*0.json").groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(count for [count] in partition_sizes) == 9001
        and max(partition_sizes)[0] < 6000
    )
    duplicates = collect_sorted_rows(
        staged_files.find_duplicate_files(stage_reader.files()),
        "file_path",
        "original_path",
    )
    assert duplicates == [("ar_details_1.json", "ar_details_0.json")]


def test_file_with_many_short_lines_is_read_with_bounded_memory(
    warehouse, stage, tmp_path, monkeypatch
):
    stage.upload("ar_details_1.json", *["1", "", "", ""] * 250_000, "{")
    original_read_lines = storage._lines
    memory_report_path = tmp_path / "bytes_held"

    def read_lines_and_record_memory(*args):
        baseline_bytes = pa.total_allocated_bytes()
        yield from original_read_lines(*args)
        memory_report_path.write_text(str(pa.total_allocated_bytes() - baseline_bytes))

    monkeypatch.setattr(storage, "_lines", read_lines_and_record_memory)
    run_landing(warehouse, stage.path, ["AR_DATA"])
    assert collect_sorted_rows(
        count_lines_per_file(warehouse), "rows_landed", "rows_quarantined"
    ) == [(250_000, 1)]
    assert int(memory_report_path.read_text()) < 20 << 20
    valid_lines = explode_numbered_lines(
        Stage(warehouse.spark, stage.path).files()
    ).filter("line = '1'")
    assert collect_sorted_rows(valid_lines, "line_no") == [
        (line_no,) for line_no in range(1, 1_000_000, 4)
    ]


def test_file_modified_after_listing_is_not_partially_read(spark, stage, monkeypatch):
    monkeypatch.setattr(storage, "RANGE_BYTES", 4)
    stage.upload("growing.json", "1")
    lines = Stage(spark, stage.path).lines()
    stage.upload("growing.json", "1", "2")
    assert collect_sorted_rows(lines, "line") == [("1",), ("2",)]
    stage.upload("growing.json", "1", "2", "3")
    with pytest.raises(Exception, match="has changed since it was listed"):
        lines.collect()


def test_validator_and_loader_agree_on_long_nested_and_bom_prefixed_lines(
    spark, warehouse, stage
):
    long_record = {"record_number": 1, "description": "x" * 20_000_001}
    nested_json = "[" * 5000 + "]" * 5000
    stage.upload(
        "ar_details_1.json",
        "﻿{}",
        long_record,
        f'{{"extra": {nested_json}}}',
        nested_json[:-1],
    )
    validation_df = staged_files.validate_files(Stage(spark, stage.path).files())
    assert collect_sorted_rows(validation_df) == [
        ("AR_DATA", "ar_details_1.json", 2, 2, 1, 2, 1)
    ]
    ingest_feeds(warehouse, stage.path, ["AR_DATA"])
    assert collect_sorted_rows(
        count_lines_per_file(warehouse), "rows_landed", "rows_quarantined"
    ) == [(2, 2)]
