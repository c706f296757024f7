"""Tests for manifests, landing, auditing and failure recovery. The malformed files are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from duebook.plans.audit import AuditLog
from duebook.plans.end_to_end import run_rating_pipeline
from duebook.plans.feed_tables import FeedTables
from duebook.plans.flatten import flatten_feed
from duebook.plans.ingest import (
    IngestError,
    ingest_feeds,
    build_ingest_report,
    get_run_history_table,
)
from duebook.plans.landing import (
    LineCounts,
    MalformedLinesError,
    read_landed_fields,
    exclude_invalid_files,
)
from duebook.plans.manifest import (
    list_new_files,
    get_metadata_table,
    read_manifests,
    get_record_manifest_table,
    update_manifests,
    update_metadata_table,
    update_record_manifest,
)
from duebook.rating.mart import get_mart_table
from duebook.sources.feeds import AR_FEED, FEEDS
from duebook.sources.records import parse_typed_records
from duebook.sources.stage import Stage
from duebook.sources.warehouse import AppendTable
from tests.builders import frame, payment
from tests.compare import collect_sorted_rows

FILE_NAME_BY_FEED = {
    "AR_DATA": "ar_details_1.json",
    "CUSTOMER_DATA": "customer_details_1.json",
    "PAYMENT_DATA": "PAYMENT_DETAILS_1.json",
}


def ingest(warehouse, stage, **options):
    [run] = ingest_feeds(warehouse, stage.path, ["AR_DATA"], **options)
    return run


def read_landed_payloads(warehouse):
    return [
        payload
        for (payload,) in collect_sorted_rows(
            FeedTables(warehouse, AR_FEED).landing.read(), "payload"
        )
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=FILE_NAME_BY_FEED)
def test_ingest_writes_manifest_landing_and_audit_for_selected_feed(
    warehouse, stage, feed
):
    for name in FILE_NAME_BY_FEED.values():
        stage.upload(
            name, '{"a": 1.10}', "[1, 2]\r", " \t", '{"cut', modified="2024-03-10 02:30"
        )
    ingest_feeds(warehouse, stage.path, [feed])

    tables = FeedTables(warehouse, feed)
    file_metadata = (FILE_NAME_BY_FEED[feed.feed_type], datetime(2024, 3, 10, 2, 30))
    assert collect_sorted_rows(tables.manifest.read()) == [(*file_metadata, False)]
    assert collect_sorted_rows(tables.landing.read()) == [
        (*file_metadata, "[1, 2]"),
        (*file_metadata, '{"a": 1.10}'),
    ]
    assert collect_sorted_rows(tables.quarantined_lines()) == [
        (*file_metadata, '{"cut')
    ]
    [audit_row], [run] = (
        AuditLog(warehouse).read().collect(),
        get_run_history_table(warehouse).read().collect(),
    )
    assert tuple(audit_row) == (
        "S3",
        feed.landing_table,
        f"{feed.job_name}_{run.run_id}",
        feed.job_name,
        "success",
        "DAG succeeded",
        run.start_date,
        run.end_date,
        f"{feed.label} data json file load - 2rows",
    )


def test_patterns_match_full_path_and_unmatched_files_are_not_read(
    warehouse, stage, make_unreadable
):
    matching_names = [
        "ar_details_a b+c%20é.json",
        "ar_details_dir/x.json",
        "day=1/ar_details_[1].json",
    ]
    for name in matching_names:
        stage.upload(name, {})
    for name in [
        "x.json",
        "ar_details_2_json",
        "ar_details_3.json.tmp",
        "AR_DETAILS_4.json",
    ]:
        make_unreadable(stage.upload(name, "not JSON"))
    ingest(warehouse, stage, strict=True)
    assert collect_sorted_rows(
        read_landed_fields(warehouse, AR_FEED, "state"), "source_file"
    ) == [(name,) for name in matching_names]


def test_unreadable_feed_file_fails_run(warehouse, stage, make_unreadable):
    make_unreadable(stage.upload("ar_details_1.json", "1"))
    with pytest.raises(IngestError):
        ingest(warehouse, stage)


def test_incremental_run_loads_only_new_file_names_regardless_of_mtime(
    warehouse, stage
):
    stage.upload("ar_details_1.json", "1")
    assert [ingest(warehouse, stage).lines.landed for _ in range(2)] == [1, 0]
    stage.upload("ar_details_1.json", "9")
    stage.upload("ar_details_2.json", "2")
    stage.upload("ar_details_3.json", "3", modified="1999-01-01 00:00:00")
    ingest(warehouse, stage)
    assert read_landed_payloads(warehouse) == ["1", "2", "3"]
    report_df = build_ingest_report(warehouse)
    counts = collect_sorted_rows(
        report_df, "run_no", "files_listed", "rows_loaded", "table_rows"
    )
    assert counts == [(1, 1, 1, 1), (2, 0, 0, 1), (3, 2, 2, 3)]


def test_loaded_files_from_earlier_weeks_are_not_reread(
    warehouse, stage, make_unreadable
):
    loaded_file = stage.upload("ar_details_1.json", "1", modified="2024-01-08 00:00:00")
    ingest(warehouse, stage)
    make_unreadable(loaded_file)
    stage.upload("ar_details_2.json", "2", modified="2024-01-01 00:00:00")
    stage.upload("ar_details_3.json", "3", modified="2024-01-15 00:00:00")
    assert ingest(warehouse, stage).lines.landed == 2


def test_file_arriving_mid_run_is_loaded_exactly_once(warehouse, stage, monkeypatch):
    def list_then_upload(files, tables):
        new_files = list_new_files(files, tables)
        stage.upload("ar_details_2.json", "2")
        return new_files

    stage.upload("ar_details_1.json", "1")
    with monkeypatch.context() as patch:
        patch.setattr("duebook.plans.ingest.list_new_files", list_then_upload)
        ingest(warehouse, stage)
    ingest(warehouse, stage)
    assert read_landed_payloads(warehouse) == ["1", "2"]


def test_strict_load_fails_atomically_and_resumes_after_excluding_malformed_file(
    warehouse, stage
):
    stage.upload("ar_details_1.json", "1")
    stage.upload("ar_details_2.json", "2", "{broken")
    with pytest.raises(IngestError, match="ar_details_2.json") as exc_info:
        ingest(warehouse, stage, strict=True)
    assert isinstance(exc_info.value.__cause__, MalformedLinesError)
    assert read_landed_payloads(warehouse) == []

    assert [exclude_invalid_files(warehouse, stage.path) for _ in range(2)] == [1, 0]
    ingest(warehouse, stage, strict=True)
    flatten_feed(warehouse, AR_FEED)
    tables = FeedTables(warehouse, AR_FEED)
    assert read_landed_payloads(warehouse) == ["1"]
    assert collect_sorted_rows(tables.set_aside.read()) == [
        ("ar_details_2.json", "malformed")
    ]
    assert collect_sorted_rows(tables.listed_files(), "filename", "isflattened") == [
        ("ar_details_1.json", True),
        ("ar_details_2.json", False),
    ]
    assert collect_sorted_rows(
        build_ingest_report(warehouse), "run_no", "message", "table_rows"
    ) == [
        (1, "DAG failed", 0),
        (2, "DAG succeeded", 1),
    ]


def test_file_fixed_in_place_loads_on_next_run(warehouse, stage):
    stage.upload("ar_details_1.json", "{broken")
    with pytest.raises(IngestError):
        ingest(warehouse, stage, strict=True)
    stage.upload("ar_details_1.json", "1", modified="2024-06-01 00:00:00")
    ingest(warehouse, stage, strict=True)
    assert read_landed_payloads(warehouse) == ["1"]


def test_manifest_file_missing_from_stage_fails_run_until_excluded(warehouse, stage):
    stage.upload("ar_details_1.json", "1")
    malformed_file = stage.upload("ar_details_2.json", "{broken")
    with pytest.raises(IngestError):
        ingest(warehouse, stage, strict=True)
    malformed_file.unlink()
    with pytest.raises(IngestError, match="ar_details_2.json"):
        ingest(warehouse, stage)
    assert exclude_invalid_files(warehouse, stage.path) == 1
    assert ingest(warehouse, stage).lines.landed == 1


def test_retry_after_crash_before_commit_writes_no_duplicates(
    warehouse, stage, monkeypatch
):
    original_adopt = AppendTable.adopt

    def crash_on_landing_commit(table, staged_output, load_id):
        if table.folder.path.endswith(AR_FEED.landing_table):
            raise OSError("made-up crash")
        original_adopt(table, staged_output, load_id)

    stage.upload("ar_details_1.json", "1", "{broken")
    with monkeypatch.context() as patch, pytest.raises(IngestError):
        patch.setattr(AppendTable, "adopt", crash_on_landing_commit)
        ingest(warehouse, stage)
    stage.upload("ar_details_2.json", "2")
    ingest(warehouse, stage)
    assert read_landed_payloads(warehouse) == ["1", "2"]
    assert FeedTables(warehouse, AR_FEED).quarantined_lines().count() == 1


def test_table_row_count_includes_rows_from_unaudited_run(
    warehouse, stage, monkeypatch
):
    stage.upload("ar_details_1.json", "1")
    with monkeypatch.context() as patch:
        patch.setattr("duebook.plans.ingest._record_and_audit", lambda *_: None)
        ingest(warehouse, stage)
    stage.upload("ar_details_2.json", "2")
    ingest(warehouse, stage)
    assert collect_sorted_rows(
        build_ingest_report(warehouse), "rows_loaded", "table_rows"
    ) == [(1, 2)]


def test_failed_feed_does_not_block_other_feeds(warehouse, stage):
    stage.upload("ar_details_1.json", "{broken")
    stage.upload("customer_details_1.json", {})
    with pytest.raises(IngestError):
        ingest_feeds(warehouse, stage.path, strict=True)
    assert collect_sorted_rows(
        build_ingest_report(warehouse), "feed_type", "status", "table_rows"
    ) == [
        ("AR_DATA", "failed", 0),
        ("CUSTOMER_DATA", "success", 1),
        ("PAYMENT_DATA", "success", 0),
    ]


def test_missing_stage_is_audited_as_failure(warehouse, tmp_path):
    with pytest.raises(IngestError):
        ingest_feeds(warehouse, str(tmp_path / "nowhere"), [AR_FEED])
    assert collect_sorted_rows(AuditLog(warehouse).read(), "status") == [("failed",)]


def test_unknown_feed_type_is_rejected_before_any_write(spark, warehouse, stage):
    with pytest.raises(ValueError, match="ORDER_DATA"):
        ingest_feeds(warehouse, stage.path, ["AR_DATA", "ORDER_DATA"])
    with pytest.raises(ValueError, match="ORDER_DATA"):
        update_manifests(Stage(spark, stage.path).files(), warehouse, ["ORDER_DATA"])
    assert not warehouse.folder.exists()


def test_manifests_list_each_file_once_per_feed_without_reading_it(
    spark, warehouse, stage, make_unreadable
):
    multi_feed_path = "ar_details_bulk/customer_details_1.json"
    make_unreadable(stage.upload(multi_feed_path, "not JSON"))
    stage.upload("PAYMENT_DETAILS_empty.json")
    files = Stage(spark, stage.path).files()
    assert list(update_manifests(files, warehouse).values()) == [1, 1, 0]
    assert list(update_manifests(files, warehouse).values()) == [0, 0, 0]
    assert collect_sorted_rows(
        read_manifests(warehouse), "manifest_table", "filename"
    ) == [
        ("ARDETAILS_AUDIT", multi_feed_path),
        ("CUSTOMERDETAILS_AUDIT", multi_feed_path),
    ]


def test_metadata_table_filters_by_pattern_and_derives_file_type(
    spark, warehouse, stage
):
    for name in ("a.v2.ndjson", "a_json", "b.csv"):
        stage.upload(name, "1")
    files = Stage(spark, stage.path).files()
    assert [
        update_metadata_table(files, warehouse, ["a.*", ".*json"]) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(get_metadata_table(warehouse).read(), "file_type") == [
        ("A_JSON",),
        ("NDJSON",),
    ]


def test_record_manifest_lists_each_json_value_once(
    spark, warehouse, stage, make_unreadable
):
    file = stage.upload("ar_details_1.json", {}, "", "{broken", [{}, {}])
    stage.upload("ar_details_2_json", {})
    stage.upload("customer_details_1.json", {})
    files = Stage(spark, stage.path).files()
    assert update_record_manifest(files, warehouse) == 2
    make_unreadable(file)
    assert update_record_manifest(files, warehouse) == 0
    manifest_rows = collect_sorted_rows(
        get_record_manifest_table(warehouse).read(), "filename", "line_no"
    )
    assert manifest_rows == [("ar_details_1.json", 1), ("ar_details_1.json", 4)]


def test_flatten_processes_only_new_files_and_marks_them_flattened(warehouse, stage):
    feed = replace(AR_FEED, fields={"id": "bigint", "amount": "decimal(18,2)"})
    tables = FeedTables(warehouse, feed)
    stage.upload("ar_details_1.json", [{"id": 1, "amount": 1.1}, {"id": "2"}])
    ingest(warehouse, stage)
    assert [flatten_feed(warehouse, feed) for _ in range(2)] == [2, 0]
    stage.upload("ar_details_2.json", {"id": 3})
    ingest(warehouse, stage)
    assert collect_sorted_rows(tables.listed_files(), "filename", "isflattened") == [
        ("ar_details_1.json", True),
        ("ar_details_2.json", False),
    ]
    assert flatten_feed(warehouse, feed) == 1
    typed_rows = collect_sorted_rows(tables.typed.read(), "id", "amount")
    assert typed_rows == [(1, Decimal("1.1")), (2, None), (3, None)]


def test_whole_file_mode_parses_multiline_json(spark, stage):
    stage.upload("pretty.json", "{", '  "id": 1', "}")
    lines_df = Stage(spark, stage.path, whole_files=True).lines()
    assert collect_sorted_rows(
        parse_typed_records(lines_df, {"id": "int"}), "source_file", "id"
    ) == [("pretty.json", 1)]


def test_whole_file_mode_lands_one_row_per_file(warehouse, stage):
    stage.upload(
        "ar_details_1.json",
        "[",
        '  {"record_number": 1},',
        '  {"record_number": 2}',
        "]",
    )
    stage.upload("ar_details_2.json", {}, {})
    assert ingest(warehouse, stage, whole_files=True).lines == LineCounts(
        landed=1, quarantined=1
    )
    assert flatten_feed(warehouse, AR_FEED) == 2


def test_late_arriving_file_in_older_directory_is_loaded(warehouse, stage):
    for month in ("2025-01", "2025-02"):
        stage.upload(f"in/{month}/ar_details_1.json", "1")
    assert ingest(warehouse, stage).files_listed == 2
    stage.upload("in/2024-12/ar_details_1.json", "1")
    assert ingest(warehouse, stage).files_listed == 1
    assert read_landed_payloads(warehouse) == ["1"] * 3


def test_pipeline_updates_mart_and_failed_run_leaves_it_unchanged(
    spark, warehouse, stage, tmp_path
):
    agency_df = frame(spark, "agency_rating", [{"customer_name": "New", "rating": "A"}])
    stage.upload(
        "customer_details_1.json",
        {
            "customer_id": 1,
            "customer_name": "New",
            "when_modified": "2024-02-01 00:00:00",
        },
        {
            "customer_id": 1,
            "customer_name": "Old",
            "when_modified": "2024-01-01 00:00:00",
        },
    )
    stage.upload("PAYMENT_DETAILS_1.json", payment(1, 99), payment(1, 10, payment_id=2))
    for _ in range(2):
        assert collect_sorted_rows(
            run_rating_pipeline(warehouse, stage.path, agency_df), "sys_rating"
        ) == [(2.5,)]

    stage.upload(
        "PAYMENT_DETAILS_2.json", payment(1, 10, entered_at="2024-02-01 00:00:00")
    )
    assert collect_sorted_rows(
        run_rating_pipeline(warehouse, stage.path, agency_df), "sys_rating"
    ) == [(5,)]
    with pytest.raises(IngestError):
        run_rating_pipeline(warehouse, str(tmp_path / "nowhere"), agency_df.limit(0))
    assert collect_sorted_rows(
        get_mart_table(warehouse).read(), "customer_name", "sys_rating"
    ) == [("New", 5)]
