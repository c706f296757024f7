"""Tests for landing table compaction, file withdrawal and publishing. Crashes are simulated."""

from pathlib import Path

import pytest

from duebook.plans.audit import AuditLog
from duebook.plans.feed_tables import FeedTables
from duebook.plans.flatten import flatten_feed
from duebook.plans.ingest import IngestError, ingest_feeds
from duebook.plans.publishing import publish_tables, count_published_rows
from duebook.plans.upkeep import (
    compact_landing,
    get_landing_table_stats,
    withdraw_files,
    build_withdrawal_report,
)
from duebook.sources.feeds import CUSTOMER_FEED
from duebook.sources.tables import create_df_from_rows
from duebook.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows

FEEDS = [CUSTOMER_FEED]


class CrashBeforeCommit(Warehouse):
    """Warehouse that moves a load's files into the landing table, then fails before the commit."""

    def move(self, temp_folder, target):
        super().move(temp_folder, target)
        if Path(target.path).parent.name == CUSTOMER_FEED.landing_table:
            raise OSError("made-up crash")


def load(warehouse, stage, *file_numbers):
    for number in file_numbers:
        stage.upload(
            f"customer_details_{number}.json", {"customer_id": 1}, {"customer_id": 2}
        )
    ingest_feeds(warehouse, stage.path, FEEDS)


def test_compaction_preserves_rows_and_progress_and_deletes_only_its_own_files(
    spark, warehouse, stage
):
    load(Warehouse(spark, warehouse.folder.path), stage, 1)
    flatten_feed(warehouse, CUSTOMER_FEED)
    load(warehouse, stage, 2)
    landing_table = FeedTables(warehouse, CUSTOMER_FEED).landing
    rows_before = collect_sorted_rows(landing_table.read_with_load_id())
    with pytest.raises(OSError, match="made-up crash"):
        compact_landing(CrashBeforeCommit(spark, warehouse.folder.path))
    assert collect_sorted_rows(landing_table.read_with_load_id()) == rows_before

    for _ in range(2):
        leftover_folders = [
            Path(folder.path).name for folder in compact_landing(warehouse)
        ]
        assert leftover_folders == ["load_id=1", "load_id=2.1"]
    assert collect_sorted_rows(landing_table.read_with_load_id()) == rows_before
    assert collect_sorted_rows(
        get_landing_table_stats(warehouse, FEEDS), "table_rows", "data_files"
    ) == [(4, 1)]
    load(warehouse, stage, 3)
    assert (landing_table.read().count(), flatten_feed(warehouse, CUSTOMER_FEED)) == (
        6,
        4,
    )


def test_withdrawal_is_idempotent_and_prevents_reingestion(spark, warehouse, stage):
    load(warehouse, stage, 1, 2)
    flatten_feed(warehouse, CUSTOMER_FEED)
    withdrawal_rows = [
        {"feed_type": "CUSTOMER_DATA", "file_path": f"customer_details_{number}.json"}
        for number in (2, 2, 3)
    ]
    files_df = create_df_from_rows(
        spark, {"feed_type": "string", "file_path": "string"}, withdrawal_rows
    )
    feed_tables = FeedTables(warehouse, CUSTOMER_FEED)
    with pytest.raises(OSError, match="made-up crash"):
        withdraw_files(CrashBeforeCommit(spark, warehouse.folder.path), files_df, FEEDS)
    assert feed_tables.landing.read().count() == 4

    assert [
        withdraw_files(warehouse, files_df, FEEDS)["CUSTOMER_DATA"] for _ in range(2)
    ] == [2, 0]
    load(warehouse, stage, 3)
    assert collect_sorted_rows(
        build_withdrawal_report(warehouse, FEEDS).drop("feed_type")
    ) == [
        ("customer_details_1.json", False, 0, 2),
        ("customer_details_2.json", True, 2, 0),
        ("customer_details_3.json", True, 0, 0),
    ]
    assert (
        collect_sorted_rows(feed_tables.typed.read(), "source_file")
        == [("customer_details_1.json",)] * 2
    )
    audit_df = (
        AuditLog(warehouse).read().filter("job_name = 'CUSTOMER_DATA_WITHDRAWAL'")
    )
    assert [
        description[-5:]
        for [description] in collect_sorted_rows(audit_df, "description")
    ] == ["0rows", "2rows"]


def test_published_tables_reflect_later_commits_but_not_uncommitted_data(
    spark, warehouse, stage
):
    table_names = publish_tables(Warehouse(spark, warehouse.folder.path), FEEDS)
    assert (
        collect_sorted_rows(count_published_rows(spark, table_names), "row_count")
        == [(0,)] * 4
    )
    load(warehouse, stage, 1)
    flatten_feed(warehouse, CUSTOMER_FEED)
    with pytest.raises(IngestError):
        load(CrashBeforeCommit(spark, warehouse.folder.path), stage, 2)
    assert spark.sql("SELECT * FROM STAGING_SCHEMA.CUSTOMER_DETAILS").count() == 2

    load(warehouse, stage)
    compact_landing(warehouse)
    feed_tables = FeedTables(warehouse, CUSTOMER_FEED)
    assert collect_sorted_rows(
        spark.table("STAGING_SCHEMA.CUSTOMER_DETAILS")
    ) == collect_sorted_rows(feed_tables.landing.read())
    assert collect_sorted_rows(
        count_published_rows(spark, publish_tables(warehouse, FEEDS))
    ) == [
        ("AUDIT_SCHEMA", "AIRFLOWPIPELINEAUDIT", 3, None),
        ("AUDIT_SCHEMA", "CUSTOMERDETAILS_AUDIT", 2, 1),
        ("STAGING_SCHEMA", "CUSTOMER_DETAILS", 4, None),
        ("public", "loaded_raw_data", 0, None),
    ]
