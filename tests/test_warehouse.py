"""Tests for atomic table writes and scratch table cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from duebook.sources.folders import Folder
from duebook.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    shared_folder,
)
from duebook.sources.warehouse import Warehouse
from tests.builders import inject_task_failure
from tests.compare import collect_sorted_rows

ID_SCHEMA = {"id": "bigint"}


def test_folder_lists_children_with_special_characters(spark, tmp_path):
    names = ["a,b", "load_id=1", "{é 100%}"]
    for name in names:
        (tmp_path / "x, y" / name).mkdir(parents=True)
    assert sorted(Folder(spark, str(tmp_path / "x, y")).child_names()) == names


def test_append_accumulates_rows_and_returns_row_count(spark, warehouse):
    log = warehouse.log("numbers", ID_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    assert (log.append(spark.range(2)), log.append(spark.range(1))) == (2, 1)
    assert collect_sorted_rows(log.read()) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(log.read_loads(after=1, through=2)) == [(0,)]


def test_log_is_readable_as_partitioned_parquet(spark, warehouse):
    log = warehouse.log("numbers", ID_SCHEMA)
    log.append(spark.range(1))
    assert collect_sorted_rows(
        spark.read.parquet(log.folder.path), "id", "load_id"
    ) == [(0, 1)]


def test_empty_append_creates_no_partition(spark, warehouse):
    log = warehouse.log("numbers", ID_SCHEMA)
    assert log.append(spark.range(0)) == 0
    assert log.folder.child_names() == []


def test_append_with_load_id_is_idempotent(spark, warehouse):
    log = warehouse.log("numbers", ID_SCHEMA)
    assert [log.append(spark.range(2), load_id=7) for _ in range(2)] == [2, 0]
    assert (log.loads(), log.read().count()) == ([7], 2)


def test_failed_append_raises_and_leaves_table_unchanged(spark, warehouse):
    log = warehouse.log("numbers", ID_SCHEMA)
    log.append(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        log.append(inject_task_failure(spark.range(9)))
    assert (log.loads(), collect_sorted_rows(log.read())) == ([1], [(0,)])


def test_retried_task_counts_and_writes_rows_exactly_once(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    log = warehouse.log("numbers", ID_SCHEMA)
    assert (
        log.append(
            spark.range(100, numPartitions=2).mapInArrow(
                fail_first_attempt, "id bigint"
            )
        )
        == 100
    )
    assert collect_sorted_rows(log.read()) == [(i,) for i in range(100)]


def test_concurrent_append_conflict_raises(spark, warehouse, monkeypatch):
    log = warehouse.log("numbers", ID_SCHEMA)
    concurrent_log = Warehouse(spark, warehouse.folder.path).log("numbers", ID_SCHEMA)

    def move_with_concurrent_append(temp_folder, target):
        temp_folder.rename_to(target)
        concurrent_log.append(spark.range(1), load_id=1)

    monkeypatch.setattr(warehouse, "move", move_with_concurrent_append)
    with pytest.raises(FileExistsError):
        log.append(spark.range(5), load_id=1)
    assert collect_sorted_rows(log.read()) == [(0,)]


def test_snapshot_can_be_replaced_from_itself_without_affecting_readers(
    spark, warehouse
):
    table = warehouse.snapshot("numbers")
    first_version = table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(first_version), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_versions_are_ordered_numerically(spark, warehouse):
    table = warehouse.snapshot("numbers")
    for version in (9, 10):
        table.replace(spark.range(version), version)
    assert table.read().count() == 10


def test_only_old_snapshot_versions_are_superseded(spark, warehouse):
    for _ in range(3):
        warehouse.publish("numbers", spark.range(1))
        warehouse.log("log", ID_SCHEMA).append(spark.range(1))
    superseded_by_retention = {
        retention: [
            Path(folder.path).name for folder in warehouse.superseded(retention)
        ]
        for retention in (0, 1, 5)
    }
    assert superseded_by_retention == {
        0: ["version=1", "version=2"],
        1: ["version=1"],
        5: [],
    }


def test_unwritten_snapshot_reads_as_empty_only_with_schema(warehouse):
    assert collect_sorted_rows(warehouse.snapshot("numbers", ID_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse.snapshot("numbers").read()


def test_view_points_to_last_exposed_version(spark, warehouse):
    table = warehouse.snapshot("numbers")
    for row_count in (1, 3):
        table.replace(spark.range(row_count))
        table.expose_as("default.current_numbers")
        assert collect_sorted_rows(spark.table("current_numbers")) == [
            (n,) for n in range(row_count)
        ]


def test_scratch_tables_are_stored_in_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        data_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert data_file.exists() and data_file.is_relative_to(
            urlparse(shared_folder(spark).path).path
        )
    assert not data_file.parent.exists()


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    existing_folders = set(shared_folder(spark).child_names())
    result_df = materialize_with_cleanup(
        lambda: materialize(spark.range(3)).filter("id > 1")
    )
    assert collect_sorted_rows(result_df) == [(2,)]
    assert len(set(shared_folder(spark).child_names()) - existing_folders) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
