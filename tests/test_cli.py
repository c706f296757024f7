"""Tests that the CLI runs jobs and reports failures through its exit code."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from duebook.catalog import QUERIES
from duebook.cli import build_parser, main
from duebook.sources.warehouse import Warehouse
from duebook.streaming.jobs import STREAMS
from tests.builders import build_arrow_table, payment
from tests.compare import collect_sorted_rows
from tests.messy_tables import generate_messy_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_parser_accepts_every_query_name():
    parser = build_parser()
    for name in QUERIES:
        assert parser.parse_args(["query", name, "--source", "tables"]).name == name


def test_readme_lists_every_query_and_stream():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*QUERIES, *STREAMS] if f"| `{name}` |" not in readme
    ] == []


def test_query_applies_options_and_writes_output(spark, sample, tmp_path):
    output = str(tmp_path / "worst")
    options = ["--source", sample, "--top", "2", "--output", output]
    assert main(["query", "worst_payers_by_country", *options]) == 0
    assert set(collect_sorted_rows(spark.read.parquet(output), "rank_no")) == {
        (1,),
        (2,),
    }


def test_query_output_supports_format_and_append_but_never_overwrites(
    spark, stage, tables, tmp_path
):
    stage.upload("notes.txt", "no feed takes this")
    output = str(tmp_path / "unclaimed")
    command = [
        "query",
        "unclaimed_stage_files",
        "--source",
        tables(),
        "--stage",
        stage.path,
    ]
    command += ["--output", output, "--format", "csv", "--option", "header", "true"]
    assert [main(command), main([*command, "--append"])] == [0, 0]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert (
        collect_sorted_rows(spark.read.csv(output, header=True), "file_path")
        == [("notes.txt",)] * 2
    )


def test_audit_command_filters_requests_by_date_range(tables, tmp_path, capsys):
    source = tables(
        audit_requests=[
            {"dag_id": "a", "requested_at": f"2024-01-0{day}"} for day in range(1, 6)
        ],
        job_runs=[{"job_name": "a", "run_id": 1}],
    )
    date_range_args = ["--since", "2024-01-02", "--before", "2024-01-04"]
    assert (
        main(["audit", "--source", source, "--target", str(tmp_path), *date_range_args])
        == 0
    )
    assert "2 audit rows appended" in capsys.readouterr().out


def test_recovers_from_failed_strict_load(stage, tmp_path, capsys):
    stage.upload("ar_details_1.json", {"record_number": 1})
    stage.upload("ar_details_2.json", "{made up to be broken")
    target_args = ["--target", str(tmp_path / "target"), "--feeds", "AR_DATA"]
    path_args = ["--stage", stage.path, *target_args]
    ingest_command = ["ingest", *path_args, "--strict"]
    commands = [
        ingest_command,
        ["set-aside", *path_args],
        ingest_command,
        ["flatten", *target_args],
        ["status", *target_args],
    ]
    assert [main(command) for command in commands] == [1, 0, 0, 0, 0]
    assert main(["manifest", *target_args]) == 0
    captured = capsys.readouterr()
    assert "|ar_details_1.json|2024-01-01 00:00:00|true" in captured.out
    assert "not valid JSON" in captured.err
    for text in (
        "1 files set aside",
        "load - 1rows",
        "AR_DATA: 1 records",
        "DAG failed",
    ):
        assert text in captured.out


def test_rate_files_command_publishes_view(spark, stage, tables, tmp_path):
    stage.upload(
        "customer_details_1.json", {"customer_id": 1, "customer_name": "Alder"}
    )
    stage.upload("PAYMENT_DETAILS_1.json", payment(1))
    source = tables(agency_rating=[{"customer_name": "Alder", "rating": "A"}])
    path_args = [
        "--stage",
        stage.path,
        "--source",
        source,
        "--target",
        str(tmp_path / "target"),
    ]
    assert main(["rate-files", *path_args, "--view", "published_mart"]) == 0
    assert collect_sorted_rows(
        spark.table("published_mart"), "customerid", "rating_bucket"
    ) == [(1, "Good")]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_command_processes_available_source_data(spark, tmp_path, name):
    for table, rows in generate_messy_tables(seed=3).items():
        pq.write_to_dataset(
            build_arrow_table(table, rows), tmp_path / f"{table}.parquet"
        )
    target = str(tmp_path / "target")
    assert main(["stream", name, "--source", str(tmp_path), "--target", target]) == 0
    output_tables = set(Warehouse(spark, target).folder.child_names()) - {
        "_checkpoints"
    }
    assert output_tables and not any(
        spark.read.parquet(f"{target}/{table_name}").isEmpty()
        for table_name in output_tables
    )
