"""Tests that streams match their batch equivalents across micro-batch boundaries and restarts."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.plain_sql import load_statement
from duebook.plans.ingest import IngestError, ingest_feeds
from duebook.plans.landing import count_lines_per_file
from duebook.rating.mart import get_mart_table, rebuild_mart
from duebook.sources.folders import Folder
from duebook.sources.tables import read_tables
from duebook.sources.warehouse import Warehouse
from duebook.streaming import audits, payments, ratings, receivables
from duebook.streaming.jobs import STREAMS
from duebook.streaming.landing import (
    open_landing_batches_table,
    note_arrivals,
    run_landing,
    start_landing,
)
from duebook.streaming.runner import NUM_VERSIONS_TO_RETAIN, read_table_stream
from tests.builders import build_arrow_table, frame, invoice, payment
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.messy_tables import generate_messy_tables

MESSY_TABLES = generate_messy_tables(seed=2)
PAYMENTS = MESSY_TABLES["payment_master"]


def run_and_replay_last_batch(warehouse, start_query):
    """Run a stream to completion, then restart it as if it had crashed before its last commit."""
    start_query().awaitTermination()
    [commits_dir] = Path(warehouse.folder.path).glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    start_query().awaitTermination()


@pytest.fixture
def replay(spark, warehouse, tmp_path):
    """Return a function that streams input batches, replaying each one after a restart."""

    def replay_batches(start_query, **batches_by_table):
        for batch_index, batch in enumerate(
            zip(*batches_by_table.values(), strict=True)
        ):
            for name, rows in zip(batches_by_table, batch, strict=True):
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    build_arrow_table(name, rows),
                    tmp_path / name / f"{batch_index}.parquet",
                )
            streams = [
                read_table_stream(spark, str(tmp_path / name), name)
                for name in batches_by_table
            ]
            run_and_replay_last_batch(
                warehouse, partial(start_query, warehouse, *streams)
            )

    return replay_batches


def test_files_are_ingested_exactly_once_regardless_of_age(warehouse, stage):
    start_query = partial(start_landing, warehouse, stage.path, files_per_batch=1)
    multi_feed_path = "ar_details_bulk/customer_details_1.json"
    # The malformed lines are synthetic test data.
    stage.upload(multi_feed_path, {}, "", "{broken")
    stage.upload("notes.txt", "not JSON", modified="2023-01-01")
    run_and_replay_last_batch(warehouse, start_query)
    stage.upload("PAYMENT_DETAILS_1.json", [{}, {}], {}, modified="1999-01-01")
    run_and_replay_last_batch(warehouse, start_query)
    assert collect_sorted_rows(
        count_lines_per_file(warehouse).drop("source_modified")
    ) == [
        ("AR_DATA", multi_feed_path, 1, 1),
        ("CUSTOMER_DATA", multi_feed_path, 1, 1),
        ("PAYMENT_DATA", "PAYMENT_DETAILS_1.json", 2, 0),
    ]
    batch_report = open_landing_batches_table(warehouse).read_with_load_id()
    assert collect_sorted_rows(batch_report.groupBy("load_id").sum("rows_landed")) == [
        (1, 2),
        (2, 2),
    ]


def test_polling_stream_ingests_files_that_arrive_after_startup(
    warehouse, stage, monkeypatch
):
    def poll_then_upload(*args):
        if open_landing_batches_table(warehouse).last_load():
            raise InterruptedError
        note_arrivals(*args)
        if not any(stage.folder.iterdir()):
            stage.upload("ar_details_1.json", {})

    monkeypatch.setattr("duebook.streaming.landing.note_arrivals", poll_then_upload)
    with pytest.raises(InterruptedError):
        run_landing(warehouse, stage.path, every="500 milliseconds")
    assert collect_sorted_rows(count_lines_per_file(warehouse), "rows_landed") == [(1,)]


def test_new_session_ingests_json_with_duplicate_keys(spark, stage, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"))
    stage.upload("ar_details_1.json", '{"a": 1, "a": 2}')
    run_landing(warehouse, stage.path)
    assert collect_sorted_rows(count_lines_per_file(warehouse), "rows_landed") == [(1,)]


def test_stream_and_weekly_ingestion_cannot_write_to_same_table(warehouse, stage):
    stage.upload("ar_details_1.json", {})
    stage.upload("customer_details_1.json", {})
    start_landing(warehouse, stage.path, ["AR_DATA"]).awaitTermination()
    with pytest.raises(IngestError, match="AR_DETAILS is filled by the landing stream"):
        ingest_feeds(warehouse, stage.path)
    with pytest.raises(
        RuntimeError, match="CUSTOMER_DETAILS is filled by the weekly ingestion"
    ):
        start_landing(warehouse, stage.path)


def test_feed_added_later_is_backfilled_by_separate_stream(warehouse, stage):
    stage.upload("ar_details_1.json", {})
    stage.upload("customer_details_1.json", {})
    start_landing(warehouse, stage.path, ["AR_DATA"]).awaitTermination()
    with pytest.raises(
        RuntimeError, match="AR_DETAILS is filled by another landing stream"
    ):
        start_landing(warehouse, stage.path)
    start_landing(warehouse, stage.path, ["CUSTOMER_DATA"]).awaitTermination()
    assert collect_sorted_rows(count_lines_per_file(warehouse), "rows_landed") == [
        (1,),
        (1,),
    ]


def test_stream_rejects_tables_written_by_another_job(
    spark, warehouse, tables, tmp_path
):
    source_dfs = read_tables(
        spark, tables(), "payment_master", "customer_master", "agency_rating"
    )
    payment_stream = read_table_stream(spark, str(tmp_path), "payment_master")
    payments.open_distinct_payments_table(warehouse).append(source_dfs[0], load_id=1)
    with pytest.raises(RuntimeError, match="distinct_payments is missing"):
        payments.start_deduplication(warehouse, payment_stream)
    rebuild_mart(warehouse, *source_dfs)
    with pytest.raises(RuntimeError, match="Another job has rebuilt"):
        ratings.start_live_mart(warehouse, payment_stream, *source_dfs[1:])


@pytest.mark.parametrize(
    ("name", "written_last"),
    [
        ("live_mart", "rating_master"),
        ("bucket_alerts", "bucket_alert_totals"),
        ("open_balances", "open_invoices"),
    ],
)
def test_stream_recovers_from_crash_between_writes_of_a_batch(
    spark, tmp_path, monkeypatch, name, written_last
):
    for table, rows in MESSY_TABLES.items():
        pq.write_to_dataset(
            build_arrow_table(table, rows), tmp_path / f"{table}.parquet"
        )
    original_rename = Folder.rename_to

    def fail_on_last_write(temp_folder, target):
        if Path(target.path).parent.name == written_last:
            raise OSError("made-up crash")
        original_rename(temp_folder, target)

    def run_stream(warehouse_dir):
        STREAMS[name](
            Warehouse(spark, str(warehouse_dir)), str(tmp_path), None
        ).awaitTermination()
        latest_paths = {
            folder.parent.name: folder for folder in sorted(warehouse_dir.glob("*/*=*"))
        }
        return {
            table: collect_sorted_rows(spark.read.parquet(str(path)))
            for table, path in latest_paths.items()
        }

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "rename_to", fail_on_last_write)
        run_stream(tmp_path / "crashed")
    assert run_stream(tmp_path / "crashed") == run_stream(tmp_path / "undisturbed")


def test_live_mart_matches_full_rebuild(spark, warehouse, tables, replay):
    source = tables(**MESSY_TABLES)
    customers, agency_ratings = read_tables(
        spark, source, "customer_master", "agency_rating"
    )
    start_query = partial(
        ratings.start_live_mart, customers=customers, agency=agency_ratings
    )
    replay(start_query, payment_master=[PAYMENTS[:100], [], PAYMENTS[100:]])
    assert assert_matches_sql(
        get_mart_table(warehouse).read(), source, load_statement("customer_ratings")
    )


def test_live_mart_stays_correct_across_batches_and_prunes_old_versions(
    spark, warehouse, tables, tmp_path
):
    source = tables(**MESSY_TABLES)
    for i in range(6):
        pq.write_to_dataset(
            build_arrow_table("payment_master", PAYMENTS[i::6]), tmp_path / "inbox"
        )
    payment_stream = read_table_stream(
        spark, str(tmp_path / "inbox"), "payment_master", files_per_batch=1
    )
    dimension_dfs = read_tables(spark, source, "customer_master", "agency_rating")
    ratings.start_live_mart(
        warehouse, payment_stream, *dimension_dfs
    ).awaitTermination()
    assert assert_matches_sql(
        get_mart_table(warehouse).read(), source, load_statement("customer_ratings")
    )
    assert len(list(Path(warehouse.folder.path).glob("*/version=*"))) == 2 * (
        NUM_VERSIONS_TO_RETAIN + 1
    )


def test_alerts_cover_changes_within_and_between_batches(warehouse, replay):
    def make_payments(day, *ages, payer_id=1):
        return [payment(payer_id, age, entered_at=f"2024-01-0{day}") for age in ages]

    batches = [
        make_payments(1, 10)
        + make_payments(2, 99)
        + make_payments(3, 10)
        + make_payments(3, 99, payer_id=None),
        make_payments(4, 99, 10)
        + make_payments(4, 99, payer_id=2)
        + make_payments(5, *[10] * 6),
    ]
    replay(ratings.start_bucket_alerts, payment_master=batches)
    alerts = ratings.bucket_alerts(warehouse).read()
    assert collect_sorted_rows(
        alerts, "customerid", "payments", "old_bucket", "new_bucket"
    ) == [
        (1, 2, "Good", "Bad"),
        (1, 3, "Bad", "Average"),
        (1, 11, "Average", "Good"),
    ]


def test_deduplication_appends_only_first_occurrences(spark, warehouse, replay):
    replay(
        payments.start_deduplication,
        payment_master=[PAYMENTS[:200], PAYMENTS[200:], PAYMENTS],
    )
    table = payments.open_distinct_payments_table(warehouse)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        frame(spark, "payment_master", PAYMENTS).distinct()
    )
    assert table.read_loads(after=2, through=3).isEmpty()


def test_late_arriving_rows_update_their_windows(warehouse, replay):
    replay(
        payments.start_rolling_lateness, payment_master=[PAYMENTS[:200], PAYMENTS[200:]]
    )
    payment_dates = [
        date.fromisoformat(row["payment_date"])
        for row in PAYMENTS
        if row["payment_date"]
    ]
    candidate_starts = (
        day - timedelta(offset) for day in payment_dates for offset in range(28)
    )
    expected = Counter(start for start in candidate_starts if start.isoweekday() == 7)
    windows = payments.open_rolling_lateness_table(warehouse).read()
    assert collect_sorted_rows(windows, "window_start", "payments") == sorted(
        expected.items()
    )


def test_newer_invoice_versions_supersede_older_ones(warehouse, replay):
    january = [
        invoice(1, "2024-01-31", due_date="2024-01-01"),
        invoice(2, "2024-01-31", due_date="2024-01-02"),
        invoice(3, "2024-01-31", customer_id=2),
    ]
    february = [
        invoice(1, "2024-02-29", "0"),
        invoice(3, "2024-02-29", "-5", customer_id=None),
    ]
    replay(receivables.start_open_balances, raw_invoices=[january, february, january])
    assert collect_sorted_rows(receivables.open_balances(warehouse).read()) == [
        (None, "USD", 1, -5, None),
        (1, "USD", 1, 100, date(2024, 1, 2)),
    ]


def test_runs_match_requests_regardless_of_arrival_order(warehouse, replay):
    def make_run(run_id, job_name, end_date="2024-03-10 02:00:00"):
        return {"run_id": run_id, "job_name": job_name, "end_date": end_date}

    def make_request(request_id, dag_id, time):
        return {
            "request_id": request_id,
            "dag_id": dag_id,
            "requested_at": f"2024-03-10 {time}",
        }

    replay(
        audits.start_audit_matching,
        job_runs=[
            [make_run(1, "a"), make_run(2, "a", None), make_run(3, "")],
            [make_run(4, "b"), make_run(5, "c")],
        ],
        audit_requests=[
            [make_request(1, "b", "01:58:00"), make_request(2, "", "02:00:00")],
            [
                make_request(3, "a", "02:02:00"),
                make_request(4, "b", "02:00:00"),
                make_request(5, "c", "02:02:00.000001"),
            ],
        ],
    )
    matches = collect_sorted_rows(
        audits.read_run_audits(warehouse), "run_id", "request_id"
    )
    assert matches == [(1, 3), (3, None), (4, 1), (4, 4), (5, None)]


def test_requests_are_not_stored_in_state_for_unused_salts(spark, warehouse, tmp_path):
    dates_by_id = dict(
        enumerate(str(date(2024, 1, 1) + timedelta(offset)) for offset in range(100))
    )
    rows_by_table = {
        "job_runs": [
            {"run_id": n, "job_name": "a", "end_date": dates_by_id[n]}
            for n in dates_by_id
        ],
        "audit_requests": [
            {"request_id": n, "dag_id": "a", "requested_at": dates_by_id[n]}
            for n in dates_by_id
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_to_dataset(build_arrow_table(name, rows), tmp_path / name)
    streams = [
        read_table_stream(spark, str(tmp_path / name), name) for name in rows_by_table
    ]
    query = audits.start_audit_matching(warehouse, *streams)
    query.awaitTermination()
    assert collect_sorted_rows(
        audits.read_run_audits(warehouse), "run_id", "request_id"
    ) == [(n, n) for n in dates_by_id]
    state_rows_updated = sum(
        operator.numRowsUpdated
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    assert 0 < state_rows_updated <= 3 * sum(map(len, rows_by_table.values()))


def test_runs_on_growing_hot_key_match_each_request_once_despite_invalid_rows(
    warehouse, replay
):
    def make_run(run_id, job_name="a", end_date="1969-12-31 23:59:59"):
        return {"run_id": run_id, "job_name": job_name, "end_date": end_date}

    def make_request(request_id, dag_id="a", requested_at="1970-01-01 00:01:59"):
        return {
            "request_id": request_id,
            "dag_id": dag_id,
            "requested_at": requested_at,
        }

    hot_key_run_ids = [*range(60), 0]
    next_bucket_run = make_run(60, end_date="1970-01-01 00:00:00")
    replay(
        audits.start_audit_matching,
        job_runs=[
            [
                make_run(hot_key_run_ids[0]),
                make_run(61, None),
                make_run(62, ""),
                make_run(63, end_date=None),
            ],
            [*map(make_run, hot_key_run_ids[1:]), next_bucket_run],
            [],
        ],
        audit_requests=[
            [
                make_request(1),
                make_request(3, None),
                make_request(4, ""),
                make_request(5, requested_at=None),
            ],
            [],
            [make_request(1), make_request(2, requested_at="1969-12-31 23:57:59")],
        ],
    )
    expected = [
        (run_id, request_id) for run_id in hot_key_run_ids for request_id in (1, 1, 2)
    ]
    expected += [(60, 1), (60, 1), (61, None), (62, None)]
    matches = collect_sorted_rows(
        audits.read_run_audits(warehouse), "run_id", "request_id"
    )
    assert Counter(matches) == Counter(expected)
