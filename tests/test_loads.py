"""Tests for the audit log, bulk insert and merges. The malformed input is synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from duebook.plans.audit import AuditLog
from duebook.plans.bulk_insert import insert_batches, get_raw_invoice_table
from duebook.plans.masters import CurrentInvoices, CustomerMaster, PaymentMaster
from duebook.schemas import RAW_INVOICES_SCHEMA
from duebook.sources.feeds import CUSTOMER_FEED, PAYMENT_FEED
from duebook.sources.stage import Stage, extract_feed_lines
from duebook.sources.tables import read_table
from tests.builders import (
    inject_task_failure,
    frame,
    invoice,
    payment,
    make_staged_file,
)
from tests.compare import collect_sorted_rows


def run(run_id, job_name, day, state, end_date=None):
    return {
        "run_id": run_id,
        "job_name": job_name,
        "logical_date": f"2024-01-0{day}",
        "state": state,
        "end_date": end_date,
    }


def batch_row(batch_id, row_no, **cells):
    return {
        "batch_id": batch_id,
        "row_no": row_no,
        "cells": list(map(cells.get, RAW_INVOICES_SCHEMA)),
    }


def make_feed_lines_df(spark, feed, file_name, *lines):
    return extract_feed_lines(
        frame(spark, "stage_files", [make_staged_file(file_name, *lines)]), feed
    )


def test_audit_log_records_latest_run_of_each_known_job(spark, warehouse):
    runs = [
        run(2, "a", 1, "failed"),
        run(1, "a", 2, "success", "2024-01-02"),
        run(3, "b", 1, "success", "2024-01-01"),
        run(4, "b", 1, "failed"),
        run(5, "c", 1, "running"),
        run(6, "d", 1, None),
        run(7, "", 1, "success"),
    ]
    requests = [
        {"dag_id": job_name}
        for job_name in ["a", "b", "c", "d", "A", "a ", "e", "", None]
    ]
    audit_log = AuditLog(warehouse)
    assert (
        audit_log.serve(
            frame(spark, "audit_requests", requests), frame(spark, "job_runs", runs)
        )
        == 4
    )
    assert collect_sorted_rows(
        audit_log.read(), "job_run_id", "message", "job_end_time"
    ) == [
        ("a_1", "DAG succeeded", datetime(2024, 1, 2)),
        ("b_4", "DAG failed", None),
        ("c_5", "DAG is in running state", None),
        ("d_6", "DAG is in None state", None),
    ]


def test_audit_rows_are_preserved_after_subsequent_and_failed_appends(spark, warehouse):
    runs_df = frame(spark, "job_runs", [run(1, "a", 1, "success")])
    requests_df = frame(
        spark, "audit_requests", [{"dag_id": "a", "description": "load"}]
    )
    audit_log = AuditLog(warehouse)
    audit_log.serve(requests_df, runs_df)
    audit_log.serve(requests_df, runs_df)
    with pytest.raises(Exception, match="made-up failure"):
        audit_log.serve(inject_task_failure(requests_df), runs_df)
    stored_df = spark.read.parquet(audit_log.table.folder.path)
    assert stored_df.columns[:3] == [
        "sourceTableName",
        "DestinationTableName",
        "jobRunId",
    ]
    assert collect_sorted_rows(stored_df, "jobName", "desc") == [("a", "load")] * 2


def test_invoices_round_trip_through_string_cells(spark, sample, warehouse):
    invoices_df = read_table(spark, sample, "raw_invoices")
    batches_df = invoices_df.select(
        col("record_number").alias("batch_id"),
        lit(1).alias("row_no"),
        array(*(col(name).cast("string") for name in RAW_INVOICES_SCHEMA)).alias(
            "cells"
        ),
    )
    assert insert_batches(warehouse, batches_df).rows_inserted == invoices_df.count()
    assert collect_sorted_rows(
        get_raw_invoice_table(warehouse).read()
    ) == collect_sorted_rows(invoices_df)


def test_invalid_row_rejects_only_its_own_batch(spark, warehouse):
    rows = [
        batch_row(1, 1, record_number="1", description=" "),
        batch_row(2, 1, record_number="2"),
        batch_row(2, 3, as_of_date=""),
        batch_row(2, 2, due_date="2023-02-29", total_due="1.234"),
        {"batch_id": 3, "row_no": 1, "cells": [None] * 24},
        {"batch_id": 4, "row_no": 1, "cells": None},
    ]
    report = insert_batches(warehouse, frame(spark, "invoice_batches", rows))
    assert report.rows_inserted == 1
    assert collect_sorted_rows(
        report.rejected_batches, "batch_id", "first_bad_row", "first_error"
    ) == [
        (2, 2, "due_date"),
        (3, 1, "cell_count"),
        (4, 1, "cell_count"),
    ]
    inserted_df = get_raw_invoice_table(warehouse).read()
    assert collect_sorted_rows(inserted_df, "record_number", "description") == [
        (1, " ")
    ]


def test_preprocessing_can_fix_invalid_batch(spark, warehouse):
    header = {"batch_id": 1, "row_no": 1, "cells": list(RAW_INVOICES_SCHEMA)}
    batches_df = frame(
        spark, "invoice_batches", [header, batch_row(1, 2, record_number="1")]
    )
    assert insert_batches(warehouse, batches_df).rows_inserted == 0
    report_without_header = insert_batches(
        warehouse, batches_df, lambda df: df.filter("row_no > 1")
    )
    assert report_without_header.rows_inserted == 1


def test_empty_insert_writes_nothing(spark, warehouse):
    assert (
        insert_batches(warehouse, frame(spark, "invoice_batches", [])).rows_inserted
        == 0
    )
    assert get_raw_invoice_table(warehouse).loads() == []


def test_customer_merge_upserts_keeps_unmatched_and_quarantines_invalid_rows(
    spark, warehouse
):
    existing_rows = [
        {"customer_id": key, "customer_name": "Old"} for key in (1, 1, 2, 2, None)
    ]
    lines_df = make_feed_lines_df(
        spark,
        CUSTOMER_FEED,
        "customer_details_1.json",
        {"customer_id": 1, "when_modified": "2024-02-01 00:00:00"},
        {"customer_id": 1, "customer_name": "Undated"},
        [{"customer_id": 3, "customer_name": "New"}, {"customer_name": "Nobody"}],
        "{broken",
    )
    master = CustomerMaster(warehouse)
    master.start_from(frame(spark, "customer_master", existing_rows))
    merged_df = master.merge(lines_df)
    assert collect_sorted_rows(merged_df, "customer_id", "customer_name", "action") == [
        (None, "Old", "kept"),
        (1, None, "replaced"),
        (2, "Old", "kept"),
        (2, "Old", "kept"),
        (3, "New", "inserted"),
    ]
    assert collect_sorted_rows(
        master.merge(lines_df).drop("action")
    ) == collect_sorted_rows(merged_df.drop("action"))
    malformed_row, missing_id_row = collect_sorted_rows(
        master.quarantine.read(), "reason", "payload"
    )
    assert malformed_row == ("malformed", "{broken")
    assert (missing_id_row[0], json.loads(missing_id_row[1])) == (
        "no_id",
        {"customer_name": "Nobody"},
    )


def test_customer_merge_ignores_late_arriving_older_version(spark, warehouse):
    master = CustomerMaster(warehouse)
    for name, modified_at in (
        ("Newer", "2024-02-01 00:00:00"),
        ("Older", "2024-01-01 00:00:00"),
    ):
        record = {"customer_id": 1, "customer_name": name, "when_modified": modified_at}
        merged_df = master.merge(
            make_feed_lines_df(spark, CUSTOMER_FEED, "customer_details_.json", record)
        )
    assert collect_sorted_rows(merged_df, "customer_name") == [("Newer",)]


def test_payment_merge_keeps_latest_record_and_prefers_master_on_ties(spark, warehouse):
    existing_rows = [payment(1, 10, payment_id=key) for key in (1, 2, 3, 3)]
    lines_df = make_feed_lines_df(
        spark,
        PAYMENT_FEED,
        "PAYMENT_DETAILS_1.json",
        payment(1, None, payment_id=1, entered_at="2024-02-01 00:00:00"),
        payment(1, 99, payment_id=2, entered_at="2023-01-01 00:00:00"),
        payment(1, 99, payment_id=3),
    )
    master = PaymentMaster(warehouse)
    master.start_from(frame(spark, "payment_master", existing_rows))
    expected = [(1, None, "feed"), (2, 10, "master"), (3, 10, "master")]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                master.merge(lines_df), "payment_id", "inv_age", "origin"
            )
            == expected
        )
    with pytest.raises(Exception, match="made-up failure"):
        master.merge(inject_task_failure(lines_df))
    assert (
        collect_sorted_rows(master.table.read(), "payment_id", "inv_age", "origin")
        == expected
    )


def test_incremental_merge_does_not_reread_processed_files(
    spark, warehouse, stage, make_unreadable
):
    master = PaymentMaster(warehouse)
    for key in (1, 2):
        file = stage.upload(f"PAYMENT_DETAILS_{key}.json", payment(1, payment_id=key))
        merged_df = master.merge_new_files(Stage(spark, stage.path).files())
        make_unreadable(file)
    assert collect_sorted_rows(merged_df, "payment_id") == [(1,), (2,)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_older_extract_never_overwrites_newer_extract(spark, warehouse, order):
    extracts = [
        [
            invoice(1, "2024-01-31", when_modified="2024-12-01"),
            invoice(2, "2024-01-31"),
        ],
        [invoice(1, "2024-02-29", due=None)],
    ]
    current_invoices = CurrentInvoices(warehouse)
    for index in order:
        current_invoices.merge(frame(spark, "raw_invoices", extracts[index]))
    assert collect_sorted_rows(
        current_invoices.table.read(), "record_number", "total_due_base"
    ) == [(1, None), (2, 100)]
