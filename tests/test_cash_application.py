"""Tests for matching unapplied payments to invoices, using hand-computed cases and a holdout set."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.ledger.queries import match_unapplied_payments
from tests.builders import invoice, payment, make_staged_file
from tests.compare import collect_sorted_rows


def make_invoice(number, due, paid="0", **overrides):
    """Build an invoice dated 5 January, the invoice date implied by the default payment age."""
    defaults = {
        "invoice_date": "2024-01-05",
        "due_date": "2024-02-04",
        "transaction_currency": "USD",
    }
    return invoice(
        number, "2024-01-31", total_due=due, total_paid=paid, **defaults | overrides
    )


def make_receipt(number, amount_usd, payer=1, age=10, **overrides):
    return payment(
        payer, age, payment_id=number, transaction_amount_in_usd=amount_usd, **overrides
    )


def make_allocations(record_number, amount):
    return [{"record_number": record_number, "amount": amount}]


def run_payment_matching(spark, tables, invoices, payments):
    source = tables(
        stage_files=[
            make_staged_file("ar_details_1.json", *invoices),
            make_staged_file("PAYMENT_DETAILS_1.json", *payments),
            make_staged_file("PAYMENT_DETAILS_1_resend.json", *payments),
        ],
        fx_rates=[{"currency": "EUR", "rate_date": "2024-01-12", "usd_rate": "1.25"}],
    )
    return match_unapplied_payments(spark, source)


def test_match_rules_produce_expected_proposals(spark, tables):
    invoices = [
        make_invoice(10, "100"),
        make_invoice(20, "80", customer_id=2, transaction_currency="EUR"),
        make_invoice(30, "0", paid="60", customer_id=3),
        make_invoice(31, "40", customer_id=3, invoice_date="2024-01-01"),
        make_invoice(40, "100", customer_id=4),
        make_invoice(50, "0", paid="300", customer_id=5),
        make_invoice(60, "0", paid="100", customer_id=6, date_fully_paid="2024-01-15"),
    ]
    payments = [
        make_receipt(1, "100", applied=make_allocations(999, 100)),
        make_receipt(2, "99.50", payer=2, applied=[]),
        make_receipt(3, "100", payer=3),
        make_receipt(4, "100", payer=4, age=None),
        make_receipt(5, "100", payer=5),
        make_receipt(6, "30", payer=6, age=1, payment_date="2024-01-06"),
        make_receipt(7, "70", payer=6),
    ]
    columns = (
        "payment_id",
        "record_number",
        "proposed_amount",
        "settles_invoice",
        "match_rule",
    )
    assert collect_sorted_rows(
        run_payment_matching(spark, tables, invoices, payments), *columns
    ) == [
        (1, 10, 100, True, "date_and_amount"),
        (2, 20, 80, True, "date_and_value"),
        (3, 30, 60, True, "date_and_term"),
        (3, 31, 40, True, "amount"),
        (4, 40, 100, True, "amount"),
        (5, 50, 100, False, "date_and_term"),
        (6, 60, 30, True, "date_and_term"),
        (7, 60, 70, False, "closing_day"),
    ]


def test_prefers_usd_value_over_face_amount_and_considers_all_candidates(spark, tables):
    eur_fields = {"transaction_currency": "EUR"}
    invoices = [
        make_invoice(10, "1000", transaction_currency="JPY"),
        make_invoice(11, "1000"),
        make_invoice(20, "500", customer_id=2, **eur_fields),
        make_invoice(21, "80", customer_id=2, **eur_fields),
        make_invoice(30, "100", customer_id=3, **eur_fields),
        make_invoice(40, "100", customer_id=4),
        *(
            make_invoice(100 + number, f"{1000 + number}", customer_id=5, **eur_fields)
            for number in range(12)
        ),
    ]
    payments = [
        make_receipt(1, "1000"),
        make_receipt(2, "100", payer=2),
        make_receipt(3, "100", payer=3),
        make_receipt(4, "100", payer=4, age=None, payment_date="2024-01-04"),
        make_receipt(5, "100", payer=4, age=None),
        *(make_receipt(100 + number, "1250", payer=5) for number in range(12)),
    ]
    columns = "payment_id", "record_number", "match_rule", "confidence"
    proposals = collect_sorted_rows(
        run_payment_matching(spark, tables, invoices, payments), *columns
    )
    assert proposals[:5] == [
        (1, 11, "date_and_amount", "high"),
        (2, 21, "date_and_value", "high"),
        (3, 30, "date_and_face_amount", "medium"),
        (4, None, None, None),
        (5, 40, "amount", "medium"),
    ]
    assert sorted(row[1] for row in proposals[5:]) == list(range(100, 112))


def test_payments_without_candidate_invoice_are_reported_as_unmatched(spark, tables):
    invoices = [
        make_invoice(10, "0", paid="100"),
        make_invoice(20, "100", customer_id=2, state="Reversed"),
        make_invoice(30, "100", customer_id=3, invoice_date="2024-01-20"),
        make_invoice(40, "100", customer_id=None),
    ]
    payments = [
        make_receipt(0, "100", applied=make_allocations(10, 100)),
        make_receipt(1, "100"),
        make_receipt(2, "100", payer=2),
        make_receipt(3, "100", payer=3, age=None),
        make_receipt(4, "100", payer=None),
        make_receipt(5, None, age=2**31 - 1),
    ]
    proposals = collect_sorted_rows(
        run_payment_matching(spark, tables, invoices, payments),
        "payment_id",
        "record_number",
    )
    assert proposals == [(number, None) for number in range(1, 6)]


def test_identical_payments_and_invoices_are_matched_one_to_one(spark, tables):
    invoices = [make_invoice(number, "100") for number in range(200)]
    payments = [make_receipt(number, "100") for number in range(210)]
    proposals = collect_sorted_rows(
        run_payment_matching(spark, tables, invoices, payments),
        "payment_id",
        "record_number",
    )
    assert proposals == [
        (number, number if number < 200 else None) for number in range(210)
    ]


@pytest.fixture
def held_back(data_root, tables):
    """Hold out the allocations of every fifth sample payment.

    Return the source tables and the ground-truth (payment_id, record_number) pairs.
    """
    ground_truth = set()

    def hold_out_allocations(line):
        try:
            record = json.loads(line, parse_float=str)
            payment_id = int(record["payment_id"])
            allocations = list(record["applied"])
        except (ValueError, TypeError, KeyError):
            return line
        if payment_id % 5:
            return line
        ground_truth.update(
            (payment_id, allocation["record_number"]) for allocation in allocations
        )
        return json.dumps(record | {"applied": []})

    def read_sample_rows(table_name):
        rows = pq.read_table(
            Path(data_root, "sf0.1", f"{table_name}.parquet")
        ).to_pylist()
        return [{column: str(value) for column, value in row.items()} for row in rows]

    files = read_sample_rows("stage_files")
    for file in files:
        file["content"] = "\n".join(
            map(hold_out_allocations, file["content"].split("\n"))
        )
    return (
        tables(stage_files=files, fx_rates=read_sample_rows("fx_rates")),
        ground_truth,
    )


def test_holdout_matches_meet_precision_and_recall_thresholds(spark, held_back):
    source, ground_truth = held_back
    matches = (
        match_unapplied_payments(spark, source).dropna(subset="record_number").collect()
    )
    holdout_ids = {payment_id for payment_id, _ in ground_truth}
    predicted = {
        (row.payment_id, row.record_number)
        for row in matches
        if row.payment_id in holdout_ids
    }
    assert len(predicted & ground_truth) >= 0.98 * len(predicted)
    assert len(predicted & ground_truth) >= 0.9 * len(ground_truth)

    allocated_by_payment = Counter()
    for row in matches:
        if row.transaction_currency == "USD":
            allocated_by_payment[
                row.payment_id, row.transaction_amount_in_usd
            ] += row.proposed_amount
    assert all(
        Decimal(0) < total <= amount
        for (_, amount), total in allocated_by_payment.items()
    )
