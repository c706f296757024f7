"""Tests for ledger reports against hand-computed results."""

from datetime import date
from random import Random

import pytest

from duebook.ledger import quality, queries
from duebook.plain_sql import load_statement
from tests.builders import inject_task_failure, frame, invoice
from tests.compare import assert_matches_sql, collect_sorted_rows

JANUARY = "2024-01-31"
FEBRUARY = "2024-02-29"
MARCH = "2024-03-31"


def test_aging_bands_have_inclusive_bounds_and_use_revised_due_date(spark, tables):
    rows = [
        invoice(1, MARCH, "1", due_date=MARCH),
        invoice(2, MARCH, "2", due_date="2024-03-01"),
        invoice(3, MARCH, "4", due_date=FEBRUARY),
        invoice(4, MARCH, "-8", due_date="2023-01-01", revised_due_date="2024-01-01"),
        invoice(5, MARCH, "16", due_date="2023-12-31"),
        invoice(6, MARCH, "32"),
        invoice(7, MARCH, "0"),
    ]
    [aging_row] = collect_sorted_rows(
        queries.receivables_aging(spark, tables(raw_invoices=rows))
    )
    assert aging_row[3:] == (6, 47, 1, 2, 4, -8, 16, 32)


def test_credits_offset_oldest_invoices_first_within_account(spark, tables):
    rows = [
        invoice(1, MARCH, "-30", due_date="2024-01-01"),
        invoice(2, MARCH, "-70", due_date="2024-01-02"),
        invoice(3, MARCH, "-500", due_date="2024-01-03"),
        invoice(4, MARCH, "80", due_date="2024-02-02"),
        invoice(5, MARCH, "20", due_date="2024-02-01"),
        invoice(6, MARCH, "5", due_date="2024-02-03"),
        invoice(7, MARCH, "9", base_currency="EUR"),
        invoice(8, MARCH, "9", customer_id=None),
        invoice(9, MARCH, "-9", customer_id=None),
        invoice(10, FEBRUARY, "9"),
    ]
    offsets_df = queries.credit_offsets(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(
        offsets_df, "credit_record", "invoice_record", "amount"
    ) == [
        (1, 4, 10),
        (1, 5, 20),
        (2, 4, 70),
        (3, 6, 5),
    ]


def test_credit_offsets_match_reference_sql_for_large_account(spark, tables):
    rng = Random(1)
    rows = [invoice(number, MARCH, str(rng.randint(-5, 5))) for number in range(600)]
    source = tables(raw_invoices=rows)
    offsets_df = queries.credit_offsets(spark, source)
    assert (
        assert_matches_sql(offsets_df, source, load_statement("credit_offsets")) > 300
    )


def test_provision_equals_balance_times_loss_probability(spark, tables):
    rows = [invoice(number, JANUARY) for number in range(4)]
    rows += [invoice(number, FEBRUARY, "0") for number in range(3)]
    rows += [
        invoice(3, FEBRUARY, "0", state="Written Off"),
        invoice(9, FEBRUARY, "200"),
    ]
    provisions_df = queries.expected_credit_loss(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(provisions_df, "band", "p_lost", "provision_usd") == [
        ("not_due", 0.25, 50)
    ]


def test_invoices_not_yet_due_do_not_lower_collection_effectiveness(spark, tables):
    rows = [
        invoice(1, JANUARY, "100", total_amount_base="100", due_date="2024-02-15"),
        invoice(1, FEBRUARY, "40", total_amount_base="100", due_date="2024-02-15"),
        invoice(2, FEBRUARY, "900", total_amount_base="900", due_date=MARCH),
    ]
    effectiveness_df = queries.collection_effectiveness(
        spark, tables(raw_invoices=rows)
    )
    assert collect_sorted_rows(effectiveness_df, "collectable", "effectiveness") == [
        (0, None),
        (100, 0.6),
    ]


def test_invoice_is_late_posted_if_missing_from_earlier_eligible_extract(spark, tables):
    rows = [
        invoice(1, JANUARY, invoice_date="2023-06-01"),
        invoice(2, MARCH, invoice_date=JANUARY),
        invoice(3, MARCH, invoice_date="2024-02-01"),
    ]
    late_posted_df = queries.late_posted_invoices(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(late_posted_df, "record_number", "missing_from") == [
        (2, date(2024, 1, 31))
    ]


def test_every_distinct_row_is_either_clean_or_quarantined(spark, warehouse):
    valid_fields = {
        "invoice_date": JANUARY,
        "due_date": JANUARY,
        "total_amount": "1",
        "total_due": "1",
    }
    rows = [
        invoice(1, JANUARY, **valid_fields),
        invoice(2, JANUARY, **valid_fields, customer_id=2),
    ] * 2
    invoices_df = frame(spark, "raw_invoices", rows)
    customers_df = frame(spark, "customer_master", [{"customer_id": 1}] * 2)
    clean_table = quality.open_clean_invoices_table(warehouse)
    quarantine_table = quality.open_quarantine_table(warehouse)

    quality.quarantine_invalid_rows(warehouse, invoices_df, customers_df)
    with pytest.raises(Exception, match="made-up failure"):
        quality.quarantine_invalid_rows(
            warehouse, inject_task_failure(invoices_df), customers_df
        )
    assert collect_sorted_rows(clean_table.read()) == collect_sorted_rows(
        frame(spark, "raw_invoices", rows[:1])
    )
    quarantined_rows = collect_sorted_rows(
        quarantine_table.read(), "record_number", "broken_rules"
    )
    assert quarantined_rows == [(2, ["unknown_customer"])]

    quality.quarantine_invalid_rows(warehouse, clean_table.read(), customers_df)
    assert (clean_table.read().count(), quarantine_table.read().count()) == (1, 0)


def test_invoice_missing_from_one_extract_is_not_counted_as_cleared(spark, tables):
    def make_snapshot_row(number, as_of_date, amount_due="100"):
        due_date = {1: "2024-01-15", 2: "2024-02-15"}[number]
        return invoice(
            number, as_of_date, amount_due, total_amount_base="100", due_date=due_date
        )

    rows = [
        make_snapshot_row(1, JANUARY),
        make_snapshot_row(1, FEBRUARY),
        make_snapshot_row(1, MARCH, "50"),
    ]
    rows += [make_snapshot_row(2, JANUARY), make_snapshot_row(2, MARCH)]
    effectiveness_df = queries.collection_effectiveness(
        spark, tables(raw_invoices=rows)
    )
    assert collect_sorted_rows(
        effectiveness_df, "as_of_date", "collectable", "cleared", "effectiveness"
    ) == [
        (date(2024, 1, 31), 100, 0, 0),
        (date(2024, 2, 29), 200, 0, 0),
        (date(2024, 3, 31), 200, 50, 0.25),
    ]


def test_late_posting_reports_first_extract_on_or_after_invoice_date(spark, tables):
    rows = [
        invoice(1, JANUARY, invoice_date="2023-12-01"),
        invoice(2, FEBRUARY, invoice_date=JANUARY),
        invoice(3, MARCH, invoice_date="2024-01-10"),
        invoice(4, MARCH, invoice_date="2024-03-01"),
        invoice(5, MARCH),
    ]
    late_posted_df = queries.late_posted_invoices(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(
        late_posted_df, "record_number", "missing_from", "days_unlisted"
    ) == [
        (2, date(2024, 1, 31), 29),
        (3, date(2024, 1, 31), 81),
    ]
