"""Hand-computed edge cases for ledger reports and controls: boundaries, nulls and ties."""

from datetime import date
from decimal import Decimal

import pytest

from duebook.ledger import queries
from tests.builders import invoice, payment, make_staged_file
from tests.compare import collect_sorted_rows

JANUARY = "2024-01-31"
FEBRUARY = "2024-02-29"
MARCH = "2024-03-31"
EURO_RATES = [
    {"currency": "EUR", "rate_date": day, "usd_rate": rate}
    for day, rate in (("2024-03-01", "1.5"), ("2024-04-01", "9"))
]


def test_roll_rates_cover_aged_closed_and_missing_invoices(spark, tables):
    rows = [invoice(number, JANUARY, "10", due_date=JANUARY) for number in (1, 2, 3, 4)]
    rows += [invoice(number, FEBRUARY, due_date=JANUARY) for number in (1, 2)]
    rows.append(invoice(3, FEBRUARY, None))
    roll_rates_df = queries.aging_roll_rates(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(
        roll_rates_df, "from_band", "to_band", "invoices", "amount", "roll_rate"
    ) == [
        ("not_due", "1_30", 2, 20, 0.5),
        ("not_due", "closed", 1, 10, 0.25),
        ("not_due", "missing", 1, 10, 0.25),
    ]


def test_roll_forward_retains_missing_invoices_and_accounts_for_write_offs(
    spark, tables
):
    rows = [
        invoice(1, JANUARY, total_amount_base="100", customer_id=2),
        invoice(2, FEBRUARY, "7", total_amount_base="7"),
        invoice(1, MARCH, "0", total_amount_base="100", total_paid_base="60"),
    ]
    roll_forward_df = queries.customer_balance_roll_forward(
        spark, tables(raw_invoices=rows)
    )
    assert collect_sorted_rows(roll_forward_df.drop("base_currency")) == [
        (1, date(2024, 1, 31), 0, 100, 0, 0, 100),
        (1, date(2024, 2, 29), 100, 7, 0, 0, 107),
        (1, date(2024, 3, 31), 107, 0, 60, -40, 7),
    ]


def test_dso_sales_window_is_exactly_ninety_days(spark, tables):
    rows = [
        invoice(1, MARCH, "30", invoice_date="2024-01-01", total_amount_base="999"),
        invoice(2, JANUARY, "0", invoice_date="2024-01-02", total_amount_base="60"),
        invoice(3, MARCH, None, base_currency=None),
    ]
    dso_df = queries.days_sales_outstanding(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(
        dso_df, "base_currency", "receivables", "billed", "dso"
    ) == [
        (None, 0, 0, None),
        ("USD", 0, 1059, 0),
        ("USD", 30, 60, 45),
    ]


def test_invoice_counts_as_unpaid_through_day_before_payment(spark, tables):
    common_fields = {
        "invoice_date": "2024-01-01",
        "due_date": "2024-01-02",
        "total_amount_base": "5",
    }
    rows = [
        invoice(1, JANUARY, date_fully_paid="2024-01-04", **common_fields),
        invoice(2, JANUARY, date_fully_paid="2024-01-01", **common_fields),
        invoice(3, JANUARY, state="Reversed", **common_fields),
    ]
    daily_rows = collect_sorted_rows(
        queries.daily_unpaid_invoices(spark, tables(raw_invoices=rows))
    )
    assert len(daily_rows) == 731
    assert [(row[1].day, *row[2:]) for row in daily_rows if row[2]] == [
        (1, 1, 5, 0, 0),
        (2, 1, 5, 0, 0),
        (3, 1, 5, 1, 5),
    ]


def test_cohorts_and_payment_curve_account_for_open_invoices(spark, tables):
    common_fields = {
        "invoice_date": "2024-01-21",
        "total_amount": "10",
        "total_amount_base": "10",
    }
    rows = [invoice(1, JANUARY, **common_fields), invoice(2, FEBRUARY, **common_fields)]
    rows.append(invoice(3, JANUARY, date_fully_paid=JANUARY, **common_fields))
    rows.append(invoice(4, FEBRUARY, date_fully_paid="2024-02-01", **common_fields))
    source = tables(raw_invoices=rows)
    cohorts_df = queries.collection_cohorts(spark, source)
    assert collect_sorted_rows(cohorts_df, "months_after", "collected_share") == [
        (0, 0.25),
        (1, 0.5),
    ]
    assert collect_sorted_rows(queries.time_to_payment_curve(spark, source)) == [
        (None, 10, 4, 1, pytest.approx(0.75)),
        (None, 11, 2, 1, pytest.approx(0.375)),
    ]


def test_payment_on_revised_due_date_is_within_extension(spark, tables):
    due_dates = {"due_date": "2024-01-10", "revised_due_date": "2024-01-20"}
    paid_dates = ["2024-01-10", "2024-01-20", "2024-01-21", None]
    rows = [
        invoice(key, JANUARY, date_fully_paid=paid_date, **due_dates)
        for key, paid_date in enumerate(paid_dates)
    ]
    rows.append(
        invoice(8, JANUARY, due_date="2024-01-10", revised_due_date="2024-01-10")
    )
    rows.append(invoice(9, JANUARY, customer_id=2, revised_due_date="2024-01-20"))
    extensions_df = queries.due_date_extensions(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(extensions_df) == [(1, 5, 4, 10, 1, 1, 1)]


def test_payments_use_as_of_fx_rate_and_round_half_away_from_zero(spark, tables):
    def make_paid_invoice(number, paid_date, currency):
        date_fields = {
            "invoice_date": "2024-02-28",
            "due_date": "2024-03-01",
            "date_fully_paid": paid_date,
        }
        amount_fields = {
            "transaction_currency": currency,
            "total_transaction_amount": "-0.03",
        }
        return invoice(number, MARCH, **date_fields, **amount_fields)

    rows = [
        make_paid_invoice(1, "2024-03-01", "EUR"),
        make_paid_invoice(2, FEBRUARY, "EUR"),
        make_paid_invoice(3, MARCH, "usd"),
    ]
    facts_df = queries.derive_payment_facts(
        spark, tables(raw_invoices=rows, fx_rates=EURO_RATES)
    )
    assert collect_sorted_rows(
        facts_df, "record_number", "transaction_amount_in_usd", "before_due"
    ) == [
        (1, Decimal("-0.05"), 0),
        (2, None, 1),
        (3, None, 0),
    ]


def test_exposure_and_revaluation_report_missing_fx_rates_separately(spark, tables):
    rows = [
        invoice(1, MARCH, "140", transaction_currency="EUR", total_due="100"),
        invoice(
            2,
            MARCH,
            "10",
            base_currency="EUR",
            transaction_currency="CHF",
            total_due="9",
        ),
        invoice(3, MARCH, base_currency="CHF", customer_id=None),
        invoice(4, MARCH, "-5"),
        invoice(5, FEBRUARY),
    ]
    source = tables(
        raw_invoices=rows, fx_rates=EURO_RATES, payment_master=[payment(1, 31)]
    )
    exposure_df = queries.exposure_by_rating(spark, source)
    assert collect_sorted_rows(exposure_df) == [
        ("Bad", 1, 2, 0, 155),
        ("Unrated", 0, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        queries.fx_revaluation(spark, source).drop("as_of_date")
    ) == [
        ("EUR", "CHF", 1, 9, 10, None, None),
        ("USD", "EUR", 1, 100, 140, 150, 10),
    ]


def test_detects_field_changes_and_gaps_in_invoice_history(spark, tables):
    rows = [invoice(1, JANUARY, state="Posted")] * 2 + [
        invoice(1, MARCH, total_due="-0.5")
    ]
    rows += [invoice(2, FEBRUARY, "-1"), invoice(3, JANUARY, "0")]
    source = tables(raw_invoices=rows)
    changes_df = queries.invoice_change_log(spark, source)
    assert collect_sorted_rows(changes_df, "field_name", "old_value", "new_value") == [
        ("state", "Posted", None),
        ("total_due", None, "-0.50"),
    ]
    missing_invoices_df = queries.vanished_open_invoices(spark, source)
    assert collect_sorted_rows(
        missing_invoices_df, "record_number", "missing_from", "seen_again"
    ) == [
        (1, date(2024, 2, 29), date(2024, 3, 31)),
        (2, date(2024, 3, 31), None),
    ]


def test_detects_duplicate_invoices_at_most_seven_days_apart(spark, tables):
    def make_candidate_invoice(number, day, reference=None):
        fields = {
            "transaction_currency": "USD",
            "total_amount": "5",
            "reference_number": reference,
        }
        return invoice(number, JANUARY, invoice_date=f"2024-01-{day:02}", **fields)

    rows = [
        make_candidate_invoice(2, 1, " po-1 "),
        make_candidate_invoice(1, 1),
        make_candidate_invoice(3, 8, "PO-1"),
        make_candidate_invoice(4, 16),
        make_candidate_invoice(4, 16),
    ]
    duplicates_df = queries.duplicate_invoices(spark, tables(raw_invoices=rows))
    assert collect_sorted_rows(duplicates_df) == [
        (2, 1, 5, 1, 0, False),
        (3, 1, 5, 2, 7, True),
    ]


def test_invoice_serials_are_compared_numerically_within_each_series(spark, tables):
    invoice_numbers = [
        "A-B-9",
        "A-B-009",
        "A-B-12",
        "A-B-13",
        "a-b-10",
        "A-B-11x",
        None,
    ]
    rows = [
        invoice(key, JANUARY, invoice_number=number)
        for key, number in enumerate(invoice_numbers)
    ]
    assert collect_sorted_rows(
        queries.invoice_number_gaps(spark, tables(raw_invoices=rows))
    ) == [
        ("A-B", 9, 9, "reused", 2),
        ("A-B", 10, 11, "gap", 0),
    ]


def test_reconciliation_deduplicates_resent_payment_allocations(spark, tables):
    allocations = [{"record_number": number, "amount": 5} for number in (1, 3, None)]
    files = [
        make_staged_file(
            "ar_details_1.json", *(invoice(n, JANUARY, total_paid="5") for n in (1, 2))
        ),
        make_staged_file(
            "PAYMENT_DETAILS_1.json", *[payment(1, applied=allocations)] * 2
        ),
    ]
    assert collect_sorted_rows(
        queries.payment_invoice_reconciliation(spark, tables(stage_files=files))
    ) == [
        (1, 5, 5, 1, 0, "matched"),
        (2, 5, 0, 0, 5, "mismatch"),
        (3, 0, 5, 1, -5, "unknown_invoice"),
    ]
