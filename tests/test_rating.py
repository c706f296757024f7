"""Tests for the rating rules and the persisted mart, using hand-computed results."""

from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.rating import queries
from duebook.rating.mart import get_mart_table, rebuild_mart
from duebook.rating.scores import get_latest_payments, rate_payers
from duebook.rating.totals import PayerTotals
from duebook.sources.tables import read_table, read_tables
from tests.builders import build_arrow_table, inject_task_failure, frame, payment
from tests.compare import collect_sorted_rows

SOURCES = ("payment_master", "customer_master", "agency_rating")
PAYMENT_AGES_BY_CUSTOMER = {
    1: [10, 30],
    2: [10, 31],
    3: [1, 2, 3, 4, 60],
    4: [31, 400],
    5: [None, 10, 45],
    6: [10, 45, 45],
    7: [10],
    8: [10],
    10: [45],
    11: [10],
    None: [10],
}
CUSTOMER_NAMES = {
    1: "Alder",
    2: "Birch",
    3: "Cedar",
    4: "Dogwood",
    5: "Elm",
    6: "Fir",
    8: "Hazel",
}
CUSTOMER_NAMES |= {9: "Ivy", 10: "Alder", 11: "Juniper", None: "Larch"}
AGENCY_RATINGS = [
    ("Alder", "AAA"),
    ("Birch", "BB"),
    ("Cedar", "A"),
    ("Dogwood", "B"),
    ("Elm", "A"),
]
AGENCY_RATINGS += [
    ("Fir", "AA"),
    ("Fir", "A"),
    ("HAZEL", "A"),
    ("Ivy", "A"),
    ("Juniper", None),
]
AGENCY_RATINGS += [("Larch", "A")]


@pytest.fixture
def source(tables):
    return tables(
        payment_master=[
            payment(payer, age)
            for payer, ages in PAYMENT_AGES_BY_CUSTOMER.items()
            for age in ages
        ],
        customer_master=[
            {"customer_id": customer_id, "customer_name": CUSTOMER_NAMES[customer_id]}
            for customer_id in CUSTOMER_NAMES
        ],
        agency_rating=[
            {"customer_name": name, "rating": rating} for name, rating in AGENCY_RATINGS
        ],
    )


def test_mart_handles_boundaries_nulls_and_exact_name_matching(spark, source):
    mart_df = queries.customer_ratings(spark, source)
    assert collect_sorted_rows(
        mart_df, "customerid", "sys_rating", "rating_bucket", "global_rating"
    ) == [
        (1, Decimal("5"), "Good", "AAA"),
        (2, Decimal("2.5"), "Bad", "BB"),
        (3, Decimal("4"), "Average", "A"),
        (4, Decimal("0"), "Bad", "B"),
        (5, Decimal("3.333333"), "Average", "A"),
        (6, Decimal("1.666667"), "Bad", "A"),
        (6, Decimal("1.666667"), "Bad", "AA"),
        (10, Decimal("0"), "Bad", "AAA"),
        (11, Decimal("5"), "Good", None),
    ]


def test_delay_score_ignores_null_ages(spark, source):
    [row] = collect_sorted_rows(
        queries.payment_scores(spark, source).filter("customerid = 5")
    )
    assert row == (
        5,
        1,
        3,
        Decimal("300"),
        Decimal("3.333333"),
        -2.5,
        pytest.approx(-12.5 / 270),
    )


def test_coverage_accounts_for_every_payer_and_mart_row(spark, source):
    coverage = collect_sorted_rows(
        queries.rating_coverage(spark, source), "customerid", "outcome", "mart_rows"
    )
    assert (
        sum(row_count for _, _, row_count in coverage)
        == queries.customer_ratings(spark, source).count()
    )
    assert {
        payer: outcome for payer, outcome, _ in coverage if outcome != "single"
    } == {
        None: "no_id",
        6: "multiplied",
        7: "no_customer",
        8: "unrated",
    }


def test_score_rounds_half_up(spark):
    payments_df = frame(
        spark, "payment_master", [payment(1, 10)] + [payment(1, 99)] * 127
    )
    assert collect_sorted_rows(rate_payers(payments_df), "sys_rating") == [
        (Decimal("0.039063"),)
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(ages=st.lists(st.none() | st.integers(-5, 65), min_size=1, max_size=40))
def test_score_is_scaled_on_time_ratio_and_never_decreases_after_on_time_payment(
    spark, ages
):
    rows = [payment(1, age) for age in ages] + [
        payment(2, age) for age in [30, *reversed(ages)]
    ]
    ratings_df = rate_payers(frame(spark, "payment_master", rows))
    (_, score_before), (_, score_after) = collect_sorted_rows(
        ratings_df, "customerid", "sys_rating"
    )
    on_time_ratio = Fraction(sum(age is None or age <= 30 for age in ages), len(ages))
    assert abs(Fraction(score_before) - 5 * on_time_ratio) <= Fraction(1, 2_000_000)
    assert 0 <= score_before <= score_after <= 5


def test_latest_payment_tiebreak_ignores_customer_name(spark):
    versions = [
        payment(1, 10, customername="Zeta"),
        payment(1, 99, customername="Alpha"),
    ]
    assert collect_sorted_rows(
        get_latest_payments(frame(spark, "payment_master", versions)), "inv_age"
    ) == [(99,)]


def test_rating_bucket_is_uncertain_for_small_sample(spark, tables):
    source = tables(payment_master=[payment(1)] + [payment(2)] * 100)
    intervals_df = queries.rating_confidence(spark, source)
    assert collect_sorted_rows(
        intervals_df, "customerid", "lowest_rating", "bucket_is_sure"
    ) == [
        (1, pytest.approx(5 * 0.2065, abs=1e-3), False),
        (2, pytest.approx(5 * 0.9630, abs=1e-3), True),
    ]


def test_failed_rebuild_preserves_previous_mart(spark, source, warehouse):
    payments_df, customers_df, agency_df = read_tables(spark, source, *SOURCES)
    original_rows = collect_sorted_rows(
        rebuild_mart(warehouse, payments_df, customers_df, agency_df)
    )
    with pytest.raises(Exception, match="made-up failure"):
        rebuild_mart(
            warehouse, payments_df, customers_df, inject_task_failure(agency_df)
        )
    assert collect_sorted_rows(get_mart_table(warehouse).read()) == original_rows


def test_rebuild_overwrites_entire_mart(spark, source, warehouse):
    payments_df, customers_df, agency_df = read_tables(spark, source, *SOURCES)
    rebuild_mart(warehouse, payments_df, customers_df, agency_df)
    rebuild_mart(
        warehouse, payments_df.filter("customerid = 2"), customers_df, agency_df
    )
    assert collect_sorted_rows(get_mart_table(warehouse).read(), "customerid") == [(2,)]


def test_sources_can_be_read_from_catalog(spark, source):
    for table_name in SOURCES:
        read_table(spark, source, table_name).createOrReplaceGlobalTempView(table_name)
    catalog_ratings_df = queries.customer_ratings(spark, "catalog:global_temp")
    assert collect_sorted_rows(catalog_ratings_df) == collect_sorted_rows(
        queries.customer_ratings(spark, source)
    )


def test_adding_batch_to_payer_totals_is_idempotent(spark, warehouse):
    first_batch_df = frame(spark, "payment_master", [payment(1, 10), payment(2, 10)])
    second_batch_df = frame(
        spark, "payment_master", [payment(2, 99), payment(3, 99), payment(None)]
    )
    PayerTotals(warehouse).add(first_batch_df, 1)
    PayerTotals(warehouse).add(second_batch_df, 2)
    PayerTotals(warehouse).add(first_batch_df, 1)
    assert collect_sorted_rows(PayerTotals(warehouse).add(second_batch_df, 2)) == [
        (1, 1, 0, Decimal(5), "kept"),
        (2, 2, 1, Decimal(5), "updated"),
        (3, 1, 1, None, "inserted"),
    ]


def test_incremental_refresh_resumes_from_previous_run(spark, tables, tmp_path):
    # The second timestamp falls in the daylight saving gap of the session time zone.
    timestamps = [
        "2024-01-01 00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.000001",
    ]
    rows = [payment(1, entered_at=timestamp) for timestamp in timestamps]

    def run_refresh(payments):
        source = tables(payment_master=payments)
        target = str(tmp_path)
        totals_df = queries.incremental_rating_refresh(spark, source, target=target)
        return collect_sorted_rows(totals_df, "total_invoice_pays", "action")

    assert run_refresh(rows[:2]) == [(2, "updated")]
    assert run_refresh(rows[:2]) == [(2, "kept")]
    assert run_refresh(rows) == [(3, "updated")]


def test_incremental_refresh_handles_tied_timestamps_late_rows_and_deleted_files(
    spark, tmp_path
):
    table_dir = tmp_path / "payment_master.parquet"
    table_dir.mkdir()

    def write_and_refresh(**rows_by_file):
        for name, rows in rows_by_file.items():
            pq.write_table(
                build_arrow_table("payment_master", rows), table_dir / f"{name}.parquet"
            )
        totals_df = queries.incremental_rating_refresh(
            spark, str(tmp_path), target=f"{tmp_path}/out"
        )
        return collect_sorted_rows(
            totals_df, "customerid", "total_invoice_pays", "sys_rating", "action"
        )

    latest_entry = {"entered_at": "2024-12-01 00:00:00"}
    assert write_and_refresh(
        a=[payment(1), payment(1, **latest_entry)], b=[payment(3)]
    ) == [
        (1, 2, 5, "updated"),
        (3, 1, 5, "kept"),
    ]
    (table_dir / "b.parquet").unlink()
    assert write_and_refresh(
        c=[payment(1, 99, **latest_entry), payment(2, entered_at="2023-01-01 00:00:00")]
    ) == [
        (1, 3, Decimal("3.333333"), "updated"),
        (2, 1, 5, "inserted"),
    ]


def test_delay_trend_ignores_same_day_pairs_and_requires_significance(spark, tables):
    ages_by_payer = {1: [1, 2, 3, 4, 5], 2: [9, 8, 7, 6, 5], 3: [1, 2, 2]}
    rows = [
        payment(payer, age, payment_date=f"20{20 + year_offset}-01-01")
        for payer in ages_by_payer
        for year_offset, age in enumerate(ages_by_payer[payer])
    ]
    rows += [payment(4, 1), payment(4, 99), payment(4, None), payment(None)]
    assert collect_sorted_rows(
        queries.payment_delay_trends(spark, tables(payment_master=rows))
    ) == [
        (1, 5, 10, 10, 0, 1, "worsening"),
        (2, 5, 10, 0, 10, -1, "improving"),
        (3, 3, 3, 2, 0, 2 / 3, "none"),
        (4, 2, 0, 0, 0, None, "none"),
    ]
