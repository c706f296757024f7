"""Tests for boundaries, nulls and ties in the rating reports, using hand-computed results."""

from datetime import date

from duebook.rating import queries
from tests.builders import payment
from tests.compare import collect_sorted_rows

LATE_AGE_DAYS = 31


def customer(customer_id, name=None, **values):
    return {"customer_id": customer_id, "customer_name": name, **values}


def grade(name, rating, rated_on=None):
    return {"customer_name": name, "rating": rating, "rated_on": rated_on}


def make_usd_payment(payer, amount_usd, age=10, **values):
    return payment(payer, age, transaction_amount_in_usd=amount_usd, **values)


def test_weighted_scores_use_stored_weights_and_exclude_refunds(spark, tables):
    weights = {"age_weighted_amount": "800", "term_weighted_amount": "400"}
    rows = [
        make_usd_payment(1, "30", None, before_due=1, **weights),
        make_usd_payment(1, "10", LATE_AGE_DAYS, **weights),
    ]
    rows += [make_usd_payment(1, "-5", **weights), make_usd_payment(2, "5")]
    scores_df = queries.weighted_payment_scores(spark, tables(payment_master=rows))
    assert collect_sorted_rows(scores_df) == [(1, 40, 40, 20, 20, 3.75, 0.75)]


def test_reports_deduplicate_customers_per_geography_and_grade_and_match_names_exactly(
    spark, tables
):
    source = tables(
        payment_master=[
            payment(1),
            payment(2, LATE_AGE_DAYS),
            payment(2),
            payment(9),
            payment(None),
        ],
        customer_master=[
            customer(1, "A", region="N"),
            *map(customer, (1, 2), "AA"),
            customer(3),
        ],
        agency_rating=[
            grade("A", "BB"),
            grade("A", "BB"),
            grade("A", None),
            grade("a", "B"),
        ],
    )
    assert collect_sorted_rows(queries.rating_source_checks(spark, source)) == [
        ("agency_rating.customer_name", 4, 0, 2, 1, 3, 1),
        ("customer_master.customer_id", 4, 0, 3, 1, 2, 1),
        ("customer_master.customer_name", 4, 1, 1, 1, 3, 0),
        ("payment_master.customerid", 5, 1, 3, 1, 2, 1),
    ]
    geography_df = queries.ratings_by_geography(spark, source).filter(
        "geo_level IN ('all', 'region')"
    )
    assert collect_sorted_rows(geography_df.drop("sub_region", "country")) == [
        ("all", None, 2, 1, 0, 1, 3.75),
        ("region", None, 2, 1, 0, 1, 3.75),
        ("region", "N", 1, 0, 0, 1, 5),
    ]
    assert collect_sorted_rows(queries.rating_vs_agency(spark, source)) == [
        (None, 2, 1, 0, 1, 3.75),
        ("BB", 2, 1, 0, 1, 3.75),
    ]


def test_payers_are_ranked_by_amount_then_id(spark, tables):
    source = tables(
        payment_master=[
            make_usd_payment(payer, "10", LATE_AGE_DAYS) for payer in (3, 3, 2, 1)
        ]
        + [make_usd_payment(4, None, LATE_AGE_DAYS)],
        customer_master=[
            customer(customer_id, country="X") for customer_id in (1, 1, 2, 3, 4)
        ]
        + [customer(1)],
    )
    worst_payers_df = queries.worst_payers_by_country(spark, source).drop("country")
    assert collect_sorted_rows(worst_payers_df) == [
        (1, 3, 2, 20),
        (2, 1, 1, 10),
        (3, 2, 1, 10),
        (4, 4, 1, 0),
    ]
    assert collect_sorted_rows(queries.payer_concentration(spark, source)) == [
        (1, 10, 2, 0.25, 0.75),
        (2, 10, 3, 0.25, 1),
        (3, 20, 1, 0.5, 0.5),
    ]


def test_agency_grade_is_effective_from_rating_date_for_any_customer_name(
    spark, tables
):
    source = tables(
        payment_master=[
            payment(1, 30 + day, payment_date=f"2024-01-0{day}") for day in (1, 2, 3)
        ],
        customer_master=[customer(1, "A"), customer(1, "B")],
        agency_rating=[
            grade("A", "AA", "2024-01-02"),
            grade("B", "BB", "2024-01-02"),
            grade("A", None, "2024-01-03"),
        ],
    )
    lateness_df = queries.lateness_by_agency_grade(spark, source).drop("quarter_start")
    assert collect_sorted_rows(lateness_df) == [(None, 1, 1, 1), ("BB", 2, 2, 2.5)]


def test_history_uses_rolling_twelve_months_and_quarter_without_payments_is_inactive(
    spark, tables
):
    rows = [
        payment(1, LATE_AGE_DAYS, payment_date="2023-01-31"),
        payment(1, payment_date="2024-01-01"),
    ]
    rows += [
        payment(2, LATE_AGE_DAYS, payment_date="2023-03-31"),
        payment(2, payment_date="2023-04-01"),
    ]
    source = tables(payment_master=rows)
    history_df = queries.rating_monthly_history(spark, source).filter("customerid = 1")
    assert collect_sorted_rows(
        history_df, "month_start", "payments", "rating_bucket"
    ) == [
        *((date(2023, month, 1), 1, "Bad") for month in range(1, 13)),
        (date(2024, 1, 1), 1, "Good"),
    ]
    assert collect_sorted_rows(queries.rating_migration(spark, source)) == [
        (date(2023, 1, 1), "Bad", "Good", 1, 0.5),
        (date(2023, 1, 1), "Bad", "Inactive", 1, 0.5),
        (date(2023, 4, 1), "Good", "Inactive", 1, 1),
    ]


def test_longest_late_streak_breaks_ties_by_earliest_start(spark, tables):
    ages = [
        LATE_AGE_DAYS,
        LATE_AGE_DAYS,
        None,
        LATE_AGE_DAYS,
        LATE_AGE_DAYS,
        30,
        LATE_AGE_DAYS,
    ]
    rows = [
        payment(1, age, payment_date=f"2024-01-0{day}")
        for day, age in enumerate(ages, 1)
    ]
    streaks_df = queries.late_payment_streaks(
        spark, tables(payment_master=[*rows, payment(2)])
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, 3, 2, date(2024, 1, 1), date(2024, 1, 2), 1),
        (2, 0, 0, None, None, 0),
    ]


def test_outliers_are_strictly_beyond_three_iqrs_and_require_eight_payments(
    spark, tables
):
    amounts_by_payer = {
        1: [70, 100, 100, 100, 110, 110, 140, 141],
        2: [1, *[5] * 7],
        3: [*[5] * 6, 999, 0],
    }
    rows = [
        make_usd_payment(payer, str(amount))
        for payer in amounts_by_payer
        for amount in amounts_by_payer[payer]
    ]
    outliers_df = queries.payment_amount_outliers(spark, tables(payment_master=rows))
    assert collect_sorted_rows(outliers_df.drop("payment_id")) == [
        (1, 141, 100, 110, "high"),
        (2, 1, 5, 5, "low"),
    ]


def test_agency_name_matching_orders_by_edit_distance_then_name(spark, tables):
    names = ["Acme", "ACME, Inc.", "acmf", "came", "Äcmé x", "..", None]
    source = tables(
        customer_master=[customer(1, name) for name in names],
        agency_rating=[
            grade(name, "A") for name in ("Acme", "ACMG", "acme inc", "Acme Ink", " ")
        ],
    )
    assert collect_sorted_rows(queries.agency_name_matching(spark, source)) == [
        ("..", None, None),
        ("ACME, Inc.", "acme inc", 0),
        ("acmf", "ACMG", 1),
        ("came", "Acme", 2),
        ("Äcmé x", None, None),
    ]
