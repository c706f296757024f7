"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, make_date

from duebook.rating import queries, sketches
from duebook.sources.tables import read_table
from tests.compare import collect_sorted_rows, run_sql
from tests.messy_tables import generate_messy_tables


@pytest.fixture(params=["sample", "messy"])
def source(request, data_root, tables):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else tables(**generate_messy_tables(seed=5))
    )


def query_exact_results(source, sql):
    """Run a SQL query and return its rows as a dict keyed by the first two columns."""
    rows = (tuple(row.values()) for row in run_sql(source, sql).to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_approx_percentiles_are_observed_delays_within_rank_tolerance(spark, source):
    delays_by_group = query_exact_results(
        source,
        """SELECT date_trunc('month', payment_date)::DATE, term_days, list(delay ORDER BY delay)
        FROM (SELECT *, inv_age::BIGINT - term_days AS delay FROM payment_master)
        WHERE payment_date IS NOT NULL AND delay IS NOT NULL GROUP BY 1, 2""",
    )
    rows = collect_sorted_rows(queries.approx_delay_percentiles(spark, source))
    assert [row[:2] for row in rows] == sorted(delays_by_group)
    for month, term_days, count, *estimates in rows:
        [delays] = delays_by_group[month, term_days]
        rank_tolerance = 0.001 * count + 1
        assert count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_approx_active_payers_counts_distinct_payers_per_period(spark, source):
    counts_by_period = query_exact_results(
        source,
        """SELECT kind, date_trunc(kind, payment_date)::DATE, count(*), count(DISTINCT customerid),
            count(DISTINCT customerid) FILTER (inv_age > term_days)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM payment_master)
        WHERE payment_date IS NOT NULL AND customerid IS NOT NULL GROUP BY 1, 2""",
    )
    rows = collect_sorted_rows(queries.approx_active_payers(spark, source))
    assert [row[:2] for row in rows] == sorted(counts_by_period)
    for period_type, period_start, count, *estimates in rows:
        expected_count, *exact_payer_counts = counts_by_period[
            period_type, period_start
        ]
        assert count == expected_count
        assert estimates == pytest.approx(exact_payer_counts, rel=0.03)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    payments = spark.range(600_000).select(
        (col("id") % 200_000).alias("customerid"),
        make_date(lit(2024), (col("id") % 3 + 1).cast("int"), lit(1)).alias(
            "payment_date"
        ),
        lit(10).alias("inv_age"),
        lit(30).alias("term_days"),
    )
    monthly_sketches = sketches.build_monthly_payer_sketches(payments)
    assert all(
        len(sketch) < 40_000
        for (sketch,) in collect_sorted_rows(monthly_sketches, "payers")
    )
    yearly_estimates = sketches.estimate_active_payers(monthly_sketches).filter(
        "period_type = 'year'"
    )
    assert collect_sorted_rows(yearly_estimates, "payers", "late_payers") == [
        (pytest.approx(200_000, rel=0.03), 0)
    ]


def test_estimates_are_unaffected_by_duplicates_and_repartitioning(spark, data_root):
    payments = read_table(spark, str(data_root / "sf0.1"), "payment_master")
    baseline, with_duplicates = (
        collect_sorted_rows(
            sketches.estimate_active_payers(
                sketches.build_monthly_payer_sketches(df)
            ).drop("payments")
        )
        for df in (payments, payments.union(payments).repartition(4))
    )
    assert baseline == with_duplicates
