"""Entry points for the rating jobs and reports.

Jobs that accept ``target`` write their result to that directory (a new one by default).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.scoring import on_time_score
from duebook.ledger.invoices import get_paid_invoices
from duebook.rating import (
    behaviour,
    breakdowns,
    coverage,
    history,
    identity,
    scores,
    sketches,
    trends,
    trust,
)
from duebook.rating.mart import join_ratings_to_customers, rebuild_mart
from duebook.rating.totals import PayerTotals
from duebook.sources.tables import read_table, read_tables
from duebook.sources.warehouse import Warehouse

PAYMENTS = "payment_master"
CUSTOMERS = "customer_master"
AGENCY = "agency_rating"


def customer_ratings(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Rebuild the rating mart: on-time scores from 0 to 5 with bucket, location and agency rating.

    ``view`` names a catalog view to point at the new mart.
    """
    tables = read_tables(spark, source, PAYMENTS, CUSTOMERS, AGENCY)
    return rebuild_mart(Warehouse(spark, target), *tables, view=view)


def customer_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Rate and bucket every known paying customer, whether or not the agency covers it."""
    payments, customers = read_tables(spark, source, PAYMENTS, CUSTOMERS)
    return join_ratings_to_customers(scores.rate_payers(payments), customers)


def payment_delays(spark: SparkSession, source: str) -> DataFrame:
    """Flag every payment as late or on time, with its signed delay in days."""
    return scores.flag_delays(read_table(spark, source, PAYMENTS))


def payment_scores(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each payer, with the on-time score and the delay score that the mart omits."""
    return scores.summarize_payers(read_table(spark, source, PAYMENTS))


def weighted_payment_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each payer's amount-weighted days to pay, payment terms and on-time performance."""
    return scores.compute_weighted_scores(read_table(spark, source, PAYMENTS))


def incremental_rating_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    start_before: date = date(2024, 10, 1),
) -> DataFrame:
    """Incrementally refresh the stored scores from newly entered payments and report the changes.

    A new target is initialized with the totals of payments entered before ``start_before``. Each
    run then processes the source files that are new or modified.
    """
    payments = read_table(spark, source, PAYMENTS)
    payer_totals = PayerTotals(Warehouse(spark, target))
    if not payer_totals.table.version():
        payer_totals.catch_up(payments, before=start_before)
    return payer_totals.catch_up(payments).select(
        "customerid",
        col("payments").alias("total_invoice_pays"),
        col("late_payments").alias("total_delayed_pays"),
        "previous_rating",
        on_time_score().alias("sys_rating"),
        "action",
    )


def rating_source_checks(spark: SparkSession, source: str) -> DataFrame:
    """Check the mart's join keys for null, duplicate and unmatched values before a rebuild."""
    return coverage.check_join_keys(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS, AGENCY)
    )


def rating_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report whether the mart's joins drop each payer, match it once or fan it out."""
    return coverage.explain_coverage(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS, AGENCY)
    )


def ratings_by_geography(spark: SparkSession, source: str) -> DataFrame:
    """Roll up scores and buckets by country, sub-region, region and overall."""
    return breakdowns.roll_up_by_geography(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS)
    )


def rating_vs_agency(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate buckets against agency grades to see where the two disagree."""
    return breakdowns.compare_with_agency(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS, AGENCY)
    )


def worst_payers_by_country(
    spark: SparkSession, source: str, *, top: int = 10
) -> DataFrame:
    """List the top customers in each country by total amount paid late."""
    return breakdowns.rank_worst_payers(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS), top
    )


def lateness_by_agency_grade(spark: SparkSession, source: str) -> DataFrame:
    """Backtest agency grades by measuring lateness per grade as of each payment date."""
    return breakdowns.compute_lateness_by_grade(
        *read_tables(spark, source, PAYMENTS, CUSTOMERS, AGENCY)
    )


def rating_confidence(spark: SparkSession, source: str) -> DataFrame:
    """Compute a confidence interval per score, to identify buckets based on too few payments."""
    return trust.compute_confidence_intervals(read_table(spark, source, PAYMENTS))


def rating_correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """List payers whose score would change if resent and corrected payments were deduplicated."""
    payments = read_table(spark, source, PAYMENTS)
    comparison = trust.compare_ratings(
        payments, scores.get_latest_payments(payments), "corrected"
    )
    return comparison.filter(~col("sys_rating").eqNullSafe(col("corrected_rating")))


def rating_vs_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Compare each customer's rating with one computed from its paid invoices in the ledger."""
    payments, invoices = read_tables(spark, source, PAYMENTS, "raw_invoices")
    return trust.compare_ratings(payments, get_paid_invoices(invoices), "ledger")


def rating_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the rating by measuring each quarter's lateness per bucket held before it."""
    return trust.backtest(read_table(spark, source, PAYMENTS))


def rating_monthly_history(
    spark: SparkSession, source: str, *, target: str | None = None, months: int = 12
) -> DataFrame:
    """Backfill each customer's monthly rating from a trailing window of ``months`` months."""
    ratings = history.compute_trailing_ratings(
        read_table(spark, source, PAYMENTS), months
    )
    return Warehouse(spark, target).publish("rating_history", ratings)


def rating_migration(spark: SparkSession, source: str) -> DataFrame:
    """Count customer transitions between buckets from one quarter to the next."""
    return history.count_bucket_transitions(read_table(spark, source, PAYMENTS))


def late_payment_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each customer's longest and current streak of late payments."""
    return behaviour.find_late_streaks(read_table(spark, source, PAYMENTS))


def payment_delay_trends(spark: SparkSession, source: str) -> DataFrame:
    """Flag payers whose delays are trending upward, even if they still pay on time."""
    return trends.compute_delay_trends(read_table(spark, source, PAYMENTS))


def payment_amount_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag amounts far outside the payer's usual range, such as data entry errors."""
    return behaviour.find_amount_outliers(read_table(spark, source, PAYMENTS))


def payer_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all payers by total amount paid, to show how concentrated the receipts are."""
    return behaviour.rank_by_receipts(read_table(spark, source, PAYMENTS))


def approx_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail delay percentiles per month and payment term."""
    return sketches.estimate_delay_percentiles(read_table(spark, source, PAYMENTS))


def approx_active_payers(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct and late payers per month, quarter and year from stored sketches."""
    monthly_sketches = sketches.build_monthly_payer_sketches(
        read_table(spark, source, PAYMENTS)
    )
    return sketches.estimate_active_payers(
        Warehouse(spark, target).publish("payer_sketches", monthly_sketches)
    )


def customer_group_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each customer's ultimate parent and rate the corporate group as a whole."""
    return identity.rate_groups(*read_tables(spark, source, CUSTOMERS, PAYMENTS))


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer IDs that share a name and are ambiguous in the mart's join on name."""
    return identity.cluster_by_name(*read_tables(spark, source, CUSTOMERS, PAYMENTS))


def agency_name_matching(spark: SparkSession, source: str) -> DataFrame:
    """Suggest agency names for customer names unmatched due to case, punctuation or typos."""
    return identity.propose_agency_names(*read_tables(spark, source, CUSTOMERS, AGENCY))
