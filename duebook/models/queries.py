"""Entry points for the models.

Each forecast trains on the data available at a cut-off date, saves its model to the ``target``
folder, then reloads it to score later rows. Predictions are returned alongside actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.ledger.invoices import get_latest_invoices
from duebook.models import (
    agency_grade,
    cash_forecast,
    days_to_pay,
    late_payment,
    segments,
)
from duebook.sources.scratch import materialize
from duebook.sources.tables import read_table, read_tables
from duebook.sources.warehouse import Warehouse


def predict_late_payment(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a late-payment classifier on payments before ``score_from`` and score the rest."""
    warehouse = Warehouse(spark, target)
    payments = late_payment.label_payments(read_table(spark, source, "payment_master"))
    is_holdout = col("payment_date") >= score_from
    late_payment.train(warehouse, payments.filter(~is_holdout))
    scored = late_payment.score(warehouse, payments.filter(is_holdout))
    return scored.select("payment_id", "customerid", "is_late", "p_late")


def predict_days_to_pay(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict how many days the customer will take to pay each newly issued invoice."""
    warehouse = Warehouse(spark, target)
    extracts = read_table(spark, source, "raw_invoices")
    days_to_pay.train(warehouse, extracts.filter(col("as_of_date") < score_from))
    new_invoices = get_latest_invoices(extracts).filter(
        col("invoice_date") >= score_from
    )
    return days_to_pay.score(warehouse, new_invoices.dropna(subset="due_date"))


def cash_collection_forecast(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    score_from: date = date(2024, 6, 30),
) -> DataFrame:
    """Forecast what share of each open invoice will be collected by the next month end."""
    warehouse = Warehouse(spark, target)
    extracts = read_table(spark, source, "raw_invoices")
    cash_forecast.train(warehouse, extracts.filter(col("as_of_date") <= score_from))
    return cash_forecast.score(
        warehouse, extracts.filter(col("as_of_date") >= score_from)
    )


def predict_agency_rating(spark: SparkSession, source: str) -> DataFrame:
    """Estimate agency grades from payment behaviour, including for unrated customers."""
    tables = read_tables(
        spark, source, "payment_master", "customer_master", "agency_rating"
    )
    return agency_grade.estimate_grades(*tables)


def payer_segments(
    spark: SparkSession, source: str, *, target: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster payers by late-payment rate, delay and amount paid, for collections planning."""
    warehouse = Warehouse(spark, target)
    profiles = materialize(
        segments.build_payer_profiles(read_table(spark, source, "payment_master"))
    )
    segments.train(warehouse, profiles, count)
    return segments.assign_segments(warehouse, profiles)
