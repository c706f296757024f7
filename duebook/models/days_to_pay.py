"""Predict how many days a customer will take to pay a new invoice."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, greatest, lit, median, zeroifnull

from duebook.ledger.invoices import get_latest_invoices
from duebook.models.payer_model import (
    PayerModel,
    quantize_log_scale,
    log_magnitude,
    soft_log_scale,
)
from duebook.operators.salting import lookup
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.warehouse import Warehouse

# Outlier delays (e.g. disputes) much further than this from the customer's median are compressed.
TYPICAL_SPREAD_DAYS = 5


def _build_features() -> list[Column]:
    track_record = quantize_log_scale(col("track_record"), 0.5)
    log_amount = log_magnitude("total_amount_base", 0.5)
    log_term = log_magnitude("term_days", 0.1)
    return [
        track_record,
        soft_log_scale(track_record, 10),
        track_record * log_term,
        log_term,
        log_amount,
        log_amount.isNull(),
    ]


MODEL = PayerModel(
    name="days_to_pay_model",
    features=_build_features,
    estimator=lambda: LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-3
    ),
    fitted_type=LinearRegressionModel,
    damping=1.0,
    neutral_labels=(0.0,),
)


def add_durations(invoices: DataFrame) -> DataFrame:
    """Add ``term_days`` (the payment term) and ``actual_days`` (the days taken to pay in full)."""
    return invoices.withColumns(
        {
            "term_days": datediff("due_date", "invoice_date"),
            "actual_days": datediff("date_fully_paid", "invoice_date"),
        }
    )


def final_delay_days() -> Column:
    """Return the days from due date to full payment, or null if the invoice is unpaid."""
    return datediff("date_fully_paid", "due_date")


def train(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Fit and save a model of the delay past the due date, using the extracts' paid invoices."""
    paid_invoices = add_durations(get_latest_invoices(extracts)).select(
        col("customer_id").alias("customer"),
        "term_days",
        "total_amount_base",
        final_delay_days().alias("delay"),
    )
    with scratch_scope():
        paid_invoices = materialize(paid_invoices.dropna(subset=["delay", "term_days"]))
        # The median keeps one count per distinct delay, so its state doesn't grow per invoice.
        medians = paid_invoices.groupBy("customer").agg(median("delay").alias("usual"))
        median_delay = zeroifnull("usual")
        outcome = median_delay + soft_log_scale(
            col("delay") - median_delay, TYPICAL_SPREAD_DAYS
        )
        history = materialize(
            lookup(paid_invoices, medians, "customer").withColumn("outcome", outcome)
        )
        MODEL.fit(warehouse, history, history.withColumn("label", col("outcome")))


def score(warehouse: Warehouse, invoices: DataFrame) -> DataFrame:
    """Return each invoice's term, actual days to pay (if paid) and the saved model's prediction."""
    inputs_df = add_durations(invoices).select(
        col("customer_id").alias("customer"),
        "record_number",
        "term_days",
        "actual_days",
        "total_amount_base",
    )
    predicted_days = greatest(col("term_days") + col("prediction"), lit(0.0))
    return MODEL.predict(warehouse, inputs_df).select(
        "record_number",
        "term_days",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )
