"""Forecast the share of each open invoice that will be collected by the next extract."""

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, datediff, last, lead, struct, when

from duebook.functions.money import clamp, null_to_zero, safe_divide
from duebook.ledger.invoices import (
    build_extract_calendar,
    get_invoice_histories,
    is_owed,
    get_latest_invoices,
    invoice_history_window,
)
from duebook.models.days_to_pay import final_delay_days
from duebook.models.payer_model import (
    PayerModel,
    quantize_log_scale,
    log_magnitude,
    soft_log_scale,
)
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.warehouse import Warehouse


def _build_features() -> list[Column]:
    days_overdue = quantize_log_scale(col("days_overdue"), 5)
    track_record = quantize_log_scale(col("track_record"), 5)
    return [
        days_overdue,
        days_overdue - track_record,
        track_record,
        quantize_log_scale(col("term_days"), 15),
        quantize_log_scale(col("days_extended"), 15),
        quantize_log_scale(col("open_share"), 0.25),
        log_magnitude("total_due_base", 2),
    ]


# Use trees because payment probability rises towards the due date and falls long after it.
# Only features are subsampled: bootstrapping would drop aggregated examples regardless of weight.
MODEL = PayerModel(
    name="cash_forecast_model",
    features=_build_features,
    estimator=lambda: RandomForestRegressor(
        weightCol="weight",
        numTrees=10,
        maxDepth=6,
        minInstancesPerNode=20,
        bootstrap=False,
        featureSubsetStrategy="0.5",
        seed=1,
    ),
    fitted_type=RandomForestRegressionModel,
    damping=1.0,
    neutral_labels=(0.5,),
)


def build_open_positions(extracts: DataFrame) -> DataFrame:
    """Build one feature row per invoice and extract in which it has an outstanding balance.

    Two columns use future data and are for training and evaluation only: ``actual_share``, the
    share collected by the next extract, and ``outcome``, the invoice's final payment delay.
    """
    history_window = invoice_history_window()
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = null_to_zero("next_row.total_paid_base") - null_to_zero(
        "total_paid_base"
    )
    in_next_extract = col("next_row.as_of_date") == col("next_extract")
    amount_due = col("total_due_base")
    return (
        get_invoice_histories(extracts)
        .withColumn(
            "next_row",
            lead(struct("as_of_date", "total_paid_base")).over(history_window),
        )
        .withColumn("outcome", last(_build_label()).over(full_window))
        .filter(is_owed())
        .join(build_extract_calendar(extracts), "as_of_date")
        .select(
            "as_of_date",
            "record_number",
            col("customer_id").alias("customer"),
            amount_due,
            datediff("as_of_date", "due_date").alias("days_overdue"),
            datediff("due_date", "invoice_date").alias("term_days"),
            datediff("revised_due_date", "due_date").alias("days_extended"),
            safe_divide(amount_due, col("total_amount_base")).alias("open_share"),
            when(
                in_next_extract, clamp(safe_divide(collected, amount_due), 0, 1)
            ).alias("actual_share"),
            "outcome",
        )
    )


def train(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Fit the model on the collections between consecutive extracts and save it."""
    delays = get_latest_invoices(extracts).select(
        col("customer_id").alias("customer"), _build_label().alias("outcome")
    )
    examples = build_open_positions(extracts).withColumnRenamed("actual_share", "label")
    with scratch_scope():
        MODEL.fit(warehouse, materialize(delays), examples.dropna(subset="label"))


def score(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Return the actual and predicted collected share for each open invoice in the extracts."""
    return MODEL.predict(
        warehouse, build_open_positions(extracts).drop("outcome")
    ).select(
        "as_of_date",
        "record_number",
        "total_due_base",
        "actual_share",
        clamp(col("prediction"), 0, 1).alias("predicted_share"),
    )


def _build_label() -> Column:
    """Return the invoice's final delay, log-compressed to limit the effect of very long delays."""
    return soft_log_scale(final_delay_days(), 20)
