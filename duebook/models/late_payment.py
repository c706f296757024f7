"""Predict the probability of late payment with a logistic regression on payer, term and amount."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from duebook.functions.scoring import is_late
from duebook.models.payer_model import PayerModel, log_magnitude, round_to_step
from duebook.sources.warehouse import Warehouse


def _build_features() -> list[Column]:
    track_record = round_to_step(col("track_record"), 0.02)
    log_amount = log_magnitude("transaction_amount_in_usd", 0.5)
    # Polynomial terms allow extreme odds for payers who are almost never or almost always late.
    return [
        track_record,
        track_record**2,
        track_record**3,
        log_amount,
        log_amount.isNull(),
        log_magnitude("term_days", 0.1),
    ]


MODEL = PayerModel(
    name="late_payment_model",
    features=_build_features,
    estimator=lambda: LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4),
    fitted_type=LogisticRegressionModel,
    damping=2.0,
    neutral_labels=(0.0, 1.0),
)


def label_payments(payments: DataFrame) -> DataFrame:
    """Return the model inputs and ``is_late`` for payments with a date, invoice age and term."""
    valid_payments = payments.dropna(subset=["payment_date", "inv_age", "term_days"])
    input_cols = ["customerid", "term_days", "transaction_amount_in_usd"]
    label = is_late().cast("int").alias("is_late")
    return valid_payments.select("payment_id", "payment_date", *input_cols, label)


def train(warehouse: Warehouse, labelled_payments: DataFrame) -> None:
    """Fit the model on payments labelled with ``is_late`` and save it."""
    label = col("is_late")
    examples = labelled_payments.withColumns(
        {"customer": col("customerid"), "outcome": label, "label": label}
    )
    MODEL.fit(warehouse, examples, examples)


def score(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Add ``p_late`` from the saved model, which uses only a payment's payer, term and amount."""
    scored = MODEL.predict(
        warehouse, payments.withColumn("customer", col("customerid"))
    )
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("p_late")
    )
