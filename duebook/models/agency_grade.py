"""Estimate agency grades from payment behaviour, including for customers with no agency rating."""

from functools import reduce

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from duebook.functions.money import clamp, null_to_zero
from duebook.functions.scoring import delay_days, payment_counts
from duebook.models.payer_model import soft_log_scale, add_prior_examples
from duebook.operators.latest import deduplicate_by_key
from duebook.operators.salting import lookup
from duebook.session import run_concurrently
from duebook.sources.scratch import materialize

# The agency's rating scale from best to worst. Grades are numbered from 1.
GRADES = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC")
MIDDLE_GRADE = (len(GRADES) + 1) / 2
NUM_FOLDS = 5
LOCATION_HASH_BUCKETS = 64
# Delays well beyond this many days are log-compressed to limit their influence.
DELAY_SCALE_DAYS = 10
BEHAVIOUR_FEATURES = ("late_log_odds", "usual_delay", "inexperience")


def estimate_grades(
    payments: DataFrame, customers: DataFrame, agency: DataFrame
) -> DataFrame:
    """Return each paying customer's known grade, if any, and an out-of-fold predicted grade.

    Customers are split into folds, and each fold is scored by a ridge regression fitted on the
    rest. Customers with the same name share agency rows, so to prevent label leakage, a fold's
    training set excludes every customer that shares any name with a customer in that fold.
    """
    location_hasher = FeatureHasher(
        inputCols=["region", "sub_region"],
        outputCol="places",
        numFeatures=LOCATION_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*BEHAVIOUR_FEATURES, "places"], outputCol="features"
    )
    customer_features = (
        deduplicate_by_key(
            customers, ["customer_id"], ["customer_name", "region", "sub_region"]
        )
        .join(_build_behaviour_features(payments), "customer_id")
        .join(get_latest_grades(customers, agency), "customer_id", "left")
    )
    fold_key = coalesce("customer_name", col("customer_id").cast("string"))
    with_folds = materialize(
        assembler.transform(location_hasher.transform(customer_features)).select(
            "customer_id",
            "features",
            col("known_grade").alias("label"),
            pmod(xxhash64(fold_key), lit(NUM_FOLDS)).cast("int").alias("fold"),
        )
    )
    related_folds = _get_related_folds(
        customers, with_folds.select("customer_id", "fold")
    )
    examples = materialize(with_folds.join(related_folds, "customer_id", "left"))
    fold_predictions = run_concurrently(
        payments.sparkSession,
        lambda fold: _score_fold(examples, fold),
        range(NUM_FOLDS),
    )
    return reduce(DataFrame.unionByName, fold_predictions).select(
        "customer_id",
        col("label").alias("known_grade"),
        clamp(col("prediction"), 1, len(GRADES)).alias("predicted_grade"),
    )


def get_latest_grades(customers: DataFrame, agency: DataFrame) -> DataFrame:
    """Return each customer's latest valid grade number across its names; ties go to the worst."""
    grade_number = array_position(lit(list(GRADES)), col("rating")).cast("int")
    latest_per_name = (
        agency.filter(col("rating").isin(*GRADES) & col("rated_on").isNotNull())
        .groupBy("customer_name")
        .agg(F.max(struct("rated_on", grade_number.alias("number"))).alias("latest"))
    )
    return (
        customers.select("customer_id", "customer_name")
        .transform(lookup, latest_per_name, "customer_name", "inner")
        .groupBy("customer_id")
        .agg(F.max("latest")["number"].alias("known_grade"))
    )


def _build_behaviour_features(payments: DataFrame) -> DataFrame:
    """Compute per-payer features, smoothed towards neutral values for payers with few payments."""
    payment_count = col("payments")
    late_count = col("late_payments")
    delay = soft_log_scale(delay_days(), DELAY_SCALE_DAYS)
    return (
        payments.groupBy(col("customerid").alias("customer_id"))
        .agg(
            *payment_counts(),
            (null_to_zero(F.sum(delay)) / (count(delay) + 1)).alias("usual_delay")
        )
        .withColumn(
            "late_log_odds", log((late_count + 1) / (payment_count - late_count + 1))
        )
        .withColumn("inexperience", 1 / (payment_count + 1))
    )


def _get_related_folds(customers: DataFrame, folds: DataFrame) -> DataFrame:
    """Return ``related_folds`` per customer: a bitmask of the folds containing any of its names."""
    names = materialize(customers.select("customer_id", "customer_name").distinct())
    folds_per_name = (
        lookup(names, folds, "customer_id", "inner")
        .groupBy("customer_name")
        .agg(bit_or(expr("shiftleft(1, fold)")).alias("related_folds"))
    )
    by_customer = lookup(names, folds_per_name, "customer_name", "inner").groupBy(
        "customer_id"
    )
    return by_customer.agg(bit_or("related_folds").alias("related_folds"))


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    out_of_fold = examples.filter(bit_get("related_folds", lit(fold)) == 0).dropna(
        subset="label"
    )
    num_features = len(BEHAVIOUR_FEATURES) + LOCATION_HASH_BUCKETS
    training_df = add_prior_examples(
        out_of_fold.withColumn("weight", lit(1)), num_features, [MIDDLE_GRADE]
    )
    model = LinearRegression(solver="normal", regParam=0.02).fit(training_df)
    return model.transform(examples.filter(col("fold") == fold))
