"""Segment payers by payment behaviour using k-means clustering."""

from collections.abc import Mapping
from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
)

from duebook.functions.money import clamp
from duebook.functions.scoring import delay_days, is_late
from duebook.models.payer_model import build_feature_vector
from duebook.sources.tables import create_df_from_rows
from duebook.sources.warehouse import SnapshotTable, Warehouse

FEATURES = ("late_share", "mean_delay", "log_amount")
DELAY_LIMIT_DAYS = 90

# One row per feature: its scaling parameters and its standardised value at each centroid.
SEGMENT_MODEL_SCHEMA = {
    "feature": "string",
    "mean": "double",
    "deviation": "double",
    "centres": "array<double>",
}


def get_segment_model_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table that stores the scaling parameters and segment centroids."""
    return warehouse.snapshot("payer_segment_model", SEGMENT_MODEL_SCHEMA)


def build_payer_profiles(payments: DataFrame) -> DataFrame:
    """Compute each payer's late-payment rate, mean delay and log of the total amount paid."""
    return (
        payments.dropna(subset=["customerid", "inv_age", "term_days"])
        .filter(col("transaction_amount_in_usd") > 0)
        .groupBy("customerid")
        .agg(
            avg(is_late().cast("int")).alias("late_share"),
            avg(clamp(delay_days(), -DELAY_LIMIT_DAYS, DELAY_LIMIT_DAYS)).alias(
                "mean_delay"
            ),
            log(F.sum("transaction_amount_in_usd")).alias("log_amount"),
        )
    )


def train(warehouse: Warehouse, profiles: DataFrame, num_segments: int) -> None:
    """Fit and save the segments, numbered in ascending order of late-payment rate."""
    moments = profiles.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    model_rows = [
        {"feature": name, "mean": mean, "deviation": stddev}
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    ]
    # Fall back to a single segment if all features have zero variance, which MLlib can't fit.
    centroids = [[0.0] * len(FEATURES)]
    if any(feature["deviation"] for feature in model_rows):
        features_df = profiles.select(
            build_feature_vector(list(map(_standardise_feature, model_rows))).alias(
                "features"
            )
        )
        kmeans_model = KMeans(k=num_segments, maxIter=50, tol=0.01, seed=1).fit(
            features_df
        )
        centroids = sorted(
            centroid.tolist() for centroid in kmeans_model.clusterCenters()
        )
    for index, feature in enumerate(model_rows):
        feature["centres"] = [centroid[index] for centroid in centroids]
    get_segment_model_table(warehouse).replace(
        create_df_from_rows(warehouse.spark, SEGMENT_MODEL_SCHEMA, model_rows)
    )


def assign_segments(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the saved centroid nearest to each profile."""
    model_rows = get_segment_model_table(warehouse).read().take(len(FEATURES))
    squared_distances = array(
        *(
            sum(
                (_standardise_feature(feature) - feature["centres"][segment]) ** 2
                for feature in model_rows
            )
            for segment in range(len(model_rows[0]["centres"]))
        )
    )
    nearest_segment = (
        array_position(squared_distances, array_min(squared_distances)) - 1
    )
    return profiles.withColumn("segment", nearest_segment.cast("int"))


def _standardise_feature(feature: Mapping[str, Any]) -> Column:
    if not feature["deviation"]:
        return lit(0.0)
    return (col(feature["feature"]) - feature["mean"]) / feature["deviation"]
