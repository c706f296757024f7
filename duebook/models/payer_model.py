"""A model that combines row-level features with a target encoding of the customer.

Customer cardinality is too high for a categorical feature. Each customer's history is therefore
encoded as a single number, ``track_record``, which is joined in from a table; only the small
MLlib model is shipped to the tasks.

Features are quantized, and examples with identical features are aggregated into one weighted
example. The data is therefore read once, and MLlib iterates over a table of bounded size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asinh,
    avg,
    col,
    count,
    explode,
    lit,
    log1p,
    rint,
    signum,
    sinh,
)

from duebook.functions.money import null_to_zero
from duebook.operators.salting import lookup, collect_most_frequent_keys
from duebook.operators.spread import get_small_group_threshold
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.warehouse import VersionedFolder, Warehouse

_TRACK_RECORD_SCHEMA = "customer bigint, outcomes bigint, excess double"


@dataclass(frozen=True)
class PayerModel:
    """A model specification. The fitted model is stored in a warehouse under ``name``.

    Input rows must have a ``customer`` column. ``features`` may use ``track_record``: the
    customer's mean past outcome minus the global mean, smoothed with ``damping`` pseudo-
    observations at the global mean. It is 0 for new and unknown customers, and null features are
    also set to 0. Features should have low cardinality, and the estimator must use ``weight``.

    ``neutral_labels`` are added as prior examples with all-zero features. Their effect is
    negligible next to real examples, but they determine the prediction if there are none.
    """

    name: str
    features: Callable[[], list[Column]]
    estimator: Callable[[], Estimator]
    fitted_type: type[Model]
    damping: float
    neutral_labels: Sequence[float]

    def fit(
        self, warehouse: Warehouse, history: DataFrame, examples: DataFrame
    ) -> None:
        """Fit and save a new version of the model.

        ``history`` holds the past ``outcome`` values used for the target encoding. ``examples``
        have a ``label`` and an ``outcome``, which is their own contribution to that history, if
        any. It is excluded from their ``track_record`` (leave-one-out) to prevent label leakage.
        """
        global_mean = history.agg(null_to_zero(avg("outcome"))).first()[0]
        excess = col("outcome") - global_mean

        def write_version(path: str) -> None:
            by_customer = history.dropna(subset=["customer", "outcome"]).groupBy(
                "customer"
            )
            by_customer.agg(
                count("*").alias("outcomes"), F.sum(excess).alias("excess")
            ).write.parquet(f"{path}/track_records")
            training_df = self._merge_alike(
                self._with_track_record(examples, path, excess)
            )
            self.estimator().fit(materialize(training_df)).save(f"{path}/estimator")

        with scratch_scope():
            self._versions(warehouse).add(write_version)

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Load the saved model and add its output columns to ``df``."""
        path = self._versions(warehouse).current().path
        encoded_df = self._with_track_record(df, path, own_excess=lit(None))
        features_df = encoded_df.withColumn(
            "features", build_feature_vector(self.features())
        )
        return self.fitted_type.load(f"{path}/estimator").transform(features_df)

    def _with_track_record(
        self, df: DataFrame, path: str, own_excess: Column
    ) -> DataFrame:
        customer_stats = df.sparkSession.read.schema(_TRACK_RECORD_SCHEMA).parquet(
            f"{path}/track_records"
        )
        other_count = col("outcomes") - own_excess.isNotNull().cast("int")
        track_record = (col("excess") - null_to_zero(own_excess)) / (
            other_count + self.damping
        )
        # Customers with the most history are the likely hot keys, so there is no need to sample.
        key_counts = customer_stats.select("customer", col("outcomes").alias("count"))
        joined = lookup(
            df,
            customer_stats,
            "customer",
            hot=collect_most_frequent_keys(key_counts, get_small_group_threshold(df)),
        )
        return joined.withColumn("track_record", null_to_zero(track_record))

    def _merge_alike(self, examples: DataFrame) -> DataFrame:
        """Average the labels of examples with identical features, keeping classes separate."""
        is_classifier = isinstance(self.estimator(), Classifier)
        class_cols = [col("label").alias("class")] if is_classifier else []
        feature_cols = {
            f"feature{index}": feature for index, feature in enumerate(self.features())
        }
        aggregated = (
            examples.withColumns(feature_cols)
            .groupBy(*feature_cols, *class_cols)
            .agg(avg("label").alias("label"), count("*").alias("weight"))
            .withColumn("features", build_feature_vector(list(map(col, feature_cols))))
        )
        return add_prior_examples(aggregated, len(feature_cols), self.neutral_labels)

    def _versions(self, warehouse: Warehouse) -> VersionedFolder:
        return VersionedFolder(warehouse, self.name)


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        array(*(null_to_zero(feature.cast("double")) for feature in features))
    )


def round_to_step(value: Column, step: float) -> Column:
    """Round a value to the nearest multiple of ``step``."""
    return rint(value / step) * step


def soft_log_scale(value: Column, scale: float) -> Column:
    """Apply an asinh transform that is roughly linear within ``scale`` and logarithmic beyond."""
    # Use the absolute value because Spark's asinh returns -Infinity for large negative inputs.
    return signum(value) * asinh(F.abs(value / scale)) * scale


def quantize_log_scale(value: Column, step: float) -> Column:
    """Quantize a value into bins that widen away from 0, keeping cardinality low at any range."""
    scale = 20 * step
    return sinh(round_to_step(soft_log_scale(value, scale), step) / scale) * scale


def log_magnitude(col_name: str, step: float) -> Column:
    """Return ``log1p`` of a column's absolute value, rounded to a multiple of ``step``."""
    return round_to_step(log1p(F.abs(col(col_name).cast("double"))), step)


def add_prior_examples(
    examples: DataFrame, num_features: int, labels: Sequence[float]
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight``, and append a zero-vector example per label."""
    priors = examples.sparkSession.range(0, 1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)),
        explode(lit([*labels])),
        lit(1.0),
    )
    return examples.select("features", "label", "weight").union(priors)
