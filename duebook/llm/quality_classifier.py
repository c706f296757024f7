"""Positive-unlabelled (PU) text quality classifier, trained without negative examples.

Unlabelled web text is a mixture of positives (good texts) and negatives. Given the class prior, the
loss on the negatives is the loss on the mixture minus the positives' contribution. Training
minimises this unbiased risk with a non-negativity correction (Kiryo et al., 2017). The prior is
estimated from the score range where the ratio of positive to unlabelled density is highest
(Garg et al., 2021).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from duebook.llm.batches import (
    get_byte_buffer,
    build_list_array,
    map_texts,
    get_offsets,
    offsets_to_row_indices,
)
from duebook.llm.words import sort_and_deduplicate, hash_windows, hash_words

MAX_EXAMPLES = 20_000
QUALITY_THRESHOLD = 0.3

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#*$%&^~=+@",
    b"|<>[]{}/\\_",
)
N_FEATURES = len(_BYTE_CLASSES) + 5

_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
# Knots of the piecewise linear curves, in standard deviations from the mean of the positives.
_KNOTS = np.array([-8, -5, -3, -1.5, 0, 1.5, 3, 5, 8])
_SCORE_BINS = 1000
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4

# Returns the gradients of a risk with respect to the positive and the unlabelled logits.
_RiskGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with one piecewise linear curve per feature."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds identically regardless of a row's position in its batch.
        return _sigmoid(
            (
                _build_design_matrix(features, self.centre, self.spread) * self.weights
            ).sum(axis=1)
        )


def extract_text_features(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and its ``features``, computed from its text alone.

    The features are language-independent measures of byte composition, length and repetition. Null
    texts are treated as empty, and long texts are not truncated. Materialize the result, because
    fitting reads it several times.
    """
    return map_texts(docs, lambda: _compute_features, "features array<float>", keep)


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on the ``features`` of positive examples and of unlabelled corpus texts.

    The weights are fitted on at most ``max_examples`` rows of each input, sampled by a hash of all
    columns. ``prior``, the fraction of good texts in the corpus, is estimated from all rows unless
    provided. If either input is empty, training is skipped and every score is 0.5.
    """
    positive_sample, unlabelled_sample = (
        _sample_features(df, max_examples) for df in (positives, unlabelled)
    )
    if not len(positive_sample) or not len(unlabelled_sample):
        weights = np.zeros(N_FEATURES * (len(_KNOTS) - 1) + 1)
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights, 0.5)
    mean = positive_sample.mean(axis=0)
    std = positive_sample.std(axis=0) + 0.005
    design_matrices = [
        _build_design_matrix(sample, mean, std)
        for sample in (positive_sample, unlabelled_sample)
    ]
    if prior is None:
        ranker = _fit_cross_fitted_ranker(positive_sample, unlabelled_sample, mean, std)
        prior = estimate_class_prior(
            *(_compute_score_histogram(df, ranker) for df in (positives, unlabelled))
        )
    return QualityModel(
        mean,
        std,
        _minimise_with_adam(non_negative_risk(prior), *design_matrices),
        prior,
    )


def score_quality(
    features: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, a ``score`` in [0, 1] and ``predicted`` (1 for good).

    The threshold is inclusive. Null and empty texts are scored like any other. Duplicate rows are
    preserved, empty input yields empty output, and other columns do not affect the score.
    """

    def score_batch(batch_features: pa.Array) -> list[np.ndarray]:
        scores = model.scores(_to_feature_matrix(batch_features))
        return [scores, (scores >= threshold).astype(np.int32)]

    return map_texts(
        features, lambda: score_batch, "score double, predicted int", keep, "features"
    )


def estimate_class_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from two histograms of a score that ranks positives high.

    Above any score threshold, the ratio of unlabelled to positive tail mass is at least the prior.
    The estimate is that ratio at the threshold that minimises its upper confidence bound.
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def non_negative_risk(prior: float) -> _RiskGradient:
    """Return the gradient function of ``prior * positive_loss + max(0, negative_loss)``.

    Both terms use the sigmoid loss. An estimated ``negative_loss`` below zero indicates
    overfitting, so the update performs gradient ascent on that term instead.
    """

    def compute_gradients(
        positive_logits: np.ndarray, unlabelled_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_scores = _sigmoid(positive_logits)
        unlabelled_scores = _sigmoid(unlabelled_logits)
        positive_grad = (
            prior * positive_scores * (1 - positive_scores) / len(positive_scores)
        )
        unlabelled_grad = (
            unlabelled_scores * (1 - unlabelled_scores) / len(unlabelled_scores)
        )
        if unlabelled_scores.mean() - prior * positive_scores.mean() < 0:
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return compute_gradients


def _fit_cross_fitted_ranker(
    good: np.ndarray, mixed: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a ranker that scores positives (``good``) above unlabelled examples (``mixed``).

    Uses two-fold cross-fitting: each fold is scored by the model trained on the other fold.
    """

    def assign_folds(features: np.ndarray) -> np.ndarray:
        return features.astype(np.float32).view(np.uint32).sum(axis=1) % 2

    def fit_fold(fold: int) -> QualityModel:
        design_matrices = (
            _build_design_matrix(sample[assign_folds(sample) == fold], mean, std)
            for sample in (good, mixed)
        )
        return QualityModel(
            mean,
            std,
            _minimise_with_adam(_logistic_risk_gradient, *design_matrices),
            0.5,
        )

    even_model, odd_model = fit_fold(0), fit_fold(1)
    return lambda features: np.where(
        assign_folds(features), even_model.scores(features), odd_model.scores(features)
    )


def _logistic_risk_gradient(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for positive (``good``) vs. unlabelled (``mixed``) logits."""
    return (_sigmoid(good) - 1) / len(good), _sigmoid(mixed) / len(mixed)


def _minimise_with_adam(
    risk_gradient: _RiskGradient, good: np.ndarray, mixed: np.ndarray
) -> np.ndarray:
    """Minimise the risk with full-batch Adam, which keeps the result deterministic."""
    weights, first_moment, second_moment = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, _TRAINING_STEPS + 1):
        positive_grad, unlabelled_grad = risk_gradient(good @ weights, mixed @ weights)
        gradient = (
            positive_grad @ good + unlabelled_grad @ mixed + _WEIGHT_DECAY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
    return weights


def _sample_features(df: DataFrame, sample_size: int) -> np.ndarray:
    """Collect a hash-based sample, prefiltering so that tasks emit few extra rows in total."""
    sample_key = pmod(xxhash64(*df.columns), 1 << 53) / (1 << 53)
    prefiltered = df.filter(sample_key * df.count() < 1.2 * sample_size + 100)
    sample = (
        prefiltered.orderBy(sample_key).limit(sample_size).select("features").toArrow()
    )
    return _to_feature_matrix(sample["features"].combine_chunks())


def _compute_score_histogram(
    df: DataFrame, ranker: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    def assign_bins(features: pa.Array) -> list[np.ndarray]:
        return [(ranker(_to_feature_matrix(features)) * _SCORE_BINS).astype(np.int32)]

    bins = map_texts(df, lambda: assign_bins, "bin int", (), "features").groupBy("bin")
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_index, count in bins.count().collect():
        counts[bin_index] = count
    return counts


def _compute_features(texts: pa.Array) -> list[pa.Array]:
    offsets = get_offsets(texts)
    sizes = np.diff(offsets)
    byte_counts = np.bincount(
        offsets_to_row_indices(offsets) << 8 | get_byte_buffer(texts),
        None,
        256 * len(texts),
    )
    words = hash_words(pc.ascii_lower(texts))
    trigrams = hash_windows(words, 3)
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [len(compressor.compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    # Additive smoothing prevents extreme ratios for very short texts.
    features = np.column_stack(
        [
            byte_counts.reshape(-1, 256) @ _BYTE_CLASS_MATRIX / (sizes[:, None] + 20),
            np.log1p(words.lengths()),
            np.log((sizes + 30) / (words.lengths() + 5)),
            (sort_and_deduplicate(words).lengths() + 5) / (words.lengths() + 5),
            (sort_and_deduplicate(trigrams).lengths() + 5) / (trigrams.lengths() + 5),
            (compressed_sizes + 20) / (sizes + 40),
        ]
    )
    return [
        build_list_array(
            features.astype(np.float32).ravel(), np.arange(len(texts) + 1) * N_FEATURES
        )
    ]


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Expand each feature into a piecewise linear basis, zero at the mean, and add an intercept."""
    z_scores = ((features - mean) / std)[:, :, None]
    lower, upper = _KNOTS[:-1], _KNOTS[1:]
    basis = (np.clip(z_scores, lower, upper) - np.clip(0, lower, upper)) / (
        upper - lower
    )
    return np.column_stack(
        [basis.reshape(-1, N_FEATURES * len(lower)), np.ones(len(features))]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().astype(float).reshape(-1, N_FEATURES)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
