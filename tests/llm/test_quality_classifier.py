import numpy as np
import pytest
from pyspark.sql.functions import col, when

from duebook.llm.corpus import in_fold, read_table
from duebook.llm.quality_classifier import (
    estimate_class_prior,
    fit_quality_model,
    non_negative_risk,
    score_quality,
    extract_text_features,
)
from duebook.llm.queries import quality_scores
from duebook.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on positive examples and an unlabelled set with 30% corrupted texts."""
    positive_texts = [generate_text(seed, 60) for seed in range(1000)]
    unlabelled_texts = [
        generate_text(n, 60).replace(" ", "$$$ " if n % 10 < 3 else " ")
        for n in range(1000, 2000)
    ]
    feature_dfs = (
        materialize(extract_text_features(make_documents_df(spark, texts)))
        for texts in (positive_texts, unlabelled_texts)
    )
    return fit_quality_model(*feature_dfs, max_examples=500)


@pytest.fixture(scope="module")
def sample_scores(spark, sample):
    return materialize(quality_scores(spark, sample))


def test_classifies_held_out_documents_accurately(spark, sample, sample_scores):
    held_out_df = sample_scores.filter("held_out").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    for label in (0, 1):
        predictions = collect_sorted_rows(
            held_out_df.filter(col("quality") == label), "predicted"
        )
        assert predictions.count((label,)) >= 0.9 * len(predictions) > 0
    assert sample_scores.count() == 1000
    assert sample_scores.filter("predicted != int(score >= 0.3)").isEmpty()


def test_training_ignores_held_out_and_negative_labels(
    spark, sample, sample_scores, tmp_path
):
    read_table(spark, sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    quality = col("quality")
    altered_quality = when(in_fold(0, folds=5), 1 - quality).when(quality == 1, 1)
    labels_df = read_table(spark, sample, "labels").withColumn(
        "quality", altered_quality
    )
    labels_df.union(labels_df).write.parquet(f"{tmp_path}/labels.parquet")
    actual, expected = (
        np.array(collect_sorted_rows(scores_df, "doc_id", "score"))
        for scores_df in (quality_scores(spark, str(tmp_path)), sample_scores)
    )
    assert actual == pytest.approx(expected)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.06)
    unseen_df = make_documents_df(
        spark, [generate_text(5000, 60), generate_text(5001, 60).replace(" ", "$$$ ")]
    )
    assert collect_sorted_rows(
        score_quality(extract_text_features(unseen_df), model), "doc_id", "predicted"
    ) == [
        (0, 1),
        (1, 0),
    ]


def test_prior_is_unlabelled_to_positive_ratio_above_negative_scores():
    positives = np.array([0, 0, 5000, 5000])
    unlabelled = np.array([3000, 1000, 3000, 3000])
    assert estimate_class_prior(positives, unlabelled) == pytest.approx(0.6)


def test_gradient_reverses_when_negative_class_risk_is_below_zero():
    gradient_fn = non_negative_risk(prior=0.8)
    positive_grad, unlabelled_grad = gradient_fn(np.array([0.0]), np.array([0.0]))
    assert (positive_grad[0], unlabelled_grad[0]) == pytest.approx((-0.4, 0.25))
    positive_grad, unlabelled_grad = gradient_fn(np.array([3.0]), np.array([-3.0]))
    assert positive_grad[0] > 0 > unlabelled_grad[0]


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 400_000)]] * 2
    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "features", "score"
    )
    features_df = add_conflicting_columns(
        extract_text_features(docs_df, keep=["text", "features"]), "score"
    )
    scored_rows = collect_sorted_rows(
        score_quality(features_df, model, keep=["text", "score"])
    )
    assert len(scored_rows) == len(rows) and scored_rows[::2] == scored_rows[1::2]
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    assert scored_rows[0][1] == scored_rows[2][1]


def test_score_is_half_without_training_examples_and_threshold_is_inclusive(spark):
    non_empty_df, empty_df = (
        extract_text_features(make_documents_df(spark, texts))
        for texts in (["text"], [])
    )
    model = fit_quality_model(empty_df, non_empty_df)
    assert collect_sorted_rows(score_quality(non_empty_df, model, threshold=0.5)) == [
        (0, 0.5, 1)
    ]
    assert (
        collect_sorted_rows(
            score_quality(empty_df, fit_quality_model(non_empty_df, empty_df))
        )
        == []
    )
