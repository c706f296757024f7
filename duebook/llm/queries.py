"""Corpus jobs. Each takes a Spark session and the directory containing the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from duebook.llm.byte_bpe import encode_and_decode
from duebook.llm.corpus import in_fold, read_documents, read_table, get_tokenizer_path
from duebook.llm.decontamination import find_leaks
from duebook.llm.jaccard_join import jaccard_components
from duebook.llm.language import identify_languages, train_dictionaries
from duebook.llm.line_dedup import deduplicate_lines
from duebook.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from duebook.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from duebook.llm.token_counts import count_tokens
from duebook.llm.trigrams import build_index
from duebook.operators.salting import lookup
from duebook.sources.scratch import materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", in_fold(1, folds=3))
    dictionaries = train_dictionaries(docs.filter(~col("held_out")))
    return identify_languages(docs, dictionaries, keep=("doc_id", "held_out"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the quality rules, materialize the results and apply the standard policy."""
    rule_results = materialize(evaluate_rules(read_documents(spark, sf_dir)))
    return apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each quality rule rejects, and what removing the rule would recover."""
    return compute_rule_ablations(evaluate_rules(read_documents(spark, sf_dir)))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where."""
    doc_leaks = find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        zeroifnull(array_max("leaks.coverage")).alias("leaked_coverage"),
        "leaks",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return deduplicate_lines(read_documents(spark, sf_dir))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components at a word-shingle Jaccard threshold of 0.75."""
    return jaccard_components(read_documents(spark, sf_dir))


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context limit."""
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, sf_dir), tokenizer_path)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a model trained on positive labels, holding out one of five folds."""
    features = materialize(extract_text_features(read_documents(spark, sf_dir)))
    held_out = in_fold(0, folds=5)
    positive_ids = (
        read_table(spark, sf_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )
    unlabelled = features.filter(~held_out)
    positives = materialize(
        lookup(unlabelled, positive_ids.distinct(), "doc_id", "left_semi")
    )
    model = fit_quality_model(positives, unlabelled)
    features_with_split = features.withColumn("held_out", held_out)
    return score_quality(features_with_split, model, keep=("doc_id", "held_out"))


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    ranks_path = get_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    return encode_and_decode(
        read_documents(spark, sf_dir), ranks_path, packed=True
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secrets(secrets: Column) -> Column:
    def format_secret(secret: Column) -> Column:
        return concat_ws(":", secret["kind"], secret["start"], secret["end"])

    return concat_ws(",", transform(secrets, format_secret))
