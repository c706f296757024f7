"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus
tables. All stages but the last return the ``documents`` schema; extra columns are pruned without
being read. Empty input produces empty output, and long texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from duebook.llm.byte_bpe import encode_and_decode
from duebook.llm.corpus import (
    DOCUMENT_FIELDS,
    read_documents,
    read_table,
    text_or_empty,
    get_tokenizer_path,
)
from duebook.llm.decontamination import find_leaks
from duebook.llm.jaccard_join import drop_near_duplicates
from duebook.llm.language import identify_languages, train_dictionaries
from duebook.llm.line_dedup import deduplicate_lines
from duebook.llm.queries import ENCODING_RANKS
from duebook.session import build_session
from duebook.sources.scratch import delete_materialized, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on the labelled documents and drop documents with no clear prediction.

    Null texts, empty texts and ties between languages are dropped, as is every document if none
    is labelled. A null ``lang`` is filled with the prediction. Other nulls and duplicate rows
    pass through.
    """
    identified_df = identify_languages(
        docs, train_dictionaries(docs), keep=list(DOCUMENT_FIELDS)
    )
    accepted_df = identified_df.filter(~col("rejected"))
    return accepted_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_FIELDS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left blank as a result.

    Documents are ordered by ascending id, nulls last. ``n_chars`` is recomputed when the text
    changes. Null and empty texts pass through, and duplicate rows are transformed identically.
    """
    deduped_df = deduplicate_lines(docs, keep=list(DOCUMENT_FIELDS))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_FIELDS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of near duplicates.

    Duplicate rows are reduced to one. Documents with no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_FIELDS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Nulls, empty texts and uncontaminated duplicate rows pass through.
    """
    leaks_df = find_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), keep=list(DOCUMENT_FIELDS)
    )
    return leaks_df.filter(size("leaks") == 0).select(*DOCUMENT_FIELDS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    All rows are kept, including duplicates. A null text is encoded as an empty string.
    """
    encoded_df = encode_and_decode(
        docs, get_tokenizer_path(ENCODING_RANKS), keep=list(DOCUMENT_FIELDS)
    )
    return encoded_df.select(
        *DOCUMENT_FIELDS,
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            delete_materialized(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
