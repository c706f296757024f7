"""Schemas, readers and document keys for the corpus tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from duebook.operators.salting import find_hot_keys, lookup
from duebook.schemas import to_ddl
from duebook.sources.folders import Folder

DOCUMENT_FIELDS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
TABLE_SCHEMAS = {
    "documents": DOCUMENT_FIELDS,
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# The minimum size of the input splits that Spark divides files into.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small for one split per core."""
    documents = read_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, f"{folder}/documents.parquet").size()
    return (
        documents.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else documents
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite key from the id and a text hash, since ids may be null or duplicated.

    The key is never null. It sorts by id, with null ids last.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def join_by_document(
    df: DataFrame, summary_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows to a summary on the ``doc`` key, detecting hot keys to salt from the id alone."""
    df, summary_df = (
        side.withColumn("_id", xxhash64("doc.doc_id")) for side in (df, summary_df)
    )
    return lookup(df, summary_df, ["_id", "doc"], how, find_hot_keys(df, "_id")).drop(
        "_id"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``folds``; a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
