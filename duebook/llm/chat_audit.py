"""Parse and decode formatted conversations to verify what a model will see and be trained on."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.batches import broadcast_model
from duebook.llm.chat import ChatFormat
from duebook.operators.spread import broadcast_if_small
from duebook.sources.scratch import materialize, materialize_and_count

_RESULT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
_BATCH_ROWS = 1000


def audit_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Summarise each conversation returned by :func:`~duebook.llm.chat.format_conversations`.

    ``n_turns`` and ``turns_sha256`` come from parsing the text; the digest covers the role and the
    text of each turn, each followed by a newline. ``loss_chars`` and ``loss_sha256`` come from
    decoding the tokens selected by the loss mask.

    Only multi-part conversations are shuffled. Digests must be computed in order, so the parts of
    a conversation stream through a single task, which holds only a few in memory at a time.
    """
    materialized_df = materialize(formatted_df)
    part_counts = materialized_df.groupBy(col("conv_id").alias("long_id")).count()
    multipart_ids = broadcast_if_small(
        *materialize_and_count(part_counts.where(col("count") > 1))
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_part_df, multipart_df = (
        materialized_df.join(multipart_ids, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    sorted_parts_df = multipart_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = StructType(
        [materialized_df.schema["conv_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    format_broadcast = broadcast_model(formatted_df, chat_format)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
        summaries = (
            (conv_id, *_summarise_conversation(parts, format_broadcast.value))
            for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"].as_py())
        )
        while summary_batch := list(islice(summaries, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*summary_batch)), schema=arrow_schema)

    return single_part_df.mapInArrow(audit_batches, schema).unionByName(
        sorted_parts_df.mapInArrow(audit_batches, schema)
    )


def _summarise_conversation(
    parts: Iterable[pa.StructScalar], chat_format: ChatFormat
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = loss_tokens = 0
    for part in parts:
        formatted = part["formatted"].as_py()
        ids = part["token_ids"].values.to_numpy()
        mask = part["loss_mask"].values.to_numpy(zero_copy_only=False)
        for role, text in chat_format.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = chat_format.trained_text(ids, mask)
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_tokens += len(ids)
        loss_tokens += int(mask.sum())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
        loss_tokens,
    )
