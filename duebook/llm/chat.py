"""Render conversations for training, with a loss mask over the assistant's tokens.

Each conversation is rendered in full and encoded once. The character spans of its turns are then
matched to token offsets by binary search. The template markers are special tokens, so no token
crosses a turn boundary and the mask is exact.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from duebook.llm.batches import broadcast_model
from duebook.llm.corpus import text_or_empty
from duebook.operators.slices import SliceBoundaries

Turn = tuple[str, str]

MAX_PART_CHARS = 1_000_000

_TURN_SORT_COLUMNS = ("lacks_turn", "turn", "role", "text")
_RESULT_SCHEMA = "part bigint, n_turns bigint, formatted string, token_ids array<int>, loss_mask array<boolean>"
_BATCH_CHARS = 500_000


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn: ``<turn>role<text>content</turn>``, then a newline."""

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"


class ChatFormat:
    """A chat template and tokenizer that convert turns to text and tokens, and back.

    Roles and texts are escaped so that their content cannot be mistaken for a marker: backslashes
    are doubled, and a backslash is inserted after the first character of every marker or special
    token.

    The loss mask covers the texts of the ``trained_roles`` and, with ``train_on_end``, their end
    markers.
    """

    def __init__(
        self,
        tokenizer_json: str | Path,
        template: ChatTemplate = ChatTemplate(),
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = False,
    ) -> None:
        self._template = template
        self._trained_roles = frozenset(trained_roles)
        self._train_on_end = train_on_end
        self._tokenizer = Tokenizer.from_file(str(tokenizer_json))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        markers = (template.start, template.body, template.end)
        self._tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in markers]
        )
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(len(token) < 2 or "\\" in token for token in special_tokens):
            raise ValueError("Markers need at least two characters, and no backslash")
        escape_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._to_escape = re.compile("|".join([r"\\", *escape_patterns]))
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)) + "\n", re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the rendered text and the start and end offsets of each loss span, in order."""
        rendered, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self._template.start}{self._escape(role)}{self._template.body}"
            body = self._escape(text)
            if role in self._trained_roles:
                span_length = len(body) + self._train_on_end * len(self._template.end)
                spans.append((offset + len(header), offset + len(header) + span_length))
            rendered.append(f"{header}{body}{self._template.end}\n")
            offset += len(rendered[-1])
        return "".join(rendered), np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, its token ids and their loss mask."""
        formatted, spans = self.render(turns)
        encoding = self._tokenizer.encode(formatted, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        mask_starts = np.searchsorted(ends, spans[:, 0], side="right")
        mask_ends = np.searchsorted(starts, spans[:, 1], side="left")
        mask = np.zeros(len(starts), bool)
        for start, end in zip(mask_starts, mask_ends):
            mask[start:end] = True
        return formatted, np.array(encoding.ids, np.int32), mask

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into ``(role, text)`` turns."""
        return [
            (_unescape(role), _unescape(text))
            for role, text in self._turn.findall(formatted)
        ]

    def trained_text(self, token_ids: Sequence[int], loss_mask: Sequence[bool]) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        trained_ids = np.asarray(token_ids)[np.asarray(loss_mask, bool)].tolist()
        return _unescape(self._tokenizer.decode(trained_ids, skip_special_tokens=False))

    def _escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, max_part_chars: int = MAX_PART_CHARS
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns one row per conversation, with ``conv_id``, ``part``, ``n_turns``, ``formatted``,
    ``token_ids`` and ``loss_mask``. A conversation with more than ``max_part_chars`` characters, or
    too many turns for one task, is split at turn boundaries into rows with increasing ``part``
    numbers. Turns are never truncated or dropped.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null id
    form one conversation. Ties are broken by role and text, and duplicate rows become repeated
    turns. Empty input returns no rows, and other columns are ignored.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sliced_df = SliceBoundaries(
        cleaned_df, cleaned_df.count(), ["conv_id"], ["lacks_turn", "turn"]
    ).all_rows("slice")
    sorted_df = sliced_df.repartition("conv_id", "slice").sortWithinPartitions(
        "conv_id", "slice", *_TURN_SORT_COLUMNS
    )
    schema = StructType(
        [cleaned_df.schema["conv_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    format_broadcast = broadcast_model(turns_df, chat_format)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, buffered_chars = [], 0
        for conv_id, part, part_turns in _iter_conversation_parts(
            batches, max_part_chars
        ):
            formatted, token_ids, loss_mask = format_broadcast.value.encode(part_turns)
            examples.append(
                (conv_id, part, len(part_turns), formatted, token_ids, loss_mask)
            )
            buffered_chars += len(formatted)
            if buffered_chars > _BATCH_CHARS:
                yield pa.record_batch(list(zip(*examples)), schema=arrow_schema)
                examples, buffered_chars = [], 0
        if examples:
            yield pa.record_batch(list(zip(*examples)), schema=arrow_schema)

    return sorted_df.select("conv_id", "slice", "role", "text").mapInArrow(
        format_batches, schema
    )


def _iter_conversation_parts(
    batches: Iterator[pa.RecordBatch], max_chars: int
) -> Iterator[tuple[object, int, list[Turn]]]:
    """Group sorted turns by conversation, splitting oversized ones into numbered parts."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for (conv_id, slice_number), turns in groupby(rows, key=lambda row: row[:2]):
        part = (slice_number or 0) << 32
        part_turns = []
        part_chars = 0
        for _, _, role, text in turns:
            turn_chars = len(role) + len(text) + 1
            if part_turns and part_chars + turn_chars > max_chars:
                yield conv_id, part, part_turns
                part, part_turns, part_chars = part + 1, [], 0
            part_turns.append((role, text))
            part_chars += turn_chars
        yield conv_id, part, part_turns


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)
