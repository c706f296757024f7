"""Byte-level BPE encoding and decoding with a ranks file in tiktoken format.

The ranks are converted to a ``tokenizers`` BPE model, which maps every byte to one printable
character. Decoding reverses that mapping and concatenates all bytes before interpreting them as
UTF-8, so characters split across several tokens are restored intact.
"""

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from duebook.llm.batches import (
    BatchTransform,
    get_byte_buffer,
    build_binary_array,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    get_offsets,
    broadcast_model,
)
from duebook.llm.pretokens import (
    SPLIT_PATTERN,
    ChunkCache,
    build_byte_alphabet,
    split_into_chunks,
)

_TOKEN_TYPE = pa.struct({"id": pa.int32(), "start": pa.int32(), "end": pa.int32()})
_OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"


def encode_texts(
    docs: DataFrame, ranks_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, then ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are in code points and ends are exclusive; a token that holds only part of a character
    spans the whole character. There are no special tokens, and the leftmost pair wins merge ties.

    A null text is treated as empty and has no tokens. Long texts are not truncated. Duplicate rows
    each get a result, empty input returns no rows, and only ``text`` affects the encoding.
    """
    vocab_broadcast = broadcast_model(docs, Vocabulary(ranks_file))
    return map_texts(
        docs,
        lambda: Encoder(vocab_broadcast.value),
        f"token_ids array<int>, {_OFFSETS_SCHEMA}",
        keep,
    )


def decode_tokens(
    encoded_df: DataFrame, ranks_file: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, returning the ``keep`` columns, the ``decoded`` bytes and ``text``.

    If the ids begin or end inside a character, the bytes are exact and the text contains U+FFFD.
    A null list is treated as empty. A null or out-of-vocabulary id raises an error.
    """
    vocab_broadcast = broadcast_model(encoded_df, Vocabulary(ranks_file))

    def make_transform() -> BatchTransform:
        return lambda ids: [vocab_broadcast.value.decode(ids)]

    decoded_df = map_texts(
        encoded_df, make_transform, "decoded binary", keep, source="token_ids"
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def encode_and_decode(
    docs: DataFrame,
    ranks_file: str | Path,
    packed: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode as in :func:`encode_texts` and add the round-trip ``decoded`` bytes in the same pass.

    With ``packed``, the ids are a single binary value of little-endian 32-bit integers, the layout
    that trainers memory-map.
    """
    vocab_broadcast = broadcast_model(docs, Vocabulary(ranks_file))

    def make_transform() -> BatchTransform:
        encoder = Encoder(vocab_broadcast.value)

        def transform(texts: pa.Array) -> list[pa.Array]:
            ids, starts, ends = encoder(texts)
            return [
                _pack_token_ids(ids) if packed else ids,
                starts,
                ends,
                vocab_broadcast.value.decode(ids),
            ]

        return transform

    result_ddl = f"token_ids {'binary' if packed else 'array<int>'}, {_OFFSETS_SCHEMA}, decoded binary"
    return map_texts(docs, make_transform, result_ddl, keep)


class Vocabulary:
    """A tokenizer built from a ranks file, with a lookup table from token id to bytes."""

    def __init__(self, ranks_file: str | Path) -> None:
        byte_to_char = dict(enumerate(build_byte_alphabet()))
        entries = map(bytes.split, Path(ranks_file).read_bytes().strip().splitlines())
        token_to_id = {
            base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
            for token, rank in entries
        }
        # Each merge takes the rank of the token it produces.
        merges = [
            (token[:i], token[i:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for i in range(1, len(token))
            if token[:i] in token_to_id and token[i:] in token_to_id
        ]
        self.tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        char_to_byte = {
            ord(character): byte for byte, character in byte_to_char.items()
        }
        id_to_bytes = {
            rank: token.translate(char_to_byte).encode("latin-1")
            for token, rank in token_to_id.items()
        }
        self._bytes = pa.array(
            [id_to_bytes.get(rank) for rank in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        token_bytes = self._bytes.take(ids.flatten())
        if token_bytes.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        return build_binary_array(
            get_byte_buffer(token_bytes),
            get_offsets(token_bytes)[get_offsets(ids)],
            pa.binary(),
        )


class Encoder:
    """Encodes an array of texts as lists of token ids, start offsets and end offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = vocabulary.tokenizer
        self._chunk_tokens = ChunkCache(self._encode_chunks, pa.list_(_TOKEN_TYPE))

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        chunks, chunk_offsets = split_into_chunks(texts)
        tokens = self._chunk_tokens(chunks)
        token_offsets = get_offsets(tokens)
        ids, starts, ends = (field.to_numpy() for field in tokens.flatten().flatten())
        # The tokenizer's offsets are relative to the chunk; make them relative to the text.
        char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        chunk_starts = char_offsets[:-1] - np.repeat(
            char_offsets[chunk_offsets[:-1]], np.diff(chunk_offsets)
        )
        shift = np.repeat(chunk_starts.astype(np.int32), np.diff(token_offsets))
        row_offsets = token_offsets[chunk_offsets]
        return [
            build_list_array(values, row_offsets)
            for values in (ids, starts + shift, ends + shift)
        ]

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
        fields = [np.array(encoding.ids, np.int32), spans[0::2], spans[1::2]]
        token_offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return build_list_array(
            pa.StructArray.from_arrays(fields, type=_TOKEN_TYPE), token_offsets
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return build_binary_array(data, 4 * get_offsets(ids), pa.binary())
