"""Count byte-level BPE tokens with merges vectorised across pre-tokens.

The pre-tokens of a batch are concatenated into one symbol array. Each iteration merges the
lowest-ranked pair of every pre-token in a few array operations. The symbols that remain when no
merge applies are the tokens.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from duebook.llm.batches import (
    map_texts,
    lengths_to_offsets,
    get_offsets,
    offsets_to_row_indices,
    row_sums,
    broadcast_model,
)
from duebook.llm.pretokens import ChunkCache, build_byte_alphabet, split_into_chunks
from duebook.llm.words import flag_run_starts

TOKEN_LIMIT = 512

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    limit: int = TOKEN_LIMIT,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, then ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts match the tokenizers library: no special tokens are added, and a special token that
    appears literally in a text counts as one token. Equal-rank pairs merge leftmost first.

    Null texts are treated as empty and have no tokens. Long texts are not truncated. Duplicate rows
    are preserved, empty input yields empty output, and only ``text`` affects the counts.
    """
    broadcast_table = broadcast_model(docs, MergeTable(tokenizer_path))
    result_schema = "n_bytes bigint, n_tokens bigint, over_limit boolean"
    return map_texts(
        docs, lambda: TokenCounter(broadcast_table.value, limit), result_schema, keep
    )


class MergeTable:
    """The merge rules of a byte-level BPE tokenizer, stored as lookup arrays."""

    def __init__(self, tokenizer_path: str | Path) -> None:
        config = json.loads(Path(tokenizer_path).read_text("utf-8"))
        _validate_tokenizer(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.specials = [token["content"] for token in config["added_tokens"]]
        alphabet = build_byte_alphabet()
        self._symbols = np.zeros(ord(max(alphabet)) + 1, np.int64)
        self._symbols[[ord(char) for char in alphabet]] = [
            vocab[char] for char in alphabet
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        # Append a sentinel greater than any pair so that searchsorted always stays in bounds.
        self._pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self._ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)

    def surviving_symbols(self, pretokens: Sequence[str]) -> np.ndarray:
        """Return the token count of each pre-token, which must use one character per byte."""
        symbols = self._symbols[
            np.frombuffer("".join(pretokens).encode("utf-16-le"), "<u2")
        ]
        pretoken_ids = offsets_to_row_indices(
            lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        )
        ranks = self._rank_pairs(symbols, pretoken_ids, np.arange(len(symbols)))
        counts = np.zeros(len(pretokens), np.int64)
        while len(symbols):
            starts = np.flatnonzero(flag_run_starts(pretoken_ids))
            lengths = np.diff(starts, append=len(pretoken_ids))
            counts[pretoken_ids[starts]] = lengths
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep_mask = min_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            pretoken_ids = pretoken_ids[keep_mask]
            ranks = ranks[keep_mask]
            new_positions = np.cumsum(keep_mask)[merge_positions] - 1
            stale_positions = np.concatenate(
                [new_positions, new_positions[new_positions > 0] - 1]
            )
            ranks[stale_positions] = self._rank_pairs(
                symbols, pretoken_ids, stale_positions
            )
        return counts

    def _rank_pairs(
        self, symbols: np.ndarray, pretoken_ids: np.ndarray, left_positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each of the given positions."""
        right_positions = np.minimum(left_positions + 1, len(symbols) - 1)
        pairs = symbols[left_positions] << 32 | symbols[right_positions]
        table_indices = np.searchsorted(self._pairs, pairs)
        is_pair = (left_positions < right_positions) & (
            pretoken_ids[left_positions] == pretoken_ids[right_positions]
        )
        return np.where(
            is_pair & (self._pairs[table_indices] == pairs),
            self._ranks[table_indices],
            _NO_MERGE,
        )


class TokenCounter:
    """Computes byte sizes, token counts and over-limit flags for an array of texts."""

    def __init__(self, table: MergeTable, limit: int = TOKEN_LIMIT) -> None:
        self._table = table
        self._limit = limit
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._chunk_counts = ChunkCache(self._count_chunks, pa.int64())
        longest_first = sorted(table.specials, key=len, reverse=True)
        self._special = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        segments = pc.split_pattern_regex(texts, self._special)
        chunks, chunk_offsets = split_into_chunks(segments.flatten())
        segment_offsets = get_offsets(segments)
        non_special_counts = row_sums(
            self._chunk_counts(chunks).to_numpy(), chunk_offsets[segment_offsets]
        )
        token_counts = non_special_counts + np.diff(segment_offsets) - 1
        return [np.diff(get_offsets(texts)), token_counts, token_counts > self._limit]

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        pretokens, offsets = [], [0]
        for chunk in chunks:
            pretokens += [
                pretoken for pretoken, _ in self._splitter.pre_tokenize_str(chunk)
            ]
            offsets.append(len(pretokens))
        return pa.array(
            row_sums(self._table.surviving_symbols(pretokens), np.array(offsets))
        )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping pairs, as in ``aaaa``, giving priority to the leftmost."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(flag_run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        model["type"] != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "ignore_merges", "continuing_subword_prefix")),
        model.get("end_of_word_suffix"),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by array merging"
        )
