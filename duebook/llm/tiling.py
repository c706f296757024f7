"""Greedy string tiling with Karp-Rabin rolling hashes (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from duebook.llm.batches import lengths_to_offsets
from duebook.llm.words import HASH_BASE

_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A run of words common to both texts, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


def find_greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two arrays of word hashes with common runs, taking the longest remaining match first.

    Tiles never overlap and are at least ``min_match`` words long. Ties are broken by the earliest
    position in the item, then by the earliest position in the document.
    """
    item_state = _TilingState(item_words)
    doc_state = _TilingState(doc_words)
    tiles = []
    length = _find_longest_match_length(
        item_state, doc_state, min_match, min(len(item_words), len(doc_words))
    )
    while length:
        item_starts, item_hashes = item_state.free_windows(length)
        doc_starts, doc_hashes = doc_state.free_windows(length)
        has_match = _isin_hashes(doc_hashes, item_hashes)
        doc_starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            doc_starts[has_match].tolist(), doc_hashes[has_match].tolist()
        ):
            doc_starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            while doc_starts_by_hash[window_hash] and item_state.is_free(start, length):
                doc_start = doc_starts_by_hash[window_hash].popleft()
                if doc_state.is_free(doc_start, length):
                    item_state.mark(start, length)
                    doc_state.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
        length = _find_longest_match_length(
            item_state, doc_state, min_match, length - 1
        )
    return tiles


class _TilingState:
    """Prefix hashes of one text, and a mask of the words already covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self._running = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full(len(words), HASH_BASE)), out=self._running[1:]
        )
        self._rescale = np.cumprod(np.full(len(words), _INVERSE_BASE))
        self._marked = np.zeros(len(words), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all uncovered windows of the given length."""
        marked_prefix_sums = lengths_to_offsets(self._marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        window_sums = self._running[starts + length] - self._running[starts]
        return starts, window_sums * self._rescale[starts]

    def free_words(self) -> int:
        return len(self._marked) - np.count_nonzero(self._marked)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is uncovered.

        Earlier tiles are at least as long, so any overlapping tile covers one of its endpoints.
        """
        return not (self._marked[start] or self._marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True


def _find_longest_match_length(
    item_state: _TilingState, doc_state: _TilingState, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest uncovered match, returning 0 if there is none."""
    best_length = 0
    max_length = min(max_length, int(item_state.free_words()))
    while min_length <= max_length:
        length = (min_length + max_length) // 2
        if _isin_hashes(
            doc_state.free_windows(length)[1], item_state.free_windows(length)[1]
        ).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
    return best_length


def _isin_hashes(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    if not len(lookup_hashes):
        return np.zeros(len(hashes), bool)
    sorted_hashes = np.sort(lookup_hashes)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )
