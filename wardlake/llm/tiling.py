"""Greedy string tiling of one benchmark item against one document, with running Karp-Rabin matching."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardlake.llm.tokens import RollingHash


class Tile(NamedTuple):
    """A contiguous span of tokens shared by the item and the document."""

    item_start: int
    document_start: int
    length: int


class _TokenSequence:
    """A token sequence in which tokens already covered by a tile are marked."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every window of ``length`` unmarked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, self._hashes.windows(length)[starts]

    def is_still_free(self, start: int, length: int) -> bool:
        """Return whether a previously unmarked window is still unmarked.

        Checking the endpoints is enough: any overlapping tile added since has the same length, so it covers one.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    item_tokens: np.ndarray, document_tokens: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of unmarked tokens, down to ``min_length``.

    No token is used twice on either side. Ties are broken by the earliest position in the item, then in the
    document. Each length is found by binary search over window hashes without enumerating matching pairs,
    so a text that repeats one word a million times is no more expensive than any other.
    """
    item = _TokenSequence(item_tokens)
    document = _TokenSequence(document_tokens)
    tiles = []
    max_length = min(len(item_tokens), len(document_tokens))
    while (
        length := _longest_match_length(item, document, min_length, max_length)
    ) >= min_length:
        tiles += _mark_matches(item, document, length)
        max_length = min(length - 1, int((~item.marked).sum()))
    return tiles


def _longest_match_length(
    item: _TokenSequence, document: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Return the greatest length within the bounds at which unmarked windows match, or ``min_length - 1`` if none do."""
    best_length = min_length - 1
    candidate = max_length
    while best_length < max_length:
        if np.isin(
            item.free_windows(candidate)[1], document.free_windows(candidate)[1]
        ).any():
            best_length = candidate
        else:
            max_length = candidate - 1
        candidate = (best_length + max_length + 1) // 2
    return best_length


def _mark_matches(
    item: _TokenSequence, document: _TokenSequence, length: int
) -> list[Tile]:
    doc_starts, doc_hashes = document.free_windows(length)
    order = np.argsort(doc_hashes, kind="stable")
    doc_starts, doc_hashes = doc_starts[order], doc_hashes[order]
    item_starts, item_hashes = item.free_windows(length)
    lower, upper = (
        np.searchsorted(doc_hashes, item_hashes, side=side)
        for side in ("left", "right")
    )

    tiles, candidates = [], {}
    for window in np.flatnonzero(lower < upper):
        item_start = int(item_starts[window])
        if not item.is_still_free(item_start, length):
            continue
        for doc_start in candidates.setdefault(
            lower[window], iter(doc_starts[lower[window] : upper[window]])
        ):
            doc_span = slice(doc_start, doc_start + length)
            item_span = slice(item_start, item_start + length)
            if document.is_still_free(doc_start, length) and np.array_equal(
                item.tokens[item_span], document.tokens[doc_span]
            ):
                item.marked[item_span] = document.marked[doc_span] = True
                tiles.append(Tile(item_start, int(doc_start), length))
                break
    return tiles
