"""NumPy tokenization utilities: code point mapping, word hashing and Karp-Rabin rolling hashes."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PIECE_CHARS = 1 << 18

# There are no letters or digits above this code point.
_TABLE_SIZE = 0x34000
# Kana and ideographs are written without spaces, so each counts as a word.
_UNSPACED_FIRST, _UNSPACED_LAST = 0x3040, 0x9FFF
# Combining diacritical marks, variation selectors, the soft hyphen and zero-width joiners.
_IGNORED_CODE_POINTS = frozenset(
    [*range(0x300, 0x370), *range(0xFE00, 0xFE10), 0xAD, 0x200C, 0x200D, 0x2060, 0xFEFF]
)
_SKIPPED = 1
# Odd 64-bit multipliers: the base of the polynomial hash, and a mixing constant for its result.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

_WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]")


def all_characters() -> np.ndarray:
    """Return characters indexed by code point, for building :func:`map_code_points` lookup tables.

    The last entry represents all higher code points.
    """
    return np.arange(_TABLE_SIZE, dtype="<u4").view("<U1")


def _build_case_fold_table() -> np.ndarray:
    characters = all_characters()
    table = np.where(np.char.isalnum(characters), characters.view("<u4"), 0)
    for code in np.flatnonzero(np.char.isupper(characters) & (table > 0)):
        table[code] = ord(chr(code).lower()[0])
    return table


# Maps letters and digits to their lowercase code points, and all other characters to 0.
CASE_FOLD_TABLE = _build_case_fold_table()


def _build_normalization_table() -> np.ndarray:
    """Build a variant of ``CASE_FOLD_TABLE`` that strips accents, normalizes width and treats vowel signs as letters."""
    table = CASE_FOLD_TABLE.copy()
    for code, character in enumerate(map(chr, range(_TABLE_SIZE))):
        if unicodedata.category(character) in ("Mn", "Mc"):
            table[code] = code
        elif unicodedata.decomposition(character) and table[code]:
            base, *rest = map(ord, unicodedata.normalize("NFKD", character))
            if CASE_FOLD_TABLE[base] and _IGNORED_CODE_POINTS.issuperset(rest):
                table[code] = CASE_FOLD_TABLE[base]
    table[list(_IGNORED_CODE_POINTS)] = _SKIPPED
    return table


_NORMALIZATION_TABLE = _build_normalization_table()


def pieces(text: str) -> Iterator[str]:
    """Yield the whole text in chunks, split before whitespace, to keep working arrays small for long texts."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + PIECE_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def map_code_points(table: np.ndarray, text: str) -> np.ndarray:
    """Look up each code point of ``text`` in ``table``."""
    return table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


class RollingHash:
    """Karp-Rabin hashes of arbitrary spans of ``values``, each computed in constant time from prefix sums modulo 2**64."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.full(len(values), _BASE, np.uint64).cumprod() * values,
            out=self._sums[1:],
        )
        self._shifts = np.full(len(values), _INVERSE_BASE, np.uint64).cumprod()

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` values."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]


class TokenizedText(NamedTuple):
    """The 64-bit hash of each word in a text, with its start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_words(text: str) -> TokenizedText:
    """Split text into alphanumeric words and hash them, ignoring case, accents, character width and separators."""
    chunk_tokens, offset = [], 0
    for chunk in pieces(text):
        codes = map_code_points(_NORMALIZATION_TABLE, f" {chunk} ")
        positions = np.flatnonzero(codes != _SKIPPED)
        codes = codes.take(positions)
        is_joinable = (codes > 0) & (
            (codes < _UNSPACED_FIRST) | (codes > _UNSPACED_LAST)
        )
        boundaries = np.flatnonzero(~(is_joinable[:-1] & is_joinable[1:]))
        starts = boundaries[codes[boundaries + 1] > 0]
        ends = boundaries[codes[boundaries] > 0]
        hashes = RollingHash(codes[1:-1]).runs(starts, ends)
        # Without bit mixing, a multi-word hash would not detect letters moving between adjacent words.
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_SCRAMBLE)
        chunk_tokens.append(
            (
                hashes,
                positions[starts + 1] + (offset - 1),
                positions[ends + 1] + (offset - 1),
            )
        )
        offset += len(chunk)
    return TokenizedText(*map(np.concatenate, zip(*chunk_tokens, strict=True)))
