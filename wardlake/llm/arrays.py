"""Small NumPy steps that several operators take inside their tasks."""

from __future__ import annotations

import numpy as np


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position within each half-open range: the number of the range, and the position."""
    lengths = ends - starts
    numbers = np.repeat(np.arange(len(starts)), lengths)
    return numbers, np.arange(len(numbers)) + (ends - np.cumsum(lengths))[numbers]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length one. Rows of zeros stay as they are."""
    lengths = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add links to ``roots``, which gives each position the smallest position that it is connected with."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above
