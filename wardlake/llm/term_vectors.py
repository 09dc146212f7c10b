"""TF-IDF vectors using feature hashing into a fixed number of slots, so no vocabulary needs to be collected."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wardlake.llm.arrays import normalize_rows
from wardlake.llm.batches import as_bytes, decode_texts, apply_text_udf

TermCounter = Callable[[str], np.ndarray]

# Added to each relative document frequency. Add-one smoothing would let unseen terms gain weight as the corpus grows.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class TfIdf:
    """A fitted TF-IDF model. ``count_terms`` returns a text's term frequency per slot, and ``idf`` holds the slot weights."""

    count_terms: TermCounter
    idf: np.ndarray

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's nonzero slots and their L2-normalized weights. Square-root scaling dampens frequent terms."""
        frequencies = self.count_terms(text)
        slots = np.flatnonzero(frequencies > 0)
        return slots, normalize_rows(
            np.sqrt(frequencies[slots].astype(np.float32)) * self.idf[slots]
        )


def fit_tf_idf(
    documents: DataFrame,
    text_column: str,
    count_terms: TermCounter,
    weight: Column | int = 1,
) -> TfIdf:
    """Fit IDF weights from each slot's relative document frequency, weighting documents by the integer ``weight``.

    Each task emits at most one row per slot.
    """
    num_features = len(count_terms(""))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot holds the total weight of all documents.
        doc_freqs = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            doc_freqs[num_features] += weights.sum()
            for text, doc_weight in zip(
                decode_texts(batch["text"]), weights, strict=True
            ):
                doc_freqs[np.flatnonzero(count_terms(text) > 0)] += doc_weight
        slots = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"slot": slots, "filled": doc_freqs[slots]})

    weighted = documents.select(
        as_bytes(text_column).alias("text"), lit(weight).cast("bigint").alias("weight")
    )
    counts = (
        weighted.mapInArrow(count_partition, "slot bigint, filled bigint")
        .groupBy("slot")
        .sum("filled")
        .toArrow()
    )
    doc_freqs = np.zeros(num_features + 1)
    doc_freqs[counts[0].to_numpy()] = counts[1].to_numpy()
    relative_freqs = doc_freqs[:num_features] / max(1, doc_freqs[num_features])
    return TfIdf(
        count_terms,
        (1 + np.log((1 + _SMOOTHING) / (relative_freqs + _SMOOTHING))).astype(
            np.float32
        ),
    )


def to_sparse_vector(model: TfIdf, text_column: str) -> Column:
    """Return each text's sparse TF-IDF vector as a struct, whose size is bounded by the number of slots."""

    def vectorize(text: str) -> tuple[np.ndarray, np.ndarray]:
        slots, values = model.vector(text)
        return slots.astype(np.int32), values

    return apply_text_udf(
        vectorize, text_column, "slots array<int>, weights array<float>"
    )


def to_dense_matrix(vectors: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Convert :func:`to_sparse_vector` values to a dense matrix with one row per vector."""
    slots, weights = vectors.combine_chunks().flatten()
    matrix = np.zeros((len(vectors), num_features), np.float32)
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(slots).to_numpy()
    )
    matrix[row_indices, slots.flatten().to_numpy()] = weights.flatten().to_numpy()
    return matrix
