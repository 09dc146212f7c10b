"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

Features are words, character-shape trigrams (which capture all-caps text and markup) and the gaps between
repeated words (which capture repetition). Each TF-IDF vector is projected onto the top singular vectors of
the labelled examples, whose own projections are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from wardlake.llm.arrays import normalize_rows
from wardlake.llm.batches import apply_batch_udf
from wardlake.llm.columns import with_struct_fields
from wardlake.llm.term_vectors import (
    TfIdf,
    to_dense_matrix,
    fit_tf_idf,
    to_sparse_vector,
)
from wardlake.llm.tokens import all_characters, map_code_points, pieces, tokenize_words
from wardlake.operators.lookup import Lookup

_WORD_BITS, _SHAPE_BITS, _GAP_SLOTS = 11, 10, 8
# Weights of the word, shape and gap features. Words are downweighted because they reflect topic more than quality.
_FAMILY_WEIGHTS = (0.25, 1.0, 1.0)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A block's cosine similarity matrix takes 8 bytes per (row, example) pair.
_BLOCK_ROWS = 128
_POWER_ITERATIONS, _SPARE_DIMENSIONS = 3, 8
# Similarities within floating-point error of each other are treated as ties.
_TIE_TOLERANCE = 1e-9


def _build_char_shape_table() -> np.ndarray:
    characters = all_characters()
    table = characters.view("<u4").copy()
    for predicate, shape in (
        (np.char.isalpha, "a"),
        (np.char.isupper, "A"),
        (np.char.isdigit, "0"),
    ):
        table[predicate(characters)] = ord(shape)
    return table


_CHAR_SHAPES = _build_char_shape_table()


@dataclass(frozen=True)
class QualityModel:
    """Fitted k-NN model: the latent projection ``basis``, unit-norm projected ``examples`` and their 0/1 ``labels``."""

    weights: TfIdf
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def count_terms(text: str) -> np.ndarray:
    """Return word, shape and gap frequencies, with each feature family normalised to sum to its weight."""
    word_counts = shape_counts = gap_counts = 0
    for chunk in pieces(text):
        word_hashes = tokenize_words(chunk).hashes
        word_counts += np.bincount(
            (word_hashes >> np.uint64(64 - _WORD_BITS)).astype(np.intp),
            minlength=1 << _WORD_BITS,
        )

        shapes = map_code_points(_CHAR_SHAPES, chunk)
        trigram_hashes = (
            (shapes[:-2] * _HASH_MULTIPLIER + shapes[1:-1]) * _HASH_MULTIPLIER
            + shapes[2:]
        ) * _HASH_MULTIPLIER
        shape_counts += np.bincount(
            trigram_hashes >> np.uint32(32 - _SHAPE_BITS), minlength=1 << _SHAPE_BITS
        )

        order = np.argsort(word_hashes, kind="stable")
        gaps = np.diff(order)[np.diff(word_hashes[order]) == 0]
        gap_counts += np.bincount(
            np.minimum(np.log2(gaps).astype(np.intp), _GAP_SLOTS - 1),
            minlength=_GAP_SLOTS,
        )
        # Count each word's first occurrence in the largest gap bin.
        gap_counts[-1] += len(word_hashes) - len(gaps)
    families = zip(
        _FAMILY_WEIGHTS, (word_counts, shape_counts, gap_counts), strict=True
    )
    return np.concatenate(
        [counts * (weight / max(1, counts.sum())) for weight, counts in families]
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = 8_000,
    dimensions: int = 48,
) -> QualityModel:
    """Fit TF-IDF on all ``documents`` and embed up to ``max_examples`` labelled documents, sampled by hash.

    The limit bounds how much data is collected and broadcast. Labels other than 0 and 1, labels with no
    matching document, and texts with no terms are skipped. Duplicate ids are reduced to one example, using
    the minimum label and the first text in sort order.
    """
    texts = documents.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    tf_idf = fit_tf_idf(texts, "text", count_terms)
    sampled_labels = (
        labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    examples = (
        Lookup(sampled_labels)
        .join(texts, ["id"])
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("id", "label", to_sparse_vector(tf_idf, "text").alias("vector"))
        .toArrow()
        .sort_by("id")
    )
    vectors = examples["vector"]
    num_features = len(tf_idf.idf)
    basis = _top_singular_vectors(vectors, num_features, dimensions)
    embeddings = np.vstack(
        [
            np.zeros((0, basis.shape[1])),
            *(block @ basis for block in _iter_dense_blocks(vectors, num_features)),
        ]
    )
    is_nonzero = embeddings.any(axis=1)
    return QualityModel(
        tf_idf,
        basis,
        normalize_rows(embeddings[is_nonzero]),
        examples["label"].to_numpy()[is_nonzero],
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    neighbours: int = 9,
    sharpness: float = 16.0,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, the similarity-weighted fraction of nearest neighbours labelled 1, and 0/1 ``predicted``.

    Each full text is compared with every example, in blocks and in a single scan. Votes are weighted by
    cosine similarity raised to ``sharpness``, so a few close examples of a rare kind outweigh many distant
    ones. All examples tied with the k-th neighbour are included.

    Null or empty texts, and texts similar to no example, fall back to the fraction of all examples labelled
    1, or 0.5 if there are no examples. All rows are preserved, including duplicates, and existing columns
    with the output names are overwritten.
    """
    score = _knn_score(
        documents.sparkSession, model, text_column, neighbours, sharpness
    )
    scored = with_struct_fields(documents, struct(score.alias("score")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _knn_score(
    spark: SparkSession,
    model: QualityModel,
    text_column: str,
    neighbours: int,
    sharpness: float,
) -> Column:
    if not len(model.labels):
        return lit(0.5)
    broadcast_model = spark.sparkContext.broadcast(
        (model.basis, model.examples, model.labels)
    )
    tf_idf, neighbours = model.weights, min(neighbours, len(model.labels))

    def score_batch(texts: Iterator[str]) -> Iterator[float]:
        basis, examples, labels = broadcast_model.value
        embeddings = (
            values @ basis.take(indices, axis=0)
            for indices, values in map(tf_idf.vector, texts)
        )
        while block := list(islice(embeddings, _BLOCK_ROWS)):
            similarities = normalize_rows(np.array(block, np.float64)) @ examples.T
            kth_similarity = np.partition(similarities, -neighbours, axis=1)[
                :, [-neighbours]
            ]
            neighbour_indices = np.flatnonzero(
                similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, 0)
            )
            row_indices, example_indices = np.divmod(neighbour_indices, len(labels))
            votes = similarities.take(neighbour_indices) ** sharpness
            positive_votes, total_votes = (
                np.bincount(row_indices, weights, len(block))
                for weights in (votes * labels[example_indices], votes)
            )
            yield from np.divide(
                positive_votes,
                total_votes,
                out=np.full(len(block), labels.mean()),
                where=total_votes > 0,
            )

    return apply_batch_udf(score_batch, text_column, "double")


def _iter_dense_blocks(
    vectors: pa.ChunkedArray, num_features: int
) -> Iterator[np.ndarray]:
    return (
        to_dense_matrix(vectors.slice(start, _BLOCK_ROWS), num_features)
        for start in range(0, len(vectors), _BLOCK_ROWS)
    )


def _top_singular_vectors(
    vectors: pa.ChunkedArray, num_features: int, dimensions: int
) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration with a fixed seed."""
    sketch = np.random.default_rng(0).standard_normal(
        (num_features, dimensions + _SPARE_DIMENSIONS), np.float32
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(sketch)[0]
        sketch = sum(
            (
                block.T @ (block @ basis)
                for block in _iter_dense_blocks(vectors, num_features)
            ),
            np.zeros_like(basis),
        )
    _, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    return basis @ eigenvectors[:, ::-1][:, :dimensions]
