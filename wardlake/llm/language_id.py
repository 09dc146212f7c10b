"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of character n-grams. Spherical k-means fits several centroids
per language to cover different scripts or registers. The prediction is the language of the nearest
centroid by cosine similarity. It is rejected if the text is much farther from that centroid than
training texts of the same language and size.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    log2,
    sqrt,
    stddev,
    xxhash64,
)

from wardlake.errors import LakeError
from wardlake.llm.arrays import normalize_rows
from wardlake.llm.batches import apply_text_udf
from wardlake.llm.columns import with_struct_fields
from wardlake.llm.samples import SAMPLE_TASKS, distinct_sample
from wardlake.llm.term_vectors import (
    TfIdf,
    to_dense_matrix,
    fit_tf_idf,
    to_sparse_vector,
)
from wardlake.llm.tokens import CASE_FOLD_TABLE, all_characters, map_code_points, pieces
from wardlake.operators.lookup import Lookup

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 1024 * 1024

_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
_LETTERS = np.where(np.char.isalpha(all_characters()), CASE_FOLD_TABLE, _SPACE).astype(
    np.uint32
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 10
_MIN_TEXTS_PER_SIZE_BUCKET = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``centroids`` has one column per entry in ``languages``.

    ``radii`` maps each language to a curve of maximum accepted cosine distance by text size, where size
    is the square root of the number of distinct n-grams.
    """

    weights: TfIdf
    languages: tuple[str, ...]
    centroids: np.ndarray
    radii: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float, bool, int]:
        """Return the nearest language, its cosine similarity, a rejection flag and the distinct n-gram count."""
        indices, values = self.weights.vector(text)
        if not (len(indices) and self.languages):
            return UNDETERMINED, 0.0, not len(indices), len(indices)
        cosines = values @ self.centroids.take(indices, axis=0)
        language = self.languages[cosines.argmax()]
        cosine = min(1.0, float(cosines.max()))
        radius = (
            np.interp(len(indices) ** 0.5, *self.radii[language])
            if language in self.radii
            else 1.0
        )
        return language, cosine, bool(1 - cosine > radius), len(indices)


def count_ngrams(text: str, hash_bits: int) -> np.ndarray:
    """Return hashed counts of lowercase character 1- to 4-grams, collapsing each run of non-letters to a space.

    Words are deduplicated within each chunk so that a repeated phrase cannot dominate the counts.
    """
    counts = 0
    for chunk in pieces(text):
        words = " ".join(dict.fromkeys(unicodedata.normalize("NFC", chunk).split()))
        codes = map_code_points(_LETTERS, f" {words} ")
        codes = codes[1:][(codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]
        # Each word is now followed by one space. Copy the last one to the front, a no-op if there are no words.
        codes = np.concatenate([codes[-1:], codes])
        hashes = [codes * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + codes[length:]) * _HASH_MULTIPLIER)
        counts += np.bincount(
            np.concatenate(hashes) >> np.uint32(32 - hash_bits),
            minlength=1 << hash_bits,
        )
    return counts


def fit_language_model(
    documents: DataFrame,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    centroids_per_language: int = 4,
    max_texts_per_language: int = 500,
    hash_bits: int = 14,
    min_fraction_of_mean: float = 0.5,
    stddev_threshold: float = 4.0,
) -> LanguageModel:
    """Fit a model on the documents that have a language label and at least one letter, ignoring the rest.

    Centroids are fitted on the executors from at most ``max_texts_per_language`` distinct texts per
    language. IDF weights and rejection radii use all eligible documents. A text is rejected if its cosine
    similarity is below ``min_fraction_of_mean`` times the mean for its language and size, and also more
    than ``stddev_threshold`` standard deviations below that mean. The first condition avoids rejecting
    texts with a foreign-language passage, and the second avoids rejecting very short texts.
    """
    labelled_df = documents.select(
        col(language_column).cast("string").alias("lang"),
        col(text_column).cast("string").alias("text"),
    ).dropna(subset="lang")
    languages = Lookup(
        labelled_df.groupBy("lang").count().coalesce(SAMPLE_TASKS),
        largest=F.max("count"),
    )
    if languages.count * centroids_per_language * (4 << hash_bits) > MAX_MODEL_BYTES:
        raise LakeError(
            f"the centroids of {languages.count} languages are too many to broadcast; use fewer hash bits"
        )

    texts = labelled_df.filter(col("text").rlike(r"\p{L}"))
    # Balance the classes. Otherwise n-grams of underrepresented languages get a high IDF and dominate mixed texts.
    class_weight = F.round(100 * (languages.figures["largest"] or 1) / col("count"))
    count_terms = partial(count_ngrams, hash_bits=hash_bits)
    weights = fit_tf_idf(
        languages.join(texts, ["lang"]), "text", count_terms, class_weight
    )
    sample = distinct_sample(texts, max_texts_per_language, "lang")
    model = LanguageModel(
        weights, *_fit_centroids(sample, weights, centroids_per_language)
    )
    return replace(
        model, radii=_fit_radii(texts, model, min_fraction_of_mean, stddev_threshold)
    )


def predict_language(text_column: str, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred``, ``score``, ``rejected`` and ``n_grams``, computed over the full text."""
    return apply_text_udf(
        model.predict,
        text_column,
        "lang_pred string, score double, rejected boolean, n_grams int",
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``n_grams`` (distinct count) in one scan.

    Rejected texts still report their nearest language. Null texts and texts with no letters are labelled
    ``und``, scored 0 and rejected. An empty model also labels all other texts ``und``, but does not reject
    them. Ties go to the language that sorts first. All rows are preserved, including duplicates, and
    existing columns with the same names are overwritten.
    """
    return with_struct_fields(documents, predict_language(text_column, model))


def drop_rejected(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the columns unchanged."""
    return documents.filter(~predict_language(text_column, model)["rejected"])


def _fit_centroids(
    sample: DataFrame, weights: TfIdf, max_centroids: int
) -> tuple[tuple[str, ...], np.ndarray]:
    n_features = len(weights.idf)

    def fit_group(group: pa.Table) -> pa.Table:
        centroids = _spherical_k_means(
            to_dense_matrix(group.sort_by("order")["vector"], n_features), max_centroids
        )
        languages = group["lang"].take([0] * len(centroids))
        return pa.table(
            {
                "lang": languages,
                "number": range(len(centroids)),
                "centroid": list(centroids),
            }
        )

    vectors = sample.select(
        "lang",
        xxhash64("text").alias("order"),
        to_sparse_vector(weights, "text").alias("vector"),
    )
    centroids_df = vectors.groupBy("lang").applyInArrow(
        fit_group, "lang string, number bigint, centroid array<float>"
    )
    centroid_table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    matrix = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return tuple(centroid_table["lang"].to_pylist()), np.ascontiguousarray(matrix.T)


def _spherical_k_means(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` unit centroids, dropping empty clusters. Rows must be in random order."""
    labels = np.arange(len(vectors)) % np.clip(
        len(vectors) // _TEXTS_PER_CENTROID, 1, max_centroids
    )
    for _ in range(_KMEANS_ITERATIONS):
        membership = (np.unique(labels)[:, None] == labels).astype(vectors.dtype)
        centroids = normalize_rows(membership @ vectors)
        labels = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _fit_radii(
    texts: DataFrame, model: LanguageModel, share: float, stddev_threshold: float
) -> dict[str, tuple[list[float], list[float]]]:
    """Fit each language's rejection radius curve, with one point per power-of-two bucket of n-gram count."""
    mean_score = avg("score")
    min_cosine = least(
        share * mean_score, mean_score - stddev_threshold * stddev("score")
    )
    curve_points = (
        identify_languages(texts, model)
        .filter(col("lang_pred") == col("lang"))
        .groupBy("lang", floor(log2("n_grams")))
        .agg(
            avg(sqrt("n_grams")).alias("size"),
            (1 - min_cosine).alias("radius"),
            count("*").alias("texts"),
        )
        .filter(col("texts") >= _MIN_TEXTS_PER_SIZE_BUCKET)
    )
    radii = {}
    for language, size, radius in sorted(
        curve_points.select("lang", "size", "radius").collect()
    ):
        # Cosine similarity tends to zero as texts get shorter, so every curve starts by accepting any distance.
        sizes, distances = radii.setdefault(language, ([0.0], [1.0]))
        sizes.append(size)
        distances.append(radius)
    return radii
