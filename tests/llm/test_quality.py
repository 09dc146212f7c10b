"""Tests that k-NN quality scores match brute force and detect low-quality documents in held-out data."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wardlake.llm.quality import fit_quality_model, score_quality
from wardlake.llm.queries import quality_scores
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_scores_match_brute_force_knn(spark):
    texts = [generate_text(n, 20 + n % 50, "aa" if n % 3 else "bb") for n in range(300)]
    corpus_df = make_documents_df(spark, texts)
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA
    )
    model = fit_quality_model(corpus_df, labels_df, max_examples=90, dimensions=12)
    assert model.examples.shape == (90, 12)

    def reference_score(text: str) -> float:
        indices, values = model.weights.vector(text)
        similarities = model.examples @ (values @ model.basis[indices])
        nearest = np.argsort(similarities)[-5:]
        return np.average(model.labels[nearest], weights=similarities[nearest] ** 2)

    scored_df = score_quality(
        corpus_df.coalesce(1), model, neighbours=5, sharpness=2, threshold=0.3
    )
    rows = scored_df.orderBy("doc_id").collect()
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(text) for text in texts], abs=1e-6
    )
    assert all(
        row.predicted == (row.score >= 0.3) for row in rows
    ) and "Exchange" not in get_physical_plan(scored_df)


def test_predicts_quality_from_vocabulary_alone(spark):
    corpus_df = make_documents_df(
        spark, [generate_text(n, 60, "aa" if n % 2 else "bb") for n in range(120)]
    )
    model = fit_quality_model(
        corpus_df,
        create_small_dataframe(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA),
    )
    assert collect_sorted_rows(
        score_quality(corpus_df, model).select("doc_id", "predicted")
    ) == [(n, n % 2) for n in range(120)]


def test_score_includes_all_tied_neighbours(spark):
    corpus_df = make_documents_df(spark, [generate_text(1, 30)] * 8)
    model = fit_quality_model(
        corpus_df,
        create_small_dataframe(
            spark, [(n, int(n < 2)) for n in range(8)], LABEL_SCHEMA
        ),
    )
    assert [
        row.score for row in score_quality(corpus_df, model, neighbours=3).collect()
    ] == pytest.approx([0.25] * 8)


def test_scores_all_edge_case_rows(spark, odd_documents, no_documents):
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (5, None),
        (None, 1),
        (6, 7),
        (101, 0),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        create_small_dataframe(spark, label_rows, LABEL_SCHEMA)
    )
    scored_df = score_quality(
        odd_documents.withColumnRenamed("lang", "score"),
        fit_quality_model(odd_documents, labels_df),
    )
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[100] == dict(scores)[101] == 0.75
    assert_extra_columns_unchanged(scored_df)

    empty_model = fit_quality_model(no_documents, labels_df.limit(0))
    assert collect_sorted_rows(
        score_quality(odd_documents, empty_model).select("score").distinct()
    ) == [(0.5,)]
    assert score_quality(no_documents, empty_model).count() == 0


def test_query_is_accurate_on_held_out_labels(spark, tables):
    rows = (
        quality_scores(spark, tables)
        .join(load(spark, tables, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )
