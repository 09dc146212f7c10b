"""Test that known languages are identified and kept at any text length, and unknown languages are rejected."""

import random
import string
import unicodedata
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from wardlake.errors import LakeError
from wardlake.llm import language_id
from wardlake.llm.language_id import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from wardlake.llm.queries import document_languages
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load


@pytest.fixture(scope="module")
def training(spark):
    """Return labeled training documents in which the language "two" is written in two scripts."""
    language_labels = [("aa", "two"), ("bb", "one"), ("dd", "two")] * 200
    rows = [
        (n, generate_text(n, 2 + n * n % 301, language), label, "web")
        for n, (language, label) in enumerate(language_labels)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_texts_per_language=150)


def predict_languages(spark, model, texts) -> list[tuple]:
    rows = (
        identify_languages(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.rejected) for row in rows]


@pytest.mark.parametrize(
    ("written", "name"), [("aa", "two"), ("bb", "one"), ("dd", "two")]
)
def test_identifies_unseen_texts_of_any_length_and_case(spark, model, written, name):
    texts = [
        generate_text(1_000 + num_words, num_words, written)
        for num_words in (3, 10, 100, 1_000, 60_000)
    ]
    assert (
        predict_languages(spark, model, [*texts, texts[2].upper()])
        == [(name, False)] * 6
    )


def test_prediction_is_unchanged_by_unicode_decomposition(model):
    text = generate_text(1_000, 80, "bb")
    decomposed = unicodedata.normalize("NFD", text)
    assert decomposed != text and model.predict(decomposed) == model.predict(text)


def test_fits_separate_centroid_for_each_script(training, model):
    single_centroid_model = fit_language_model(training, centroids_per_language=1)
    text = generate_text(1_000, 500, "dd")
    assert single_centroid_model.predict(text)[1] < 0.8 < 0.9 < model.predict(text)[1]


def test_rejects_unknown_languages_but_keeps_text_with_foreign_passage(spark, model):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "    ", k=900))
    mixed_text = f"{generate_text(1, 150, 'bb')} {generate_text(1, 60, 'cc')}"
    predictions = predict_languages(
        spark,
        model,
        [
            generate_text(1, 150, "cc"),
            noise,
            "天地玄黄 宇宙洪荒 日月盈昃 辰宿列张 " * 9,
            mixed_text,
        ],
    )
    assert [rejected for _, rejected in predictions] == [True, True, True, False]
    assert {language for language, _ in predictions} <= {"one", "two"}


def test_predicts_dominant_language_of_mixed_text_despite_class_imbalance(spark):
    rows = [
        (n, generate_text(n, 200, language), language, "web")
        for n, language in enumerate(["aa"] * 200 + ["bb"] * 10)
    ]
    imbalanced_model = fit_language_model(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    assert (
        imbalanced_model.predict(
            f"{generate_text(900, 200, 'aa')} {generate_text(901, 70, 'bb')}"
        )[0]
        == "aa"
    )


def test_repeated_phrase_does_not_dominate_prediction(spark, model):
    texts = [
        f"{generate_text(2_000 + n, 150, 'bb')} {(generate_text(n, 3, 'aa') + ' ') * 500}"
        for n in range(10)
    ]
    assert predict_languages(spark, model, texts) == [("one", False)] * 10


def test_centroids_do_not_depend_on_partitioning(training, model):
    refitted_model = fit_language_model(
        training.repartition(7), max_texts_per_language=150
    )
    assert refitted_model.languages == model.languages and np.array_equal(
        refitted_model.centroids, model.centroids
    )


def test_raises_when_model_is_too_large_to_broadcast(training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1_000)
    with pytest.raises(LakeError, match="too many"):
        fit_language_model(training)


def test_drops_only_edge_case_rows_without_letters(odd_documents, no_documents):
    expected_ids = sort_rows(
        (n,)
        for n, text, *_ in make_edge_case_rows()
        if any(map(str.isalpha, text or ""))
    )
    fitted_model = fit_language_model(odd_documents)
    result_df = identify_languages(
        odd_documents.withColumnRenamed("source", "score"), fitted_model
    )
    undetermined_df = result_df.filter("lang_pred = 'und'").select(
        "doc_id", "score", "rejected"
    )
    assert collect_sorted_rows(undetermined_df) == [
        (n, 0.0, True) for n in (None, 100, 101, 102, 103)
    ]
    for language_model in (fitted_model, fit_language_model(no_documents)):
        filtered_df = drop_rejected(odd_documents, language_model)
        assert (
            collect_sorted_rows(filtered_df.select("doc_id")) == expected_ids
            and filtered_df.columns == odd_documents.columns
        )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_extra_columns_unchanged(result_df)
    assert identify_languages(no_documents, fitted_model).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, tables):
    rows = (
        document_languages(spark, tables)
        .join(load(spark, tables, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.01
