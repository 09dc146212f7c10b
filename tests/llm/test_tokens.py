"""Tests that the array helpers match pure Python implementations on arbitrary input."""

import re
from itertools import groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, reference_connected_components
from wardlake.llm import tokens
from wardlake.llm.arrays import union_components
from wardlake.llm.batches import apply_text_udf
from wardlake.llm.tokens import RollingHash, pieces, tokenize_words


@given(st.text("abAB 1,\nß_éÉ😀"))
def test_tokens_are_alphanumeric_runs_with_case_insensitive_hashes(text):
    words = tokenize_words(text)
    actual = [
        text[start:end] for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [
        "".join(run) for is_word, run in groupby(text, str.isalnum) if is_word
    ]
    lowercased = [word.lower() for word in actual]
    assert (
        len(set(zip(lowercased, words.hashes, strict=True)))
        == len(set(lowercased))
        == len(set(words.hashes))
    )


def test_each_ideograph_is_a_separate_token():
    assert tokenize_words("ab天气cd 好").starts.tolist() == [0, 2, 3, 4, 7]


def test_vowel_signs_do_not_split_tokens():
    words = tokenize_words("दिन दान")
    assert (words.starts.tolist(), words.ends.tolist()) == ([0, 4], [3, 7]) and len(
        set(words.hashes)
    ) == 2


def test_chunking_does_not_change_tokens(monkeypatch):
    text = generate_text(1, 300)
    expected = tokenize_words(text)
    monkeypatch.setattr(tokens, "PIECE_CHARS", 17)
    assert "".join(pieces(text)) == text and all(
        re.match(r"\s", chunk) for chunk in list(pieces(text))[1:]
    )
    assert all(map(np.array_equal, tokenize_words(text), expected))


@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_are_equal(values, length):
    hashes = RollingHash(np.array(values, np.uint64)).windows(length)
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_matches_reference_connected_components(edges):
    roots = np.arange(20)
    for batch in (edges[::2], edges[1::2]):
        union_components(roots, *np.array(batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_text_udf_handles_invalid_utf8(spark):
    # Deliberately invalid UTF-8.
    df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert df.select(apply_text_udf(len, "text", "int")).first()[0] == 3
