"""Test that greedy tiling matches the reference algorithm, detects reordered items and keeps clean documents."""

import re
import unicodedata

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings
from wardlake.llm.decontamination import (
    BLOCK_BYTES_SETTING,
    drop_contaminated,
    find_contamination,
)
from wardlake.llm.queries import benchmark_leaks
from wardlake.llm.tiling import find_greedy_tiles
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

ITEM_SCHEMA = "item_id bigint, text string"
WORDS = [f"word{n}" for n in range(40)]
ITEM = " ".join(WORDS)


def reference_greedy_tiles(item: list, document: list, min_length: int) -> list[tuple]:
    """Compute greedy tiles by repeatedly comparing all position pairs and marking the longest match."""
    item, document, tiles = list(item), list(document), []

    def get_match_length(left: int, right: int) -> int:
        pairs = zip(item[left:], document[right:], strict=False)
        return [a is not None and a == b for a, b in [*pairs, (None, None)]].index(
            False
        )

    while True:
        matches = (
            (a, b, get_match_length(a, b))
            for a in range(len(item))
            for b in range(len(document))
        )
        left, right, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_length:
            return tiles
        tiles.append((left, right, length))
        item[left : left + length] = document[right : right + length] = [None] * length


@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_tiles_match_reference_implementation(item, document, min_length):
    tiles = find_greedy_tiles(
        np.array(item, np.uint64), np.array(document, np.uint64), min_length
    )
    assert tiles == reference_greedy_tiles(item, document, min_length)


def test_long_run_of_repeated_tokens_produces_single_tile():
    assert find_greedy_tiles(
        np.ones(2_000, np.uint64), np.ones(1_000_000, np.uint64), 4
    ) == [(0, 0, 2_000)]


@pytest.mark.parametrize(
    "block_bytes", [10**6, 400], ids=["one_block", "several_blocks"]
)
def test_detects_reordered_items_and_ignores_small_overlaps(spark, block_bytes):
    chunks = [" ".join(WORDS[start : start + 8]) for start in range(0, 40, 8)]
    expected_coverages = {
        f"😀 {generate_text(1, 50)} {ITEM} {generate_text(2, 50)}": [1.0],
        ITEM.upper().replace(" ", "!! "): [1.0],
        f" {generate_text(3, 9)} ".join(reversed(chunks)): [1.0],
        ITEM.replace("word9 ", "other ").replace("word29 ", ""): [0.95],
        " ".join(WORDS[:20]): [0.5],
        f"{' '.join(WORDS[10:])} {generate_text(7, 30, 'bb')}": [1.0, 0.75],
        "So what is the capital of Atlantis?": [1.0],
        "So what is the capital of Utopia?": [],
        " ".join(WORDS[:19]): [],
        f"{chunks[0]} " * 50: [],
        " ".join(reversed(WORDS)): [],
        generate_text(4, 2_000, "bb"): [],
    }
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, None),
        (3, ""),
        (4, "word1 word2"),
        (5, "What is the capital of Atlantis"),
    ]
    benchmark_df = create_small_dataframe(
        spark, items + [(n, generate_text(n, 30, "bb")) for n in (7, 8, 9)], ITEM_SCHEMA
    )
    with settings(spark, {BLOCK_BYTES_SETTING: block_bytes}):
        rows = sorted(
            find_contamination(
                make_documents_df(spark, expected_coverages), benchmark_df
            ).collect()
        )
    assert {
        row.text: [overlap.coverage for overlap in row.overlaps] for row in rows
    } == expected_coverages
    assert [row.contaminated for row in rows] == [
        bool(expected) for expected in expected_coverages.values()
    ]
    assert [rows[0].text[start:end] for start, end in rows[0].overlaps[0].tiles] == [
        ITEM
    ]
    assert [
        rows[2].text[start:end] for start, end in rows[2].overlaps[0].tiles
    ] == chunks[::-1]


def test_detects_unicode_variants_of_item(spark):
    item = "Quel élève a déjà visité le musée près du château cet été"
    variants = [
        unicodedata.normalize("NFD", item),
        "Quel eleve a deja visite le musee pres du chateau cet ete",
        item.replace("s", "\N{SOFT HYPHEN}s").replace("lè", "\N{WORD JOINER}lè"),
        item.replace("e", "\N{FULLWIDTH LATIN SMALL LETTER E}"),
    ]
    docs_df = make_documents_df(
        spark, [f"\N{COMBINING ACUTE ACCENT} So: {variant}?" for variant in variants]
    )
    rows = sorted(
        find_contamination(
            docs_df, create_small_dataframe(spark, [(1, item)], ITEM_SCHEMA)
        ).collect()
    )
    assert [
        row.text[start:end]
        for row in rows
        for overlap in row.overlaps
        for start, end in overlap.tiles
    ] == variants


def test_checks_full_text_of_edge_case_rows(spark, odd_documents, no_documents):
    rows = make_edge_case_rows()
    benchmark_df = create_small_dataframe(
        spark, [(None, rows[-1][1][-300:]), (1, rows[3][1])], ITEM_SCHEMA
    )
    result_df = find_contamination(
        odd_documents.withColumnRenamed("lang", "overlaps"), benchmark_df
    )
    assert collect_sorted_rows(result_df.filter("contaminated").select("doc_id")) == [
        (3,),
        (3,),
        (2**63 - 1,),
    ]
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_documents.columns,
        len(rows) - 3,
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_extra_columns_unchanged(clean_df)
    assert drop_contaminated(odd_documents, benchmark_df.limit(0)).count() == len(rows)
    assert drop_contaminated(no_documents, benchmark_df).count() == 0


def test_query_flags_documents_that_quote_benchmark_items(spark, tables):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8)), strict=False))

    item_ngrams = set().union(
        *(
            extract_ngrams(item.text)
            for item in load(spark, tables, "benchmark").collect()
        )
    )
    expected = [
        (row.doc_id, bool(extract_ngrams(row.text) & item_ngrams))
        for row in load(spark, tables, "documents").collect()
    ]
    assert collect_sorted_rows(
        benchmark_leaks(spark, tables).select("doc_id", "contaminated")
    ) == sorted(expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_reports_every_item_when_document_contains_entire_benchmark(spark):
    items = [generate_text(n, 30) for n in range(2_000)]
    benchmark_df = create_small_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA)
    text = "\n".join(reversed(items))
    overlaps = (
        find_contamination(make_documents_df(spark, [text]), benchmark_df)
        .first()
        .overlaps
    )
    actual = [
        (overlap.item_id, [text[start:end] for start, end in overlap.tiles])
        for overlap in overlaps
    ]
    assert actual == [(n, [item.rstrip(",.")]) for n, item in enumerate(items)]


def test_tiles_do_not_span_gaps_between_matches(spark):
    benchmark_df = create_small_dataframe(spark, [(1, "a b c d e f g h")], ITEM_SCHEMA)
    (overlap,) = (
        find_contamination(
            make_documents_df(spark, ["x a b c d y z e f g h"]), benchmark_df
        )
        .first()
        .overlaps
    )
    assert [tuple(tile) for tile in overlap.tiles] == [(2, 9), (14, 21)]
