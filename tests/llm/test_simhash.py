"""Tests that SimHash fingerprints and duplicate groups match brute force and that the index has no false negatives."""

import random
import re
import string
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
)
from tests.support import LARGE_DATA_SETTINGS, sort_rows, collect_sorted_rows, settings
from wardlake.llm import simhash, tokens
from wardlake.llm.queries import simhash_duplicates
from wardlake.llm.simhash import (
    MAX_DISTANCE,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
    find_simhash_groups,
)
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bits)]
            for column in zip(*bits, strict=True)
        ),
        2,
    )


def find_near_pairs(fingerprints: dict[int, int], max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    group_ids = reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, 2)
    )
    return sorted(
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


@given(st.text("abAÉ \t\n\x0b\x1c\xa0😀", max_size=40), st.sampled_from([1, 3, 1_000]))
def test_fingerprint_matches_reference_for_any_chunk_size(text, chunk_size):
    with mock.patch.object(tokens, "PIECE_CHARS", chunk_size):
        assert fingerprint(text, 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", range(MAX_DISTANCE + 1))
def test_near_duplicates_share_a_coarse_and_a_fine_cell(max_distance):
    for differing_bytes in map(set, combinations(range(8), max_distance)):
        shared_cells = [
            cell
            for cell in simhash._coarse_cells(max_distance)
            if differing_bytes.isdisjoint(cell)
        ]
        assert shared_cells and all(
            any(map(differing_bytes.isdisjoint, simhash._finer_cells(c, max_distance)))
            for c in shared_cells
        )


def test_count_filter_keeps_exactly_the_pairs_with_enough_matching_bytes(monkeypatch):
    monkeypatch.setattr(simhash, "_ENTRIES_PER_STEP", 50)
    octets = np.random.default_rng(1).choice([0, 255], (120, 8)).astype(np.uint8)
    batches = simhash._count_filter(octets.view("<i8").ravel(), np.int64(0xFFFF), 6)
    byte_matches = {
        (a, b): octets[a] == octets[b] for a, b in combinations(range(120), 2)
    }
    actual = [pair for left, right in batches for pair in zip(left, right, strict=True)]
    assert actual == [
        pair
        for pair, matches in byte_matches.items()
        if matches[:2].all() and matches.sum() >= 6
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(1, 3), (2, 1_024), (2, 3), (3, 5)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, max_distance, cell_rows
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        edges = find_near_duplicate_edges(
            nodes_df, len(fingerprints), max_distance, cell_rows
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, max_distance)
    )


def test_duplicate_groups_match_brute_force_with_broadcast_disabled(spark):
    original = generate_text(0, 600)
    texts = (
        [generate_text(n, 30) for n in range(1, 30)]
        + [original] * 60
        + [f"{original} {generate_text(n, 6)}" for n in range(60)]
    )
    expected = brute_force_groups(dict(enumerate(texts)))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_sorted_rows(
                find_simhash_groups(make_documents_df(spark, texts), cell_rows=4)
            )
            == expected
        )
    deduped_df = drop_near_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (doc_id,) for doc_id, _, group_id in expected if doc_id == group_id
    ]


def test_deduplicates_edge_case_rows_to_one_per_group(odd_documents, no_documents):
    rows = make_edge_case_rows()
    blank_duplicates = [(None, None), (101, ""), (102, " \t\n")]
    group_ids = (
        100 if not (text or "").strip() else doc_id for doc_id, text, *_ in rows
    )
    expected = (
        (row[0], f"{reference_fingerprint(row[1]):016x}", group_id)
        for row, group_id in zip(rows, group_ids, strict=True)
    )
    assert collect_sorted_rows(find_simhash_groups(odd_documents)) == sort_rows(
        expected
    )

    deduped_df = drop_near_duplicates(odd_documents)
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        {row[:2] for row in rows} - set(blank_duplicates)
    )
    assert deduped_df.columns == odd_documents.columns
    assert_extra_columns_unchanged(deduped_df)
    assert (
        find_simhash_groups(no_documents).count()
        == drop_near_duplicates(no_documents).count()
        == 0
    )


def test_query_matches_brute_force(spark, tables):
    texts = dict(load(spark, tables, "documents").select("doc_id", "text").collect())
    assert collect_sorted_rows(simhash_duplicates(spark, tables)) == brute_force_groups(
        texts
    )
