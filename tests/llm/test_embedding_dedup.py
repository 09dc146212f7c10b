"""Test that the range join matches brute force regardless of how vectors are partitioned into cells and tiles."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, sort_rows, collect_sorted_rows, settings
from wardlake.llm import embedding_dedup
from wardlake.llm.arrays import normalize_rows
from wardlake.llm.embedding_dedup import find_embedding_groups
from wardlake.llm.queries import embedding_duplicates
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sort_rows(
        (n, degree, component_ids[n], n == component_ids[n]) for n, degree in degrees
    )


def generate_embeddings(dimensions: int) -> list[tuple]:
    """Generate random vectors, a tight and a loose near-duplicate cluster, and exact duplicates, across two labels."""
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((600, dimensions))
    vectors[:150] = vectors[0] + 0.02 * rng.standard_normal((150, dimensions))
    vectors[150:300] = vectors[150] + 0.25 * rng.standard_normal((150, dimensions))
    vectors[560:] = vectors[[0, 160, 400, 401] * 10]
    return [
        (n, vector, int(n % 5 == 0))
        for n, vector in enumerate(rng.permutation(vectors).tolist())
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "per_pivot", "tile_rows"),
    [
        (3, 0.99, 10, 2_048),
        (4, 0.93, 25, 16),
        (32, 0.93, 40, 50),
        (8, 0.93, 2_048, 100),
    ],
)
def test_degrees_and_groups_match_brute_force(
    spark, dimensions, min_cosine, per_pivot, tile_rows
):
    rows = generate_embeddings(dimensions)
    size_params = {"vectors_per_pivot": per_pivot, "tile_rows": tile_rows}
    result_df = find_embedding_groups(
        create_small_dataframe(spark, rows, SCHEMA),
        min_cosine,
        block_column="label",
        **size_params,
    )
    assert collect_sorted_rows(result_df) == brute_force_groups(rows, min_cosine)


def test_strip_byte_limit_bounds_tile_size(spark, monkeypatch):
    tile_dfs = []
    original_fn = embedding_dedup._in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_in_tiles",
        lambda df: tile_dfs.append(original_fn(df)) or tile_dfs[0],
    )
    monkeypatch.setattr(embedding_dedup, "MAX_STRIP_BYTES", 50 * 32 * 8)
    rows = generate_embeddings(32)
    result_df = find_embedding_groups(
        create_small_dataframe(spark, rows, SCHEMA), 0.93, block_column="label"
    )
    assert collect_sorted_rows(result_df) == brute_force_groups(rows, 0.93)
    # A tile consists of two strips. Strips are hash-partitioned, so each has only approximately 50 rows.
    assert (
        max(
            row["count"]
            for row in tile_dfs[0]
            .groupBy(*embedding_dedup._TILE_KEYS)
            .count()
            .collect()
        )
        < 150
    )


@pytest.mark.parametrize(
    ("probes", "first_partner"), [(60, 0), (45, 10), (20, 20), (0, 0), (60, 60)]
)
def test_batched_pair_search_matches_brute_force(monkeypatch, probes, first_partner):
    monkeypatch.setattr(embedding_dedup, "_COSINES_PER_STEP", 7 * 60)
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((60, 3)))
    similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= 0.8, 1)).tolist()
    batches = embedding_dedup._find_near_pairs(vectors, probes, first_partner, 0.8)
    actual = [pair for batch in batches for pair in np.transpose(batch).tolist()]
    assert actual == [
        [left, right]
        for left, right in similar_pairs
        if left < probes and right >= first_partner
    ]


def test_matches_brute_force_with_broadcast_joins_disabled(spark):
    rows = generate_embeddings(16)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = find_embedding_groups(
            create_small_dataframe(spark, rows, SCHEMA),
            0.93,
            block_column="label",
            vectors_per_pivot=50,
        )
        assert collect_sorted_rows(result_df) == brute_force_groups(rows, 0.93)


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    vectors = 1 + 0.01 * np.random.default_rng(0).standard_normal((500, 8))
    tile_dfs = []
    original_fn = embedding_dedup._in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_in_tiles",
        lambda df: tile_dfs.append(original_fn(df)) or tile_dfs[0],
    )
    embeddings_df = create_small_dataframe(
        spark, [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    result_df = find_embedding_groups(
        embeddings_df, 0.93, vectors_per_pivot=20, tile_rows=20
    )
    assert collect_sorted_rows(result_df) == [(n, 499, 0, n == 0) for n in range(500)]
    assert tile_dfs[0].count() == 0


def test_invalid_vectors_match_nothing_and_edge_case_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
    ]
    duplicates = [
        (30, [1e200, 1e200], 1),
        (31, [1e-200, 1e-200], 1),
        (32, [2.0, 2.0], 1),
        (32, [2.0, 2.0], 1),
    ]
    duplicates.append((None, [3.0, 3.1], 1))
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows + duplicates, SCHEMA)
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 4, 30, n == 30) for n, _, _ in duplicates
    ]
    assert collect_sorted_rows(
        find_embedding_groups(
            embeddings_df, 0.93, block_column="label", vectors_per_pivot=1
        )
    ) == sort_rows(expected)
    assert (
        find_embedding_groups(
            embeddings_df.limit(0), 0.93, block_column="label"
        ).count()
        == 0
    )


def test_query_matches_brute_force(spark, tables):
    expected = brute_force_groups(load(spark, tables, "embeddings").collect(), 0.93)
    assert collect_sorted_rows(embedding_duplicates(spark, tables)) == expected
