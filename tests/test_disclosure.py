"""Tests that suppressed cells are unrecoverable and the linkage audit is exact without a pairwise join. All rows are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id

from tests.support import sort_rows, rows_moved, collect_sorted_rows
from wardlake.operators.disclosure import count_links_to_source
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.suppression import apply_complementary_suppression
from wardlake.queries import privacy, readmissions_sql

PEOPLE_SCHEMA = "id string, drivers string, address string, city string"


def assert_safe_without_oversuppression(cells: list[tuple]) -> None:
    """Assert that no suppressed cell can be derived and that every complementary suppression is necessary.

    Each cell holds a grouping level, three dimensions, any measures, and the small-cell and suppressed flags.
    """
    leaf_cells = [cell for cell in cells if cell[0] == 0]

    def get_leaf_mask(cell: tuple) -> list[bool]:
        return [
            all(cell[0] & 8 >> i or cell[i] == leaf[i] for i in (1, 2, 3))
            for leaf in leaf_cells
        ]

    agg_matrix = np.array([get_leaf_mask(cell) for cell in cells], float).reshape(
        len(cells), len(leaf_cells)
    )
    is_small, is_suppressed = (
        np.array([cell[i] for cell in cells], bool) for i in (-2, -1)
    )

    def get_derivable_mask(is_published: np.ndarray) -> np.ndarray:
        return np.isclose(
            agg_matrix
            @ np.linalg.pinv(agg_matrix[is_published], 1e-9)
            @ agg_matrix[is_published],
            agg_matrix,
            atol=1e-6,
        ).all(axis=1)

    assert (
        is_suppressed[is_small].all()
        and not get_derivable_mask(~is_suppressed)[is_suppressed].any()
    )
    for cell_index in np.flatnonzero(is_suppressed & ~is_small):
        assert get_derivable_mask(
            ~is_suppressed | (np.arange(len(cells)) == cell_index)
        )[is_small].any()


@pytest.mark.parametrize("seed", range(4))
def test_complementary_suppression_protects_random_tables(spark, seed):
    rng = random.Random(seed)
    group_keys = product(["f", "m", None], "abc", "wxyz")
    rows = [
        (*key, rng.choice([1, 4, 20, 30, 50, 90][: 3 + seed]))
        for key in group_keys
        if rng.random() < 0.8
    ]
    cube = create_small_dataframe(
        spark, rows, "a string, b string, c string, n int"
    ).cube("a", "b", "c")
    counts_df = cube.agg(
        grouping_id().cast("int").alias("level_no"), F.sum("n").alias("n")
    )
    cells = collect_sorted_rows(
        apply_complementary_suppression(
            counts_df.withColumn("suppressed", col("n") < 11), "abc"
        )
    )
    assert_safe_without_oversuppression(cells)
    assert all((n is None) == is_suppressed for *_, n, _, is_suppressed in cells)
    assert any(cell[-2:] == (False, True) for cell in cells)


def test_protected_subtotals_match_baseline_except_for_suppressed_cells(on_all_data):
    def check(data):
        cells = collect_sorted_rows(data.run(privacy.complementary_suppression))
        baseline_sql = readmissions_sql.RATES_WITH_SUBTOTALS
        for cell, expected in zip(cells, data.rows(baseline_sql), strict=True):
            assert (cell[:4], cell[-2]) == (expected[:4], expected[-1])
            assert cell[4:8] == (
                (None,) * 4 if cell[-1] else pytest.approx(expected[4:8])
            )
        assert_safe_without_oversuppression(cells)

    on_all_data(check)


def test_link_counts_match_brute_force_on_skewed_addresses(spark, both_ways):
    rng = random.Random(1)

    def make_people(prefix: str, count: int) -> list[tuple]:
        addresses = rng.choices([*range(3)] * 30 + [*range(60)], k=3 * count)
        return [
            (f"{prefix}{rng.randrange(count)}", None, str(address), "town")
            for address in addresses
        ]

    source_rows = make_people("s", 100)
    released_rows = make_people("r", 60)
    expected_links = {
        id_: {
            s[0]
            for r in released_rows
            if r[0] == id_
            for s in source_rows
            if s[2] == r[2]
        }
        for id_, *_ in released_rows
    }
    actual_df = count_links_to_source(
        *(
            create_small_dataframe(spark, rows, PEOPLE_SCHEMA)
            for rows in (released_rows, source_rows)
        )
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (id_, "address", len(ids), len(ids) == 1)
        for id_, ids in expected_links.items()
        if ids
    )


def test_shuffle_scales_linearly_with_ids_sharing_two_addresses(spark):
    def count_shuffled_rows(id_count: int) -> int:
        address_expr = "explode(array('shelter', 'hostel', string(id))) AS address"
        people_df = spark.range(id_count).selectExpr(
            "string(id) AS id", "string(NULL) AS drivers", address_expr, "'x' AS city"
        )
        with rows_moved(spark) as metrics:
            assert (
                count_links_to_source(people_df, people_df)
                .filter(col("source_patients") == id_count)
                .count()
                == id_count
            )
        return metrics["shuffled"]

    assert 1_000 < count_shuffled_rows(1_000) <= 2.1 * count_shuffled_rows(500)
