"""Test connected components and shortest paths against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql.functions import col

from tests.support import sort_rows, input_rows, collect_sorted_rows
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.graph import connected_components, find_nearest_origins
from wardlake.operators.identity import build_identity_clusters


def test_connected_components_on_chain_star_and_random_edges(spark, both_ways):
    rng = random.Random(4)
    edges = [
        *pairwise(range(200)),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(2_000, 2_150), rng.randrange(2_000, 2_150)) for _ in range(90)
    ]

    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [nodes for nodes in expected if nodes & edge]
        expected = [nodes for nodes in expected if not nodes & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(create_small_dataframe(spark, edges, "a int, b int"))
    ):
        actual[component].add(node)
    assert sorted(actual.values(), key=min) == sorted(expected, key=min)


def test_find_nearest_origins_handles_chains_cycles_and_shortcuts(spark, both_ways):
    rng = random.Random(5)
    chain_nodes = [f"c{i}" for i in range(120)]
    random_nodes = [f"t{i}" for i in range(40)]
    edges = [
        ("origin2", "c0"),
        *pairwise(chain_nodes),
        ("c119", "c60"),
        ("origin1", "c100"),
        ("origin3", "c100"),
    ]
    edges += [
        ("origin1", "t0"),
        ("origin2", "t1"),
        ("x", "y"),
        ("y", "x"),
        ("y", "c5"),
        ("c7", "c7"),
    ]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(70)]

    expected, frontier, hops = (
        {},
        {source: source for source, _ in edges if source.startswith("origin")},
        0,
    )
    while frontier:
        reached, hops = defaultdict(list), hops + 1
        for source, target in edges:
            if source in frontier and target not in expected:
                reached[target].append(frontier[source])
        frontier = {target: min(origins) for target, origins in reached.items()}
        expected |= {
            target: (target, hops, origin) for target, origin in frontier.items()
        }

    edges_df = create_small_dataframe(spark, edges, "source string, target string")
    assert collect_sorted_rows(
        find_nearest_origins(edges_df, col("source").startswith("origin"))
    ) == sort_rows(expected.values())


def test_identity_clusters_match_identifiers_only_within_same_column(spark):
    # All identifiers are synthetic.
    patients = [
        {"id": "a", "ssn": "999-00-0001"},
        {"id": "b", "ssn": "999-00-0001", "passport": "x1"},
        {"id": "c", "passport": " X1 "},
        {"id": "d", "drivers": "X1", "ssn": "000-00-0000", "passport": " "},
        {"id": "e", "ssn": "000-00-0000", "passport": ""},
        {"ssn": "999-00-0001", "drivers": "X1"},
    ]
    assert collect_sorted_rows(
        build_identity_clusters(input_rows(spark, "raw_patients", patients))
    ) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
