"""Tests that sampling rates are exponential tilts that meet the targets, and that copy counts track the rates."""

import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_unchanged,
    make_edge_case_rows,
)
from tests.support import sort_rows, get_physical_plan
from wardlake.errors import LakeError
from wardlake.llm import mixing
from wardlake.llm.mixing import (
    MixConfig,
    list_sources,
    mix_sources,
    plan_mix,
    allocate_budget,
)
from wardlake.llm.queries import source_mix
from wardlake.operators.frames import create_small_dataframe
from wardlake.sources.inputs import load

WEIGHTS = {"thinned": 1.0, "grown": 6.0, "capped": 3.0, None: 1.0}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["thinned"] * 300 + ["grown"] * 300 + ["capped"] * 20 + ["unlisted"] * 10
    rows = [
        (n, "w " * (1 + n * n % 97), "aa", source) for n, source in enumerate(sources)
    ]
    duplicates = [(1_000 + n, "one and the same " * 9, "aa", None) for n in range(300)]
    return create_small_dataframe(spark, rows + duplicates, DOCUMENT_SCHEMA)


def reference_budget_allocation(
    sizes: list[int], weights: list[float], budget: float
) -> list[float]:
    """Allocate the budget by weight, repeatedly capping sources at twice their size and redistributing the rest."""
    capped = set()
    while True:
        remaining_budget = budget - sum(2 * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2 * size if n in capped else remaining_budget * weights[n] / uncapped_weight
            for n, size in enumerate(sizes)
        ]
        if not (
            over_cap := {n for n, size in enumerate(sizes) if targets[n] > 2 * size}
        ):
            return targets
        capped |= over_cap


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_near_target(rows) -> None:
    deviation = sum(row.size * row.copies for row in rows) - rows[0].target
    assert abs(deviation) <= max(row.size for row in rows) / 2 + 0.1


@given(
    st.lists(
        st.tuples(st.integers(0, 999), st.sampled_from([1.0, 2.0, 5.0])), min_size=1
    ),
    st.floats(0, 3),
)
def test_budget_allocation_matches_reference(sources, scale):
    sizes, weights = map(list, zip(*sources, strict=True))
    budget = scale * sum(sizes)
    assert allocate_budget(sizes, weights, budget, 2) == pytest.approx(
        reference_budget_allocation(sizes, weights, budget), abs=1e-6
    )


def test_rates_are_exponential_tilts_that_meet_the_targets(corpus):
    groups = group_by_source(plan_mix(corpus, MixConfig(WEIGHTS, scale=0.9)).collect())
    assert {row.copies for row in groups.pop("unlisted")} == {0} and {
        row.copies for row in groups["capped"]
    } == {2}
    for rows in groups.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-6
        )
        tilts = [math.log(row.rate) / row.size for row in rows if row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        assert_near_target(rows)
    assert groups["thinned"][5].rate < 1 < groups["grown"][5].rate


@pytest.mark.parametrize(("scale", "max_copies"), [(0.001, 2), (0.5, 1), (3.0, 7)])
def test_mix_matches_planned_copies_regardless_of_partitioning(
    corpus, scale, max_copies
):
    planned_rows = plan_mix(corpus, MixConfig(WEIGHTS, scale, max_copies)).collect()
    mixed_df = mix_sources(corpus.repartition(3), MixConfig(WEIGHTS, scale, max_copies))
    assert (
        mixed_df.columns == corpus.columns
        and max(row.copies for row in planned_rows) <= max_copies
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in planned_rows}
    )
    for rows in group_by_source(planned_rows).values():
        assert_near_target(rows)


def test_each_edge_case_row_counts_as_a_document(odd_documents, no_documents):
    assert list_sources(odd_documents) == ["s0", "s1", "s2", None]
    weights = dict.fromkeys(list_sources(odd_documents), 1.0)
    plan_df = plan_mix(
        odd_documents.withColumnRenamed("lang", "size"), MixConfig(weights, scale=1.5)
    )
    rows = plan_df.drop("text").collect()
    expected = sort_rows(
        (n, len((text or "").split())) for n, text, *_ in make_edge_case_rows()
    )
    assert sort_rows((row.doc_id, row.size) for row in rows) == expected
    assert {row.copies for row in rows if not row.size} == {1}
    for group in group_by_source(rows).values():
        assert_near_target(group)
    assert_extra_columns_unchanged(mix_sources(odd_documents, MixConfig(weights)))
    assert mix_sources(no_documents, MixConfig({})).count() == 0


def test_rejects_too_many_sources(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(LakeError, match="at most 3 sources"):
        list_sources(corpus)


def test_query_meets_targets_without_python_udfs(spark, tables):
    result_df = source_mix(spark, tables)
    documents_df = load(spark, tables, "documents")
    groups = sorted(
        group_by_source(result_df.join(documents_df, "doc_id").collect()).items()
    )
    sizes = [sum(len(row.text.split()) for row in rows) for _, rows in groups]
    targets = reference_budget_allocation(
        sizes, [(5, 2, 1)[n % 3] for n in range(len(sizes))], 1.5 * sum(sizes)
    )
    for (_, rows), size, target in zip(groups, sizes, targets, strict=True):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert_near_target(rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
