"""Tests for profiling degenerate columns and for the job that saves a full table profile."""

import pytest

from tests.support import collect_sorted_rows
from wardlake.operators.associations import compute_associations
from wardlake.operators.numeric_profile import (
    compute_correlations,
    describe_numeric_columns,
    compute_histograms,
)
from wardlake.plans.profiling import profile_table


@pytest.fixture
def rows(spark):
    """Return an unevenly partitioned DataFrame, so that merging partition means introduces rounding errors."""
    columns = [
        "id AS rising",
        "-3.3D * id AS falling",
        "0.1D AS constant",
        "double('NaN') AS unreadable",
    ]
    return spark.range(0, 100, 1, 9).selectExpr(
        *columns, "string(id % 2) AS parity", "string(id % 4) AS quarter"
    )


def test_correlation_is_null_for_constant_column(rows):
    assert collect_sorted_rows(
        compute_correlations(rows, ["rising", "falling", "constant"])
    ) == [
        ("falling", "constant", 100, None),
        ("rising", "constant", 100, None),
        ("rising", "falling", 100, pytest.approx(-1)),
    ]


def test_associations_are_asymmetric_and_null_for_constant_target(rows):
    associations_df = compute_associations(
        rows, ["parity", "quarter"], ["constant"]
    ).drop("measure", "row_count")
    assert collect_sorted_rows(associations_df) == [
        ("parity", "constant", None),
        ("parity", "quarter", pytest.approx(0.5)),
        ("quarter", "constant", None),
        ("quarter", "parity", pytest.approx(1)),
    ]


def test_distributions_of_constant_and_all_nan_columns(rows):
    columns = ["constant", "unreadable"]
    stats_df = describe_numeric_columns(rows, columns).select(
        "column_name", "value_count", "p95", "skew"
    )
    assert collect_sorted_rows(stats_df) == [
        ("constant", 100, 0.1, None),
        ("unreadable", 0, None, None),
    ]
    assert collect_sorted_rows(compute_histograms(rows, columns, bins=2)) == [
        ("constant", 0, 0.1, 0.1, 100),
        ("constant", 1, 0.1, 0.1, 0),
    ]


def test_profile_table_includes_only_applicable_sections(rows, lake):
    sections = profile_table(rows.select("rising", "parity"), lake, "things")
    assert {name: section.count() for name, section in sections.items()} == {
        "texts": 1,
        "top_values": 2,
        "numbers": 1,
        "histograms": 10,
    }
    assert lake.restricted("profile_things_numbers").current()
