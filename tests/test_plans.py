"""Check physical plans on small data to catch regressions that would slow queries down at scale."""

import re
from types import SimpleNamespace

import pytest

from tests.support import get_physical_plan, settings
from wardlake.errors import LakeError
from wardlake.queries.index import QUERIES
from wardlake.session import CHECKPOINT_SETTING, new_scratch_path


@pytest.fixture
def plan(spark, data_root):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield lambda name: get_physical_plan(
            QUERIES[name](spark, str(data_root / "sf0.001"))
        )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("resolve_patient_types", 1, 0),
        ("recover_glued_records", 1, 0),
        ("stable_patient_sample", 1, 0),
        ("demographics_view", 1, 0),
        ("readmission_flags", 1, 1),
        ("financial_summary", 1, 1),
        ("profile_correlations", 1, 1),
        ("approx_hot_keys", 1, 1),
        ("encounter_consent_status", 2, 1),
        ("care_episodes", 1, 2),
        ("consent_history", 1, 2),
        ("encounter_demographics", 2, 2),
        ("readmission_subtotals", 2, 3),
    ],
)
def test_queries_have_expected_scan_and_shuffle_counts(plan, name, scans, shuffles):
    physical_plan = plan(name)
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange ")) == (
        scans,
        shuffles,
    )
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", physical_plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("readmission_flags", "id start stop patient"),
        (
            "encounter_rule_checks",
            "id start stop patient total_claim_cost payer_coverage",
        ),
        ("approx_cost_quantiles", "encounterclass total_claim_cost"),
        ("financials_view", "id healthcare_expenses healthcare_coverage income"),
    ],
)
def test_unused_columns_are_pruned(plan, both_ways, name, columns):
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan(name))[1]
    assert re.findall(r"(\w+):", read_schema) == columns.split()


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: \[.*IsNull\(col28\)", plan("encounter_demographics")
    )
    assert re.search(
        r"PushedFilters: \[.*StringEndsWith\(file_path,.json.gz\)",
        plan("access_by_principal"),
    )


def test_top_n_limits_are_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("profile_top_values"))
    assert "TakeOrderedAndProject(limit=10" in plan("access_trail_check")


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
