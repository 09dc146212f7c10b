"""Tests for data quality checks and their reports."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    input_rows,
    get_physical_plan,
    collect_sorted_rows,
    make_source_id,
)
from wardlake.errors import QualityError
from wardlake.operators.checks import RowCheck, expect_complete, run_checks
from wardlake.operators.deidentify import PROFILES, generalize_patients
from wardlake.plans.quality import check_table
from wardlake.rules import FULL_PHI_AUDIT, PHI_AUDIT, SAFE_HARBOR_AUDIT, SILVER_RULES

VALID_PATIENT = {
    "id": make_source_id(10),
    "birthdate": "1921-07-14",
    "race": "other",
    "gender": "F",
    "zip": "02134",
}


@pytest.fixture
def extract(spark):
    return input_rows(spark, "raw_patients", [VALID_PATIENT])


@pytest.fixture
def silver(extract):
    return generalize_patients(extract)


def failed(df, checks) -> set[str]:
    return {
        name
        for name, success in collect_sorted_rows(
            run_checks(df, checks).select("check_name", "success")
        )
        if not success
    }


@pytest.mark.parametrize(
    ("column", "value", "failures"),
    [
        ("gender", "M", set()),
        ("gender", "m", {"gender_domain"}),
        ("zip", "02134", {"zip_format", "zip values <= 3 chars"}),
        ("zip", "", {"zip_format"}),
        ("id", make_source_id(10) + "\n", {"id_format", "id matches UUID format"}),
        ("birth_year_bucket", 1962, {"birth_year_bucket divisible by 5"}),
        ("SSN", "", {"column_count", "column 'ssn' absent"}),
        ("maiden", "", {"column_count", "column 'maiden' absent"}),
    ],
    ids=[
        "sound",
        "gender",
        "full_zip",
        "empty_zip",
        "newline",
        "bucket",
        "ssn",
        "maiden",
    ],
)
def test_each_violation_fails_only_expected_checks(silver, column, value, failures):
    assert (
        failed(silver.withColumn(column, lit(value)), SILVER_RULES + FULL_PHI_AUDIT)
        == failures
    )


def test_missing_column_fails_its_checks(silver):
    assert failed(silver.drop("zip"), PHI_AUDIT) == {"zip values <= 3 chars"}


def test_stricter_profiles_fail_fewer_safe_harbor_checks(extract):
    rural_df = extract.withColumn("zip", lit("03601"))
    zip_population_checks = {"zip area above 20,000 people"}
    location_checks = {
        f"column '{name}' absent" for name in ("birthplace", "city", "county", "fips")
    }
    failures_by_profile = {
        name: failed(generalize_patients(rural_df, profile), SAFE_HARBOR_AUDIT)
        for name, profile in PROFILES.items()
    }
    assert failures_by_profile == {
        "standard": zip_population_checks
        | location_checks
        | {"oldest patients pooled"},
        "strict": zip_population_checks,
        "safe-harbor": set(),
    }


def test_completeness_must_strictly_exceed_threshold(spark):
    df = spark.range(200).selectExpr(
        "nullif(id, 0) AS one_gap", "nullif(id % 100, 0) AS two_gaps"
    )
    assert failed(
        df, [expect_complete(name, name, share_above=0.99) for name in df.columns]
    ) == {"two_gaps"}


def test_custom_checks_skip_null_results_and_run_in_single_scan(spark):
    df = spark.range(10).selectExpr("id", "nullif(id, 9) AS limit")
    results_df = run_checks(
        df, [RowCheck("small", col("id") < 7), RowCheck("even", "limit % 2 = 0")]
    )
    assert collect_sorted_rows(
        results_df.select("check_name", "checked_count", "unexpected_count")
    ) == [
        ("even", 9, 4),
        ("small", 10, 3),
    ]
    assert get_physical_plan(results_df).count("Range (") == 1


def test_each_run_writes_audit_results_and_report(silver, lake):
    check_table(silver, PHI_AUDIT, lake, suite="phi_audit", source="sound").enforce()
    invalid_df = silver.union(silver.withColumn("zip", lit("02134")))
    report = check_table(
        invalid_df, PHI_AUDIT, lake, suite="phi_audit", source="faulty", examples=5
    )
    with pytest.raises(QualityError, match="zip values"):
        report.enforce()

    saved_report = json.loads(Path(report.path).read_text())
    results = {result["check"]: result for result in saved_report.pop("results")}
    assert saved_report.pop("run_timestamp")
    assert saved_report == {
        "source": "faulty",
        "row_count": 2,
        "checks_passed": 16,
        "checks_total": 17,
        "all_pass": False,
    }
    assert list(results) == [check.name for check in PHI_AUDIT]
    detail = results["zip values <= 3 chars"]["detail"]
    assert (detail["unexpected_percent"], detail["partial_unexpected_list"]) == (
        50.0,
        ["02134"],
    )
    assert lake.audit("phi_audit").read().count() == 2 * 17
