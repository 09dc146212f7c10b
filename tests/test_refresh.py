"""Tests for the raw-to-gold refresh pipeline's quality gate and resume behavior."""

import pytest

from tests.support import input_rows, reopen_lake, collect_sorted_rows
from wardlake.errors import LakeError, QualityError
from wardlake.plans.refresh import RefreshPipeline

VALID_PATIENT_FIELDS = {
    "birthdate": "1970-01-01",
    "race": "other",
    "gender": "F",
    "zip": "02134",
}
DAYS = ("2020-01-01", "2020-01-09")


def make_input_dfs(spark, **overrides):
    patients = [
        {"id": "a", **VALID_PATIENT_FIELDS, **overrides},
        {"id": "erased", **VALID_PATIENT_FIELDS},
        {"id": "glued", "col28": "x"},
    ]
    encounters = [
        {"id": day, "patient": p, "start": day, "stop": day}
        for p in ("a", "erased")
        for day in DAYS
    ]
    tables = {
        "raw_patients": patients,
        "raw_encounters": encounters,
        "erasure_requests": [{"id": "erased"}],
    }
    return [input_rows(spark, name, records) for name, records in tables.items()]


def test_failed_checks_preserve_previous_silver_unless_warn_only(spark, lake):
    RefreshPipeline(*make_input_dfs(spark), lake, "earlier").run()
    strict_pipeline = RefreshPipeline(
        *make_input_dfs(spark, gender="?"), reopen_lake(lake), "run"
    )
    with pytest.raises(QualityError, match="gender_domain"):
        strict_pipeline.run()
    assert collect_sorted_rows(lake.silver("patients").read().select("gender")) == [
        ("F",)
    ]
    expected_reports = [
        f"{suite}_{run_id}.json"
        for suite in ("phi_audit", "quality_rules")
        for run_id in ("earlier", "run")
    ]
    assert (lake.root / "audit" / "reports").names() == expected_reports
    with pytest.raises(LakeError, match="has not finished"):
        strict_pipeline.totals()

    spark.sql("CREATE DATABASE refreshed")
    warn_only_pipeline = RefreshPipeline(
        *make_input_dfs(spark, gender="?"),
        reopen_lake(lake),
        "run",
        warn_only=True,
        database="refreshed",
    )
    assert warn_only_pipeline.run() == ["silver", "checks", "consent", "views", "gold"]
    assert collect_sorted_rows(
        spark.newSession().table("refreshed.vw_patient_demographics").select("gender")
    ) == [("?",)]


def test_failed_run_succeeds_on_retry_with_corrected_input(spark, lake):
    with pytest.raises(QualityError):
        RefreshPipeline(*make_input_dfs(spark, gender="?"), lake, "run").run()
    assert RefreshPipeline(*make_input_dfs(spark), reopen_lake(lake), "run").run(
        stop_after="checks"
    ) == ["silver", "checks"]
