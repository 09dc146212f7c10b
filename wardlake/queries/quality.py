"""Data quality queries. Results are returned whether the checks pass or fail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.operators.checks import Check, get_failure_examples, run_checks
from wardlake.operators.frames import report_per_table
from wardlake.operators.integrity import (
    count_foreign_key_violations,
    prepare_encounters_for_checks,
    repeated_keys,
)
from wardlake.plans.quality import check_table
from wardlake.rules import (
    ENCOUNTER_RULES,
    PHI_AUDIT,
    SAFE_HARBOR_AUDIT,
    SILVER_RULES,
    VALUE_RULES,
)
from wardlake.sources.inputs import (
    get_input_path,
    load,
    load_all,
    load_patients,
    read_table_or_parquet,
)
from wardlake.sources.lake import Lake

_AUDIT_COLUMNS = (
    "check_name",
    "success",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
)


def phi_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 17 protected health information (PHI) checks on the released patients.

    The checks verify that identifying columns are absent, ZIP codes are truncated, birth years are bucketed
    and IDs are tokenized. The audit reads the stored files rather than relying on catalog metadata, and each
    run writes a JSON report.
    """
    return _check_release(spark, data_dir, PHI_AUDIT, "phi_audit").select(
        *_AUDIT_COLUMNS
    )


def safe_harbor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the PHI audit plus the remaining Safe Harbor checks for a patient table.

    A table can pass the 17 PHI checks and still contain licence numbers, addresses, cities, sparsely
    populated ZIP areas or ages above 89. This suite of 26 checks covers those too.
    """
    return _check_release(spark, data_dir, SAFE_HARBOR_AUDIT, "phi_audit").select(
        *_AUDIT_COLUMNS
    )


def quality_ruleset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eight silver quality gate rules on the released patients.

    ``observed`` is the row count, column count or fraction of valid values. Each run's results are stored,
    and failed rules are logged as a warning.
    """
    outcomes_df = _check_release(spark, data_dir, SILVER_RULES, "quality_rules")
    return outcomes_df.select(
        col("check_name").alias("rule_name"), "observed", "success"
    )


def check_failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent failing values for each value rule, to help diagnose the cause."""
    return get_failure_examples(load(spark, data_dir, "released_patients"), VALUE_RULES)


def encounter_rule_checks(
    spark: SparkSession, data_dir: str, more_checks: Sequence[Check] = ()
) -> DataFrame:
    """Validate raw encounters for cross-column consistency and against patient birth and death dates.

    The checks detect missing IDs, unparseable or reversed timestamps, coverage exceeding the cost, and
    encounters before birth or after death. To add a check, pass ``RowCheck(name, condition)`` in ``more_checks``.
    """
    patients_df = load_patients(spark, data_dir)
    encounters_df = prepare_encounters_for_checks(
        load(spark, data_dir, "raw_encounters"), patients_df, from_storage=True
    )
    return run_checks(encounters_df, [*ENCOUNTER_RULES, *more_checks]).selectExpr(
        "check_name",
        "checked_count AS checked_rows",
        "unexpected_count AS violations",
        "success",
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and mismatched foreign keys across patients, encounters, conditions and claims.

    An inner join would silently drop these rows. A mismatch is a condition or claim whose encounter exists
    but belongs to another patient.
    """
    patients_df = load_patients(spark, data_dir)
    encounters_df = load(spark, data_dir, "raw_encounters")
    child_tables = load_all(spark, data_dir, "raw_conditions", "raw_claims")
    patient_violations_df = count_foreign_key_violations(
        patients_df, {"raw_encounters": encounters_df, **child_tables}, "patient"
    )
    encounter_violations_df = count_foreign_key_violations(
        encounters_df, child_tables, "encounter", owner="patient"
    )
    return patient_violations_df.union(encounter_violations_df).withColumnRenamed(
        "mismatch_rows", "patient_mismatch_rows"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs, distinguishing exact duplicates from conflicting records.

    ``versions`` is 1 for exact duplicates; otherwise ``differing_columns`` lists the conflicting columns.
    The load date (``loaded_on``) is excluded from the comparison.
    """
    tables = load_all(
        spark,
        data_dir,
        "raw_patients",
        "raw_encounters",
        "raw_claims",
        "released_patients",
    )
    return report_per_table(tables, partial(repeated_keys, ignore=["loaded_on"]))


def _check_release(
    spark: SparkSession, data_dir: str, checks: Sequence[Check], suite: str
) -> DataFrame:
    source_path = get_input_path(data_dir, "released_patients")
    return check_table(
        read_table_or_parquet(spark, source_path),
        checks,
        Lake.scratch(spark),
        suite=suite,
        source=source_path,
    ).outcomes
