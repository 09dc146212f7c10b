"""Check that every deterministic query matches its DuckDB reference SQL on every dataset."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows
from wardlake.queries import (
    access,
    access_sql,
    consent,
    consent_sql,
    deidentification,
    deidentification_sql,
    ingestion,
    ingestion_sql,
    lakehouse,
    lakehouse_sql,
    privacy,
    privacy_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    readmissions,
    readmissions_sql,
    streams,
    streams_sql,
    versions,
    versions_sql,
)

SQL_BY_QUERY = {
    ingestion.load_patient_csv: ingestion_sql.LOADED_PATIENT_LINES,
    ingestion.csv_file_reconciliation: ingestion_sql.LINES_PER_FILE,
    ingestion.recover_glued_records: ingestion_sql.RECOVERED_RECORDS,
    ingestion.resolve_patient_types: ingestion_sql.TYPED_PATIENTS,
    ingestion.load_encounters: ingestion_sql.CURRENT_ENCOUNTERS,
    ingestion.infer_column_types: ingestion_sql.INFERRED_TYPES,
    ingestion.catalog_schema_drift: ingestion_sql.CATALOG_DRIFT,
    deidentification.encounter_demographics: deidentification_sql.ENCOUNTER_DEMOGRAPHICS,
    deidentification.demographics_view: deidentification_sql.ANALYST_COLUMNS,
    deidentification.financials_view: deidentification_sql.FINANCE_COLUMNS,
    privacy.identifier_column_audit: privacy_sql.IDENTIFIER_COLUMNS,
    privacy.phi_pattern_scan: privacy_sql.PATTERN_HITS,
    privacy.identifier_value_leaks: privacy_sql.OWN_VALUE_LEAKS,
    privacy.reidentification_risk: privacy_sql.CLASS_SIZES,
    privacy.generalize_to_k_anonymity: privacy_sql.K_ANONYMOUS_PATIENTS,
    privacy.diagnosis_disclosure_risk: privacy_sql.DIAGNOSIS_EXPOSURE,
    privacy.recoverable_suppressed_cells: privacy_sql.RECOVERABLE_CELLS,
    privacy.release_linkage_audit: privacy_sql.LINKS_TO_SOURCE,
    privacy.patient_identity_clusters: privacy_sql.IDENTITY_CLUSTERS,
    quality.phi_audit_report: quality_sql.PHI_AUDIT_OUTCOMES,
    quality.safe_harbor_audit: quality_sql.SAFE_HARBOR_OUTCOMES,
    quality.quality_ruleset: quality_sql.RULE_OUTCOMES,
    quality.check_failure_examples: quality_sql.FAILURE_EXAMPLES,
    quality.encounter_rule_checks: quality_sql.ENCOUNTER_CHECK_OUTCOMES,
    quality.referential_integrity: quality_sql.FOREIGN_KEY_VIOLATIONS,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    profiling.patient_profile: profiling_sql.PATIENT_PROFILE,
    profiling.profile_first_rows: profiling_sql.FIRST_LINES_PROFILE,
    profiling.profile_top_values: profiling_sql.TOP_VALUES,
    profiling.profile_numeric_columns: profiling_sql.NUMERIC_PROFILE,
    profiling.profile_histograms: profiling_sql.HISTOGRAMS,
    profiling.profile_correlations: profiling_sql.CORRELATIONS,
    profiling.profile_category_associations: profiling_sql.ASSOCIATIONS,
    profiling.delivery_drift: profiling_sql.DELIVERY_DRIFT,
    profiling.financial_summary: profiling_sql.FINANCES_BY_COHORT,
    versions.upsert_patients: versions_sql.MERGED_PATIENTS,
    versions.patients_as_of: versions_sql.EARLIER_VERSIONS,
    versions.snapshot_diff: versions_sql.FIELD_CHANGES,
    versions.expire_snapshots: versions_sql.RETAINED_VERSIONS,
    versions.gated_publish: versions_sql.DELIVERY_VALIDATION_OUTCOMES,
    versions.migrate_to_versioned_table: versions_sql.MIGRATED_RELEASE,
    versions.evolve_release_schema: versions_sql.EVOLVED_RELEASE,
    versions.recover_failed_publish: versions_sql.RECOVERY_PHASES,
    consent.consent_history: consent_sql.CONSENT_PERIODS,
    consent.encounter_consent_status: consent_sql.CONSENT_AT_ENCOUNTERS,
    consent.erase_patients: consent_sql.PATIENTS_AFTER_ERASURE,
    consent.erasure_cascade: consent_sql.ERASURE_CERTIFICATE,
    consent.erasure_scope_by_person: consent_sql.REQUESTS_PER_PERSON,
    consent.arrivals_after_erasure: consent_sql.LATE_ARRIVALS,
    readmissions.readmission_summary: readmissions_sql.DEMOGRAPHIC_SUMMARY,
    readmissions.readmission_flags: readmissions_sql.PREVIOUS_ENCOUNTER_FLAGS,
    readmissions.inpatient_readmission_flags: readmissions_sql.INPATIENT_FLAGS,
    readmissions.consented_readmission_summary: readmissions_sql.CONSENTED_RATES,
    readmissions.readmission_monthly_trend: readmissions_sql.MONTHLY_TREND,
    readmissions.readmission_subtotals: readmissions_sql.RATES_WITH_SUBTOTALS,
    readmissions.readmission_by_condition: readmissions_sql.READMISSIONS_BY_CONDITION,
    readmissions.readmission_by_organization: readmissions_sql.READMISSIONS_BY_ORGANIZATION,
    readmissions.readmission_cost_by_payer: readmissions_sql.COST_BY_PAYER,
    readmissions.care_episodes: readmissions_sql.EPISODES_OF_CARE,
    readmissions.readmission_late_corrections: readmissions_sql.RESTATED_MONTHS,
    access.access_trail_check: access_sql.LATEST_EVENTS_OF_DAY,
    access.flatten_access_log: access_sql.STORAGE_EVENTS,
    access.access_trail_coverage: access_sql.TRAIL_COVERAGE,
    access.access_by_principal: access_sql.ACCESS_BY_PRINCIPAL,
    access.direct_access_violations: access_sql.DIRECT_ACCESS,
    access.access_denied_report: access_sql.DENIED_ACTIONS,
    access.phi_copy_lineage: access_sql.COPY_LINEAGE,
    streams.stream_erasure: streams_sql.LIVE_PATIENTS,
    streams.stream_readmission_counts: streams_sql.READMISSIONS_PER_PATIENT,
    streams.stream_quality_monitor: streams_sql.DAILY_QUALITY_METRICS,
    streams.stream_claim_matching: streams_sql.MATCHED_CLAIMS,
    streams.stream_access_hourly: streams_sql.HOURLY_ACCESS,
    streams.stream_access_sessions: streams_sql.ACCESS_SESSIONS,
    lakehouse.lakehouse_refresh: lakehouse_sql.RUN_TOTALS,
    lakehouse.serve_live_tables: lakehouse_sql.PUBLISHED_METRICS,
    consent.purge_erased_patients: consent_sql.PURGED_REQUESTS,
    versions.retract_delivery: versions_sql.PATIENTS_AFTER_RETRACTION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(on_all_data, query):
    on_all_data(
        lambda dataset: assert_same_rows(
            dataset.run(query), dataset.sql(SQL_BY_QUERY[query])
        )
    )


@pytest.mark.parametrize(
    ("query", "run_time", "statement"),
    [
        (consent.merge_consent_events, "last_updated", consent_sql.CURRENT_CONSENT),
        (versions.snapshot_history, "committed_at", versions_sql.DELIVERY_METRICS),
        (
            ingestion.quarantine_malformed_patients,
            "quarantine_ts",
            ingestion_sql.QUARANTINE_HISTORY,
        ),
    ],
    ids=["merge_consent_events", "snapshot_history", "quarantine_malformed_patients"],
)
def test_query_matches_sql_excluding_run_timestamp(
    on_all_data, query, run_time, statement
):
    def check(dataset):
        result = dataset.run(query)
        assert result[run_time].null_count == 0
        assert_same_rows(result.drop_columns(run_time), dataset.sql(statement))

    on_all_data(check)


def test_compaction_preserves_rows_and_writes_single_file(on_all_data):
    def check(dataset):
        result = dataset.run(versions.compact_table_files)
        assert_same_rows(
            result.drop_columns(["data_file", "file_bytes"]),
            dataset.sql("FROM raw_encounters"),
        )
        files = dataset.rows("SELECT DISTINCT data_file, file_bytes FROM result")
        assert len(files) == min(1, len(result))
        assert all(
            Path(path.removeprefix("file:")).stat().st_size == size
            for path, size in files
        )

    on_all_data(check)
