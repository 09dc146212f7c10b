"""Tests that de-identification queries return the expected rows, allowing for random tokens, date shifts and flags."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import sort_rows, is_token, collect_sorted_rows
from wardlake.queries import consent, deidentification, deidentification_sql, streams
from wardlake.queries.shared_sql import PATIENTS_CTE


def group_rows_by(table, key_column: str, ignore: tuple[str, ...] = ()) -> Counter:
    """Group rows by ``key_column`` and count identical groups, omitting the key. Each null key forms its own group."""
    value_columns = [
        name for name in table.column_names if name != key_column and name not in ignore
    ]
    groups = defaultdict(list)
    for index, (key, *values) in enumerate(
        collect_sorted_rows(table.select([key_column, *value_columns]))
    ):
        groups[index if key is None else key].append(values)
    return Counter(tuple(sort_rows(rows)) for rows in groups.values())


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (
            deidentification.deidentify_patients,
            deidentification_sql.GENERALIZED_PATIENTS,
            ("id",),
        ),
        (
            deidentification.deidentify_patients_strict,
            deidentification_sql.STRICTLY_GENERALIZED_PATIENTS,
            ("id",),
        ),
        (
            deidentification.patient_token_crosswalk,
            deidentification_sql.TOKENIZATION_RUNS,
            ("token",),
        ),
        (
            deidentification.tokenize_clinical_tables,
            deidentification_sql.ROWS_PER_PATIENT,
            ("token",),
        ),
        (
            streams.stream_deidentify_patients,
            deidentification_sql.GENERALIZED_LINES,
            ("id",),
        ),
        (
            deidentification.deidentify_encounters,
            deidentification_sql.GENERALIZED_ENCOUNTERS,
            ("patient_token", "encounter_token"),
        ),
    ],
    ids=[
        "patients",
        "strict_patients",
        "crosswalk",
        "clinical_tables",
        "streamed_patients",
        "encounters",
    ],
)
def test_tokens_consistently_replace_source_ids(on_all_data, query, statement, columns):
    def check(data):
        actual = data.run(query)
        expected = data.sql(statement)
        assert actual.column_names == expected.column_names
        for column in columns:
            tokens = set(actual[column].drop_null().to_pylist())
            assert all(map(is_token, tokens))
            assert tokens.isdisjoint(expected[column].to_pylist())
            assert actual[column].null_count == (
                expected[column].null_count if column == "encounter_token" else 0
            )
            assert group_rows_by(actual, column, columns) == group_rows_by(
                expected, column, columns
            )

    on_all_data(check)


def test_date_shift_preserves_encounter_intervals_per_patient(on_all_data):
    relative_dates_sql = """
        SELECT * REPLACE (start_date - min(least(start_date, stop_date)) OVER patient AS start_date,
                          stop_date - min(least(start_date, stop_date)) OVER patient AS stop_date)
        FROM ({}) WINDOW patient AS (PARTITION BY patient_token)"""

    def check(data):
        data.run(deidentification.date_shifted_encounters)
        shifted = data.sql(relative_dates_sql.format("FROM result"))
        unshifted = data.sql(
            relative_dates_sql.format(deidentification_sql.UNSHIFTED_ENCOUNTERS)
        )
        assert group_rows_by(shifted, "patient_token") == group_rows_by(
            unshifted, "patient_token"
        )

    on_all_data(check)


def test_consent_dimension_flags_about_five_percent_for_erasure(on_all_data):
    def check(data):
        row_count = data.run(consent.consent_dimension).num_rows
        assert data.rows("SELECT id FROM result") == data.rows(
            "SELECT id FROM released_patients"
        )
        flagged_count = data.value(
            "SELECT count(*) FROM result WHERE erasure_requested"
        )
        assert abs(flagged_count - 0.05 * row_count) <= 3 + 1.2 * row_count**0.5
        valid_count_sql = """
            SELECT count(*) FROM result
            WHERE consent_given AND consent_date = DATE '2023-01-01' AND erasure_requested IS NOT NULL
              AND erasure_date IS NOT DISTINCT FROM if(erasure_requested, DATE '2024-06-01', NULL)
              AND last_updated = (SELECT max(last_updated) FROM result)"""
        assert data.value(valid_count_sql) == row_count

    on_all_data(check)


def test_redaction_matches_python_reference(on_all_data):
    identifiers_sql = f"""WITH {PATIENTS_CTE}
        SELECT id, trim(unnest([ssn, drivers, passport, address, birthdate, deathdate, "first" || ' ' || "last"]), ' '),
               false FROM patients
        UNION ALL
        SELECT id, trim(unnest([prefix, "first", middle, "last", suffix, maiden, lat, lon]), ' '), true FROM patients"""
    email_pattern = r"([\w.-]|\[\*\*\*\])+@([A-Za-z\d-]|\[\*\*\*\])+\.[A-Za-z]+"
    generic_phi_pattern = re.compile(
        r"\d{3}-\d{2,3}-\d{4}|D\d{8}|\d{4}-\d\d-\d\d|" + email_pattern, re.ASCII
    )

    def check(data):
        patterns_by_patient = defaultdict(list)
        for patient_id, value, is_word in sorted(
            data.rows(identifiers_sql), key=lambda row: -len(row[1] or "")
        ):
            if patient_id is not None and value:
                patterns_by_patient[patient_id].append(
                    rf"(?<![^\W_]){re.escape(value)}(?![^\W_])"
                    if is_word
                    else re.escape(value)
                )

        def redact(patient_id, text):
            if text and patterns_by_patient[patient_id]:
                text = re.sub(
                    "|".join(patterns_by_patient[patient_id]),
                    "[***]",
                    text,
                    flags=re.IGNORECASE,
                )
            return text and generic_phi_pattern.sub("[***]", text)

        encounters = data.rows("SELECT id, patient, description FROM raw_encounters")
        expected = [
            (id_, redact(patient_id, text), redact(patient_id, text) != text)
            for id_, patient_id, text in encounters
        ]
        assert collect_sorted_rows(
            data.run(deidentification.redact_encounter_descriptions)
        ) == sort_rows(expected)

    on_all_data(check)
