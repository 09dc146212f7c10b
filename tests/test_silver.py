"""Tests for publishing de-identified tables. All patient data is synthetic."""

from datetime import date

import pytest

from tests.support import (
    input_rows,
    is_token,
    get_join_types,
    collect_sorted_rows,
    read_parquet_as_text,
)
from wardlake.errors import QualityError, VerificationError
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.free_text import (
    MAX_LISTED_RECORDS,
    count_identifier_leaks,
    redact_descriptions,
)
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.silver import (
    publish_encounters,
    publish_patients,
    publish_shifted_encounters,
    quarantine_malformed,
    tokenize_tables,
    tokenized_table,
)
from wardlake.rules import PHI_AUDIT
from wardlake.schemas import DIRECT_IDENTIFIERS, PATIENT_COLUMNS, SILVER_COLUMNS

PATIENTS = [
    {
        **dict.fromkeys(DIRECT_IDENTIFIERS, "secret"),
        "id": "source-1",
        "birthdate": "1964-12-31",
        "city": "first",
    },
    {
        "id": "source-1",
        "zip": "02134",
        "income": " 52000 ",
        "fips": "91001.0",
        "city": "repeat",
    },
    {"id": "source-2", "city": "second"},
    {"city": "unnamed-1"},
    {"city": "unnamed-2"},
    {"id": "glued", "col30": ""},
]
ENCOUNTERS = [
    {
        "id": "visit-1",
        "patient": "source-1",
        "start": "2020-12-31",
        "stop": "2021-01-02",
        "description": "secret",
    },
    {"patient": "source-1", "start": "2021-01-20", "stop": "soon"},
    {"id": "visit-3", "patient": "SOURCE-1"},
    {"id": "visit-4"},
]


@pytest.fixture
def extract(spark):
    return input_rows(spark, "raw_patients", PATIENTS)


@pytest.fixture
def encounters(spark):
    return input_rows(spark, "raw_encounters", ENCOUNTERS)


def tokens_by_city(lake) -> dict[str, str]:
    return dict(
        collect_sorted_rows(lake.silver("patients").read().select("city", "id"))
    )


def test_publish_patients_removes_identifiers_and_reconciles_row_counts(extract, lake):
    version = publish_patients(extract, lake)
    assert version.change.summary == {
        "raw_rows": 6,
        "written_rows": 5,
        "quarantine_rows": 1,
        "erased_rows": 0,
    }
    assert tuple(lake.silver("patients").read().columns) == SILVER_COLUMNS
    published_text = read_parquet_as_text(f"{lake.root.path}/silver")
    assert not any(
        value in published_text for value in ("secret", "source-", "1964-12", "'02134'")
    )

    tokens = tokens_by_city(lake)
    assert all(map(is_token, tokens.values()))
    assert tokens["first"] == tokens["repeat"]
    assert len(set(tokens.values())) == 4


def test_version_failing_quality_gate_is_not_published(extract, lake):
    publish_patients(extract.dropna(subset="birthdate"), lake, gate=PHI_AUDIT)
    with pytest.raises(QualityError, match="birth_year_bucket not null"):
        publish_patients(extract, lake, gate=PHI_AUDIT)
    assert list(tokens_by_city(lake)) == ["first"]


def test_extract_without_overflow_columns_quarantines_no_rows(extract, lake):
    assert quarantine_malformed(extract.select(*PATIENT_COLUMNS), lake, "run") == 0
    assert read_parquet_as_text(lake.root.path) == ""


def test_quarantine_accepts_extracts_with_different_overflow_columns(extract, lake):
    narrow_df = extract.drop("col34", "col35")
    wide_df = extract.withColumnRenamed("col30", "col40")
    for run_id, df in {
        "1": narrow_df,
        "2": wide_df,
        "3": extract.select(*PATIENT_COLUMNS),
    }.items():
        quarantine_malformed(df, lake, run_id)
    quarantined_df = (
        lake.quarantine("patients").read().select("run_id", "col30", "col40")
    )
    assert collect_sorted_rows(quarantined_df) == [("1", "", None), ("2", None, "")]


@pytest.mark.parametrize(
    ("write", "fault"),
    [("append", "not one-to-one"), ("replace", "changed earlier tokens")],
    ids=["doubled", "changed"],
)
def test_corrupted_crosswalk_fails_verification(spark, extract, lake, write, fault):
    crosswalk = Crosswalk(lake)
    crosswalk.extend(extract.select("id"))
    conflicting_df = create_small_dataframe(
        spark,
        [("source-1", "another", 1)],
        "source_id string, token string, minted_in_run int",
    )
    getattr(crosswalk.table, write)(conflicting_df)
    with pytest.raises(VerificationError, match=fault):
        crosswalk.verify()


def test_silver_is_not_published_when_crosswalk_join_duplicates_rows(
    spark, extract, lake
):
    duplicate_mappings = [("source-2", "one", 1), ("source-2", "other", 1)]
    Crosswalk(lake).table.append(
        create_small_dataframe(
            spark,
            duplicate_mappings,
            "source_id string, token string, minted_in_run int",
        )
    )
    with pytest.raises(VerificationError, match="do not reconcile"):
        publish_patients(extract, lake)
    assert lake.silver("patients").current() is None


def test_encounters_use_silver_patient_tokens(extract, encounters, lake):
    publish_patients(extract, lake)
    publish_encounters(encounters, lake)
    token = tokens_by_city(lake)["first"]

    row_without_id, row_with_id = collect_sorted_rows(lake.silver("encounters").read())
    assert row_without_id[:4] == (None, token, 2021, None)
    assert is_token(row_with_id[0]) and row_with_id[1:4] == (token, 2020, 2)
    assert collect_sorted_rows(
        lake.quarantine("encounters").read().select("id", "quarantine_reason")
    ) == [
        ("visit-3", "unknown_patient"),
        ("visit-4", "missing_patient"),
    ]

    tokenize_tables({"encounters": encounters}, lake)
    assert (
        collect_sorted_rows(
            tokenized_table(lake, "encounters").read().select("patient")
        )
        == [(token,)] * 2
    )


def test_date_shift_is_consistent_per_patient_and_across_runs(
    extract, encounters, lake
):
    Crosswalk(lake).extend(extract.select("id"))
    versions = [publish_shifted_encounters(encounters, lake).number for _ in range(2)]
    first_run, second_run = (
        collect_sorted_rows(lake.restricted("shifted_encounters").read(version))
        for version in versions
    )
    assert first_run == second_run

    (_, start, stop, *_), (_, next_start, next_stop, *_) = first_run
    assert 1 <= (date(2020, 12, 31) - start).days <= 365
    assert ((stop - start).days, (next_start - stop).days, next_stop) == (2, 18, None)


@pytest.mark.parametrize(
    "namesakes", [0, MAX_LISTED_RECORDS], ids=["few_records", "crowded_id"]
)
def test_counts_and_redacts_patients_own_identifiers(spark, namesakes):
    patients = [
        {
            "id": "p",
            "first": "Zoë",
            "last": "Testé",
            "address": " 1 (Rear) St. ",
            "ssn": "",
        },
        {"id": "p", "address": "1 (Rear) St. Unit 2"},
        {"id": "q", "first": "İda", "last": "Other"},
        {"id": "r", "prefix": "Mrs.", "first": "Ann", "middle": "Bea", "last": "Quill"},
        {"id": "r", "maiden": "Zorn", "passport": "X12345678X"},
        *({"id": "p", "drivers": f"made-up-{i:02d}"} for i in range(namesakes)),
    ]
    expected = {
        ("p", "Seen ZOË TESTÉ, zoë testé."): "Seen [***], [***].",
        ("p", "x" * 20_000 + "\n1 (rear) st. unit 2!"): "x" * 20_000 + "\n[***]!",
        ("p", "Zoë's dog, zoëlogy"): "[***]'s dog, zoëlogy",
        ("p", "Zoe Teste at 1 (Rear) Stx"): "Zoe Teste at 1 (Rear) Stx",
        ("p", None): None,
        ("q", "Zoë Testé called"): "Zoë Testé called",
        ("q", "İda Other called"): "[***] called",
        (
            "r",
            "Mrs. Quill, born Zorn, passport X12345678X",
        ): "[***] [***], born [***], passport [***]",
        ("r", "Quill, Ann"): "[***], [***]",
        (
            "r",
            "Ann Bea Quill: annual heartbeat check",
        ): "[***] [***] [***]: annual heartbeat check",
        (
            "r",
            "Mail a77.quill@example.org or [kin@zorn.example]",
        ): "Mail [***] or [[***]]",
        (
            None,
            "Mail a.b@example.org or 555-000-0000 by 2020-01-01",
        ): "Mail [***] or [***] by [***]",
    }
    patients_df = input_rows(spark, "raw_patients", patients)
    indexed_rows = [(i, *key) for i, key in enumerate(expected)]
    notes_df = create_small_dataframe(
        spark, indexed_rows, "number int, patient string, description string"
    )

    assert collect_sorted_rows(
        count_identifier_leaks(patients_df, {"notes": notes_df})
    ) == [
        ("notes", "p", "address", 1),
        ("notes", "p", "name", 1),
        ("notes", "q", "name", 1),
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(redact_descriptions(notes_df, patients_df))
    ] == [(masked, masked != text) for (_, text), masked in expected.items()]


@pytest.mark.parametrize(
    "records", [1, MAX_LISTED_RECORDS + 1], ids=["listed", "crowded"]
)
def test_redaction_does_not_broadcast_based_on_size_estimates(
    spark, monkeypatch, both_ways, records
):
    patients_df = input_rows(
        spark,
        "raw_patients",
        [{"id": "p", "drivers": f"made-up-{n:02d}"} for n in range(records)],
    )
    notes_df = create_small_dataframe(
        spark,
        [("p", f"{n}: made-up-00") for n in range(9)],
        "patient string, description string",
    )
    assert get_join_types(
        spark, monkeypatch, lambda: redact_descriptions(notes_df, patients_df)
    ) == {"SortMergeJoin"}
