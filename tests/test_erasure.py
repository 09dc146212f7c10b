"""Tests that erasure removes a patient from the lake's data files. All patients are synthetic."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    input_rows,
    reopen_lake,
    collect_sorted_rows,
    make_source_id,
    read_parquet_as_text,
)
from wardlake.errors import VersionError
from wardlake.operators.erasure_scope import expand_requests_to_linked_ids
from wardlake.operators.frames import create_small_dataframe
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.erasure import erase_everywhere, erase_requested_ids
from wardlake.plans.holdings import EXEMPT_TABLES
from wardlake.plans.ingest import load_typed_encounters, quarantine_overflow_lines
from wardlake.plans.profiling import profile_patients
from wardlake.plans.silver import publish_encounters, publish_patients

LEAVING = make_source_id(1)
STAYING = make_source_id(2)
ERASED_SSN = "999-00-0001"
REQUEST_DATE = date(2025, 1, 1)


def make_erasure_requests(spark, *ids):
    return input_rows(
        spark,
        "erasure_requests",
        [{"id": id_, "requested_on": REQUEST_DATE} for id_ in ids],
    )


@pytest.fixture
def tokens(spark, lake) -> dict[str, str]:
    """Populate the lake and return a mapping of patient ID to token."""
    patients = [{"id": LEAVING, "ssn": ERASED_SSN}, {"id": STAYING}]
    patients += [
        {"id": "broken", "last": f"Test{id_}", "col28": "x"}
        for id_ in (LEAVING, STAYING)
    ]
    encounters_df = input_rows(
        spark,
        "raw_encounters",
        [{"patient": id_} for id_ in (LEAVING, LEAVING, STAYING, None)],
    )
    overflow_line = {
        "file_name": "patients.csv",
        "line_text": f"broken,Test{LEAVING}" + "," * 27,
    }

    publish_patients(input_rows(spark, "raw_patients", patients), lake)
    profile_patients(input_rows(spark, "raw_patients", patients), lake)
    publish_encounters(encounters_df, lake)
    load_typed_encounters(
        encounters_df.withColumns(
            {"id": lit("visit"), "start": lit("2020-01-01")}
        ).limit(1),
        lake,
    )
    lake.restricted("raw_encounters").replace(encounters_df)
    quarantine_overflow_lines(
        input_rows(spark, "patient_lines", [overflow_line]), lake, "load"
    )
    return dict(collect_sorted_rows(Crosswalk(lake).lookup("id", "token")))


def remove_folders_as_owner(folders: list[str]) -> None:
    for folder in folders:
        shutil.rmtree(folder)


def assert_erased_except_in_logs(lake, tokens):
    zones = [lake.root / zone for zone in lake.root.names()]
    lake_contents = " ".join(
        read_parquet_as_text((z / name).path)
        for z in zones
        for name in z.names()
        if name not in EXEMPT_TABLES
    )
    assert not any(
        value in lake_contents for value in (LEAVING, ERASED_SSN, tokens[LEAVING])
    )
    assert f"Test{STAYING}" in lake_contents
    assert collect_sorted_rows(lake.silver("patients").read().select("id")) == [
        (tokens[STAYING],)
    ]
    assert collect_sorted_rows(
        lake.restricted("raw_encounters").read().select("patient")
    ) == [(None,), (STAYING,)]


def test_later_extract_does_not_reinsert_erased_patient(spark, lake, tokens):
    erase_everywhere(
        make_erasure_requests(spark, LEAVING), reopen_lake(lake), timedelta(days=30)
    )
    assert collect_sorted_rows(
        lake.restricted("erasure_log").read().select("status")
    ) == [("retained",)]
    publish_patients(
        input_rows(spark, "raw_patients", [{"id": LEAVING}, {"id": STAYING}]),
        reopen_lake(lake),
    )
    assert collect_sorted_rows(lake.silver("patients").read().select("id")) == [
        (tokens[STAYING],)
    ]


def test_request_by_token_also_erases_source_rows(spark, lake, tokens, caplog):
    lake.silver("side_copy").create_if_missing("id string")
    erase_everywhere(make_erasure_requests(spark, tokens[LEAVING]), lake)
    assert_erased_except_in_logs(lake, tokens)
    assert "['silver/side_copy']" in caplog.text


def test_erased_rows_are_readable_by_time_travel_until_retention_expires(
    spark, lake, both_ways
):
    table = lake.silver("patients")
    requests_df = make_erasure_requests(spark, "gone", "unknown")
    table.replace(
        create_small_dataframe(
            spark, [("gone",)] * 5 + [("GONE",), (None,)], "id string"
        )
    )
    assert erase_requested_ids(table, requests_df, timedelta(days=7)) == 5
    assert table.current().change.summary == {"deleted_rows": 5, "written_rows": 1}
    assert collect_sorted_rows(table.read()) == [(None,), ("GONE",)]
    assert table.read(1).count() == 7

    assert erase_requested_ids(table, requests_df, timedelta(0)) == 0
    assert table.current().number == 2
    assert "gone" not in read_parquet_as_text(table.location.path)
    with pytest.raises(VersionError, match="has expired"):
        table.read(1)


def test_request_expands_to_all_linked_ids(spark):
    patients = [
        {"id": "a", "passport": "X1"},
        {"id": "b", "passport": "X1"},
        {"id": "c", "passport": "X2"},
    ]
    expanded_df = expand_requests_to_linked_ids(
        make_erasure_requests(spark, "b", "stranger"),
        input_rows(spark, "raw_patients", patients),
    )
    assert collect_sorted_rows(expanded_df) == [
        ("a", "a", REQUEST_DATE, False),
        ("b", "a", REQUEST_DATE, True),
        ("stranger", "stranger", REQUEST_DATE, True),
    ]
