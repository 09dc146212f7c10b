"""Tests for reading input files and catalog tables. All records, including malformed ones, are synthetic."""

import gzip
import json
from datetime import date

import pytest

from tests.support import input_rows, collect_sorted_rows, settings, make_source_id
from wardlake.errors import SchemaError
from wardlake.operators.access_log import StorageConfig
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.patient_lines import (
    get_first_records,
    reconcile_files,
    recover_trailing_records,
)
from wardlake.operators.patient_rows import (
    get_malformed_rows,
    get_overflow_columns,
    resolve_types,
    get_well_formed_rows,
)
from wardlake.plans.access import check_trail, load_storage_events
from wardlake.plans.ingest import (
    crawl_tables,
    load_patient_lines,
    load_typed_encounters,
)
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.sources.inputs import (
    read_access_log,
    read_input,
    read_lines,
    read_numbered_lines,
)


def make_patient_line(**fields) -> str:
    return ",".join(fields.get(name, "") for name in PATIENT_COLUMNS)


CONCATENATED_LINE = "broken,1970-01-01,,999-00" + make_patient_line(
    id=make_source_id(2), income="5"
)
PATIENT_FILE = [
    ",".join(PATIENT_COLUMNS).upper(),
    make_patient_line(id="whole", address='"1 Test Lane, ""Rear"""', zip="02134"),
    "short,1980-02-02",
    "",
    CONCATENATED_LINE,
]


@pytest.fixture
def patient_file(tmp_path) -> str:
    (tmp_path / "patients.csv").write_text("\n".join(PATIENT_FILE))
    return str(tmp_path / "patients.csv")


def test_overflow_columns_are_numbered_columns_beyond_schema():
    assert get_overflow_columns(
        ["color", "col3", "col27", "col28", "COL99", "col28x"]
    ) == ["col28", "COL99"]


def test_patient_csv_keeps_short_rows_and_flags_concatenated_rows_with_column_pruning(
    spark, patient_file
):
    raw_df = read_input(spark, patient_file, "raw_patients", "csv")
    assert collect_sorted_rows(get_malformed_rows(raw_df).select("id")) == [("broken",)]
    assert collect_sorted_rows(
        get_well_formed_rows(raw_df).select("id", "address", "zip")
    ) == [
        ("short", None, None),
        ("whole", '1 Test Lane, "Rear"', "02134"),
    ]


def test_load_patient_lines_quarantines_entire_concatenated_line(
    spark, lake, patient_file
):
    load_patient_lines(read_lines(spark, patient_file), lake)
    assert collect_sorted_rows(lake.restricted("raw_patients").read().select("id")) == [
        ("short",),
        ("whole",),
    ]
    [quarantined] = collect_sorted_rows(lake.quarantine("patient_lines").read())
    assert quarantined[:3] == (
        "patients.csv",
        CONCATENATED_LINE,
        "malformed_row_extra_fields",
    )


def test_reconciles_line_counts_and_recovers_trailing_records(spark, patient_file):
    lines_df = read_numbered_lines(spark, patient_file)
    assert collect_sorted_rows(reconcile_files(lines_df)) == [
        ("patients.csv", 5, 1, 1, 1, 1, 1, 5, 31)
    ]
    recovered_df = recover_trailing_records(lines_df).select(
        "broken_id", "recovered", "id", "income"
    )
    assert collect_sorted_rows(recovered_df) == [
        ("broken", True, make_source_id(2), "5")
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("\n".join(map(str, range(1, 2_001))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines = collect_sorted_rows(
            read_numbered_lines(spark, str(tmp_path)).select("line_no", "line_text")
        )
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 2_001)]


@pytest.mark.parametrize("blank_lines", [1, 9])
def test_get_first_records_skips_header_and_blank_lines(spark, blank_lines):
    line_texts = ["Id", *[""] * blank_lines, "first", "second", "third"]
    records = [
        {"line_id": line_id, "line_text": text}
        for line_id, text in enumerate(line_texts)
    ]
    lines_df = input_rows(spark, "patient_lines", records[::-1])
    assert collect_sorted_rows(get_first_records(lines_df, 2).select("id")) == [
        ("first",),
        ("second",),
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "encounters.csv"
    path.write_text(
        'PATIENT,Id,PROVIDER,DESCRIPTION,CODE\np1,e1,ignored,"two\nlines",007\n'
    )
    encounters_df = read_input(
        spark, str(path), "raw_encounters", "csv", multi_line=True
    )
    assert collect_sorted_rows(
        encounters_df.select("id", "patient", "description", "code", "loaded_on")
    ) == [("e1", "p1", "two\nlines", "007", None)]


def test_reordered_patient_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "CITY,SSN,Id\nTestville,999-00-0001,a\nglued,,b,spill\n"
    )
    patients_df = get_well_formed_rows(
        read_input(spark, str(tmp_path), "raw_patients", "csv")
    )
    assert collect_sorted_rows(patients_df.select("id", "ssn", "city")) == [
        ("a", "999-00-0001", "Testville")
    ]


def test_missing_key_columns_raise_schema_error(spark, patient_file):
    with pytest.raises(SchemaError, match="not raw_encounters"):
        read_input(spark, patient_file, "raw_encounters", "csv")


def test_resolves_mixed_types_in_crawled_catalog_table(spark):
    crawled_rows = [
        ("a", {"long": 52_000, "string": None}, None),
        ("b", {"long": None, "string": "Boston"}, "spill"),
    ]
    schema = "ID string, income struct<long: bigint, string: string>, col28 string"
    create_small_dataframe(spark, crawled_rows, schema).createOrReplaceTempView(
        "crawled_patients"
    )
    raw_df = read_input(spark, "crawled_patients", "raw_patients", "table")
    resolved_df = resolve_types(raw_df, {"income": "bigint"}, losses="lost")
    assert collect_sorted_rows(resolved_df.select("id", "income", "lost", "col28")) == [
        ("a", 52_000, "", None),
        ("b", None, "income", "spill"),
    ]


def test_load_typed_encounters_reconciles_row_counts(spark, lake):
    valid_record = {
        "id": "e",
        "patient": "p",
        "start": "2020-01-31T23:00:00-05:00",
        "loaded_on": date(2020, 2, 2),
    }
    records = [
        {**valid_record, "total_claim_cost": "9"},
        {**valid_record, "total_claim_cost": "1", "loaded_on": date(2020, 3, 1)},
        {**valid_record, "id": None},
        {**valid_record, "patient": None},
        {**valid_record, "start": "soon"},
        {**valid_record, "stop": "2020-01-01"},
    ]
    version = load_typed_encounters(input_rows(spark, "raw_encounters", records), lake)
    assert version.change.summary == {
        "input_rows": 6,
        "written_rows": 1,
        "superseded_rows": 1,
        "rejected_rows": 4,
    }
    assert collect_sorted_rows(
        lake.restricted("encounters").read().select("total_claim_cost", "start_month")
    ) == [(1.0, "2020-02")]
    reasons = collect_sorted_rows(
        lake.quarantine("rejected_encounters").read().select("quarantine_reason")
    )
    assert reasons == [
        ("missing_id",),
        ("missing_patient",),
        ("stop_before_start",),
        ("unreadable_start",),
    ]


def test_crawl_tables_stores_inferred_schema(spark, lake):
    rows = [("1", "01742", "2020-13-45", None, 1), ("-2.5", "10001", None, None, 2)]
    df = create_small_dataframe(
        spark, rows, "amount string, zip string, day string, blank string, number int"
    )
    crawl_tables({"things": df}, lake)
    column_types = collect_sorted_rows(
        lake.audit("catalog_columns").read().select("column_no", "data_type")
    )
    assert column_types == list(
        enumerate(["double", "choice", "date", "string", "int"], 1)
    )


@pytest.fixture
def log_root(tmp_path) -> str:
    events = [
        {
            "eventSource": "storage.cloud.example",
            "eventTime": f"2026-03-30T{h:02d}:00:00Z",
        }
        for h in range(12)
    ]
    files = {
        "2026/03/30/whole.json.gz": json.dumps(
            {"Records": [{"eventSource": "other"}, *events]}, indent=2
        ),
        "2026/03/30/cut.json.gz": json.dumps({"Records": events})[:-2],
        "2026/03/30/digest.txt.gz": json.dumps({"Records": events}),
        "2026/03/29/quiet.json.gz": json.dumps({"Records": []}),
    }
    for name, text in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()))
    return str(tmp_path / "logs")


def test_check_trail_reads_only_requested_date(spark, log_root):
    files_df = read_access_log(spark, log_root, date(2026, 3, 30))
    assert all("2026/03/30" in path for path in files_df.inputFiles())
    status = check_trail(files_df, StorageConfig())
    assert (status.active, status.log_files, status.storage_events) == (True, 2, 12)
    assert collect_sorted_rows(status.latest) == [
        (n, f"2026-03-30T{n + 1:02d}:00:00Z", None, "", "") for n in range(1, 11)
    ]


@pytest.mark.parametrize(
    ("day", "log_files"), [(29, 1), (28, 0)], ids=["no_events", "no_folder"]
)
def test_check_trail_warns_when_no_storage_events(
    spark, log_root, caplog, day, log_files
):
    status = check_trail(
        read_access_log(spark, log_root, date(2026, 3, day)), StorageConfig()
    )
    assert (status.active, status.log_files) == (False, log_files)
    assert "no storage events" in caplog.text


def test_storage_event_source_is_configurable(spark, log_root):
    with settings(spark, {"spark.wardlake.storage.source": "other"}):
        assert (
            check_trail(
                read_access_log(spark, log_root), StorageConfig.configured(spark)
            ).storage_events
            == 1
        )


def test_load_storage_events_reports_invalid_files(spark, lake, log_root):
    load_storage_events(read_access_log(spark, log_root), lake, StorageConfig())
    events_df = lake.audit("storage_events").read().select("log_date", "record_no")
    assert collect_sorted_rows(events_df) == [
        (date(2026, 3, 30), record_no) for record_no in range(2, 14)
    ]
    [(path, _)] = collect_sorted_rows(lake.audit("invalid_log_files").read())
    assert path.endswith("cut.json.gz")
