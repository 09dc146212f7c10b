"""Tests that CSV ingestion never drops or misaligns fields. All records are synthetic."""

import shutil

import pytest

from tests.support import collect_sorted_rows
from wardlake.errors import LakeError, SchemaError
from wardlake.plans.silver import quarantine_malformed
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.sources.catalog import register_csv_tables, create_scratch_database
from wardlake.sources.inputs import read_input


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_patient_files_with_mismatched_headers(spark, tmp_path, multi_line):
    (tmp_path / "1.csv").write_text("id,ssn,marital\na,999-00-0001,M\n")
    (tmp_path / "2.csv").write_text("Id,SSN,MARITAL\nb,999-00-0002,S\n")
    patients_df = read_input(spark, str(tmp_path), "raw_patients", "csv", multi_line)
    assert collect_sorted_rows(patients_df.select("marital")) == [("M",), ("S",)]

    (tmp_path / "3.csv").write_text("id,marital,ssn\nc,S,999-00-0003\n")
    with pytest.raises(SchemaError, match="do not all have the header"):
        read_input(spark, str(tmp_path), "raw_patients", "csv", multi_line)


@pytest.mark.parametrize("multi_line", [False, True])
def test_quarantine_preserves_all_fields_of_overflow_row(
    spark, lake, tmp_path, multi_line
):
    fields = [f"field, {index}" for index in range(70)]
    (tmp_path / "patients.csv").write_text(
        ",".join(PATIENT_COLUMNS) + '\nshort\n"' + '","'.join(fields) + '"\n'
    )
    raw_df = read_input(
        spark, str(tmp_path / "patients.csv"), "raw_patients", "csv", multi_line
    )
    quarantine_malformed(raw_df, lake, "run")
    assert [
        list(row[:-3])
        for row in collect_sorted_rows(lake.quarantine("patients").read())
    ] == [fields]


def test_crawl_registers_discovered_tables_and_drops_stale_ones(spark, tmp_path):
    def write_file(path: str, text: str) -> None:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text, newline="")

    database = create_scratch_database(spark)
    write_file("Lab-Results/day=1/a.csv", 'ID,Note.Text\n1," a,""b""\r\nc "\n')
    write_file("Lab-Results/day=2/b.csv", "ID,Note.Text\n2,,,beyond\n")
    write_file("old/a.csv", "x\n")
    write_file("readme.txt", "not a table")
    assert list(register_csv_tables(spark, str(tmp_path), database)) == [
        "lab_results",
        "old",
    ]
    lab_results_df = spark.newSession().table(f"{database}.lab_results")
    assert lab_results_df.columns == ["id", "note.text", "col2", "col3"]
    assert collect_sorted_rows(lab_results_df) == [
        ("1", ' a,"b"\r\nc ', None, None),
        ("2", None, None, "beyond"),
    ]

    shutil.rmtree(tmp_path / "old")
    write_file("Lab-Results/day=2/b.csv", "ID,Note.Text\n2,mended\n")
    assert register_csv_tables(spark, str(tmp_path), database)[
        "lab_results"
    ].columns == ["id", "note.text"]
    assert spark.table(
        f"{database}.lab_results"
    ).count() == 2 and not spark.catalog.tableExists(f"{database}.old")

    spark.sql(f"CREATE TABLE {database}.old (kept int) USING parquet")
    write_file("old/a.csv", "x\n")
    with pytest.raises(LakeError, match="already in use"):
        register_csv_tables(spark, str(tmp_path), database)
