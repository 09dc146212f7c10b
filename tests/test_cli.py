"""End-to-end tests that run CLI commands in sequence against a lake, as an operator would."""

import gzip
import shutil
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tests.support import (
    DataSet,
    assert_same_rows,
    collect_sorted_rows,
    read_parquet_as_text,
)
from wardlake.cli.commands import COMMANDS
from wardlake.cli.main import build_parser, main
from wardlake.cli.options import INPUT_OPTIONS
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.holdings import (
    CROSSWALK_DATASET,
    get_source_id_datasets,
    get_token_datasets,
    get_existing_datasets,
    find_unregistered_tables,
)
from wardlake.queries import access_sql, ingestion_sql, readmissions_sql
from wardlake.schemas import ENCOUNTER_COLUMNS, PATIENT_COLUMNS


@pytest.fixture
def data(spark, data_root):
    return DataSet(spark, data_root / "sf0.001")


@pytest.fixture
def run(data, lake):
    """Return a command runner that fills in paths for the lake, required inputs and any optional ``inputs``."""
    default_paths = {
        option: f"{data.path}/{name}.parquet" for option, name in INPUT_OPTIONS.items()
    } | {"lake": lake.root.path}

    def run_command(name: str, /, *inputs: str, status: int = 0, **options) -> None:
        option_values = {
            option: default_paths[option]
            for option in (*COMMANDS[name].required, *inputs)
            if option in default_paths
        }
        option_values |= {
            option.replace("_", "-"): value for option, value in options.items()
        }
        arguments = [
            f"--{option}" if value is True else f"--{option}={value}"
            for option, value in option_values.items()
        ]
        assert main([name, *arguments]) == status

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert COMMANDS[name].run.__doc__.split()[0] in capsys.readouterr().out


def test_csv_pipeline_builds_gold_table_and_role_views(
    spark, run, data, lake, tmp_path
):
    patients_path = tmp_path / "patients.csv"
    encounters_path = tmp_path / "encounters.csv"
    pyarrow.csv.write_csv(
        pq.read_table(f"{data.path}/raw_patients.parquet"), patients_path
    )
    patients_path.write_text(
        ",".join(PATIENT_COLUMNS) + "\n" + patients_path.read_text().partition("\n")[2]
    )
    pyarrow.csv.write_csv(
        pq.read_table(f"{data.path}/raw_encounters.parquet").select(ENCOUNTER_COLUMNS),
        encounters_path,
    )

    run("deidentify-patients", patients=patients_path, format="csv", job_name="nightly")
    run(
        "readmission-summary", encounters=encounters_path, format="csv", multi_line=True
    )
    run(
        "export",
        table=lake.gold("readmission_summary").location.path,
        output=tmp_path / "summary",
    )
    assert_same_rows(
        pq.read_table(tmp_path / "summary"),
        data.sql(readmissions_sql.DEMOGRAPHIC_SUMMARY),
    )

    spark.sql("CREATE DATABASE IF NOT EXISTS care")
    run(
        "publish-table",
        table=lake.silver("patients").location.path,
        catalog_table="care.patients",
    )
    run("create-views", catalog_table="care.patients", database="care")
    assert (
        spark.table("care.vw_patient_demographics").count()
        == lake.silver("patients").read().count()
    )
    run(
        "check-catalog",
        table=lake.silver("patients").location.path,
        catalog_table="care.patients",
    )
    run(
        "check-catalog",
        table=f"{data.path}/released_patients.parquet",
        catalog_table="care.patients",
        status=1,
    )


def test_exit_code_distinguishes_success_failed_checks_and_errors(
    spark, run, data, lake, tmp_path
):
    released_path = f"{data.path}/released_patients.parquet"
    run("check-rules", table=released_path, status=1)
    run("audit", table=released_path, checks="safe-harbor", examples=3, status=1)
    assert len((lake.root / "audit" / "reports").names()) == 2

    spark.sql(
        "SELECT uuid() AS id, '021' AS zip, 1960 AS birth_year_bucket"
    ).write.parquet(str(tmp_path / "sound"))
    run("audit", table=tmp_path / "sound")
    run("audit", table=tmp_path / "missing", status=2)


def test_loads_and_checks_audit_trail_from_gzipped_logs(
    run, data, lake, tmp_path, capsys
):
    for path, body in data.rows("SELECT file_path, body FROM access_log_files"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(gzip.compress(body.encode()))
    run("load-access-log", logs=tmp_path / "trail-logs")
    events = lake.audit("storage_events").read().drop("file_path").toArrow()
    assert_same_rows(
        events, data.sql(access_sql.STORAGE_EVENTS).drop_columns("file_path")
    )

    run("check-trail", logs=tmp_path / "trail-logs", day=events["log_date"][0])
    assert "arn:" in capsys.readouterr().out


def test_table_maintenance_commands(run, data, lake, capsys):
    table = lake.silver("released_patients")
    run(
        "migrate",
        source=f"{data.path}/released_patients.parquet",
        table=table.location.path,
    )
    table.append(table.read().limit(1))
    run("compact", table=table.location.path)
    run("erase", table=table.location.path, retention_days=30)
    run("history", table=table.location.path)
    operations = [line.split("\t")[2] for line in capsys.readouterr().out.splitlines()]
    assert operations == ["migrate", "append", "compact", "erase"]

    run("expire", table=table.location.path, retention_days=0, status=1)
    released_folders = capsys.readouterr().out.splitlines()
    assert len(released_folders) == len(operations) and all(
        Path(folder).is_dir() for folder in released_folders
    )


def test_alter_applies_schema_changes(lake):
    table = lake.silver("things").create_if_missing(
        "id int, zip string, maiden string, address string"
    )
    alter_args = "--drop maiden address --rename zip zip3 --widen id bigint --add seen date --add note string"
    assert main(["alter", "--table", table.location.path, *alter_args.split()]) == 0
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("zip3", "string"),
        ("seen", "date"),
        ("note", "string"),
    ]


def test_profiles_full_table_and_first_csv_rows(run, data, lake, tmp_path):
    run("profile-table", table=f"{data.path}/released_patients.parquet")
    assert (
        lake.restricted("profile_released_patients_correlations").read().count() == 10
    )

    (tmp_path / "patients.csv").write_text("Id\nsecond\nfirst\nbeyond\n")
    run("profile-sample", lines=tmp_path / "patients.csv", first_rows=2)
    top_values_df = (
        lake.restricted("profile_first_rows_top_values").read().select("column_value")
    )
    assert collect_sorted_rows(top_values_df) == [("first",), ("second",)]


def test_runs_predefined_query_by_name(run, data, tmp_path):
    run(
        "query",
        name="csv_file_reconciliation",
        data=data.path,
        output=tmp_path / "result",
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"), data.sql(ingestion_sql.LINES_PER_FILE)
    )


def test_erasure_covers_output_tables_of_all_jobs(spark, run, data, lake, tmp_path):
    lines_path = tmp_path / "patients.csv"
    landing_dir = tmp_path / "landing"
    lines_path.write_text(
        "\n".join(text for (text,) in data.rows("SELECT line_text FROM patient_lines"))
    )
    for name in ("raw_encounters", "raw_claims"):
        spark.read.parquet(f"{data.path}/{name}.parquet").write.parquet(
            str(landing_dir / name)
        )

    run("mint-tokens", "updates")
    run("refresh", warn_only=True)
    silver_path = (lake.root / "silver").path
    run(
        "consent-dimension",
        table=f"{silver_path}/patients",
        dimension=f"{silver_path}/dim_patient_consent",
    )
    for name in ("load-patients", "reconcile-lines"):
        run(name, lines=lines_path)
    run("apply-deliveries", "patients")
    run("tokenize-tables", "patients", "encounters", "conditions", "claims")
    run("tokenize-tables", input=f"procedures={data.path}/raw_conditions.parquet")
    run("retract-delivery", day="2026-02-02")
    for name in (
        "load-encounters",
        "deidentify-encounters",
        "shift-dates",
        "publish-deliveries",
    ):
        run(name)
    for name in (
        "merge-consent",
        "consented-summary",
        "protected-subtotals",
        "monthly-readmissions",
        "profile",
    ):
        run(name)
    run("crawl", "claims", input=f"procedures={data.path}/raw_conditions.parquet")
    crawled_tables_df = (
        lake.audit("catalog_columns").read().select("table_name").distinct()
    )
    assert collect_sorted_rows(crawled_tables_df) == [("procedures",), ("raw_claims",)]
    run("score-risk", day="2024-01-01")
    for job in ("readmission-counts", "claim-matching"):
        run("stream", job=job, landing=landing_dir)
    assert find_unregistered_tables(lake) == []

    encounters_df = (
        lake.restricted("encounters")
        .read()
        .join(Crosswalk(lake).lookup("patient", "token"), "patient")
    )
    patient_id, token, _ = (
        encounters_df.groupBy("patient", "token")
        .count()
        .orderBy("count", ascending=False)
        .first()
    )
    (tmp_path / "requests.csv").write_text(
        f"id,requested_on\n{patient_id},2026-01-01\n"
    )
    erasure_options = {
        "erasure_requests": tmp_path / "requests.csv",
        "format": "csv",
        "run_id": "erasure",
    }
    run("erase-everywhere", **erasure_options, status=1)
    for folder in lake.restricted("erasure_log").current().change.summary["folders"]:
        shutil.rmtree(folder)
    run("erase-everywhere", **erasure_options)
    for dataset, table in get_existing_datasets(
        lake,
        [*get_source_id_datasets(lake), *get_token_datasets(lake), CROSSWALK_DATASET],
    ):
        content = str(table.read().toArrow().to_pylist()) + read_parquet_as_text(
            table.location.path
        )
        assert patient_id not in content and token not in content, dataset
