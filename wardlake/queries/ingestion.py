"""Ingestion queries: loading, quarantining, type casting and cataloging source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.catalog import detect_schema_drift
from wardlake.operators.patient_lines import reconcile_files, recover_trailing_records
from wardlake.operators.patient_rows import resolve_types
from wardlake.plans.ingest import (
    crawl_tables,
    load_patient_lines,
    load_typed_encounters,
)
from wardlake.plans.silver import quarantine_malformed
from wardlake.schemas import PATIENT_TYPES
from wardlake.sources.inputs import get_input_path, load, load_all, read_input
from wardlake.sources.lake import Lake

RAW_TABLES = ("raw_patients", "raw_encounters", "raw_conditions", "raw_claims")


def load_patient_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines into the raw patient table so downstream jobs read columns instead of text.

    Fields are kept as untrimmed strings, and empty or missing fields become null. Blank lines and headers are
    skipped, and lines with more than 28 fields are quarantined in full.
    """
    lake = Lake.scratch(spark)
    load_patient_lines(load(spark, data_dir, "patient_lines"), lake)
    return lake.restricted("raw_patients").read()


def csv_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts by line type for each delivered patient file.

    Returns one row per file. The blank, header, short, complete and overflow counts sum to the total, and
    the first overflow line number helps the sender locate the problem.
    """
    return reconcile_files(load(spark, data_dir, "patient_lines"))


def recover_glued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete patient records from lines that contain two concatenated records.

    Returns one row per overflow line. The last 28 fields form the second record if the first of them ends in
    a UUID. ``broken_id`` identifies the first record, which the source system must resend.
    """
    return recover_trailing_records(load(spark, data_dir, "patient_lines"))


def quarantine_malformed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient quarantine table after two runs over the same extract.

    Rows with any overflow field are stored unchanged, along with the reason, run timestamp and run ID.
    The table is an append-only audit trail, so each malformed row appears once per run.
    """
    lake = Lake.scratch(spark)
    raw_patients = read_input(
        spark, get_input_path(data_dir, "raw_patients"), "raw_patients"
    )
    for run_id in ("run_1", "run_2"):
        quarantine_malformed(raw_patients, lake, run_id)
    return lake.quarantine("patients").read()


def resolve_patient_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and numeric patient columns to their target types.

    Unparseable values become null instead of failing the job. ``failed_columns`` lists the affected columns
    to prevent silent data loss.
    """
    raw_patients = load(spark, data_dir, "raw_patients").select(
        "id", "zip", *PATIENT_TYPES
    )
    return resolve_types(raw_patients, PATIENT_TYPES, losses="failed_columns")


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed encounter table, deduplicated by encounter ID and partitioned by start month.

    Keeps the most recently loaded row for each ID, so corrections replace the originals. Rows with a missing
    ID, patient or start time, or a stop time before the start, are quarantined with the reason.
    """
    lake = Lake.scratch(spark)
    load_typed_encounters(load(spark, data_dir, "raw_encounters"), lake)
    return lake.restricted("encounters").read()


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw string column from its values, as a catalog crawler would.

    Counts values by the type pattern they match. Mixed-type columns get the type ``choice``, indicating that
    casting to a single type would lose values.
    """
    return crawl_tables(load_all(spark, data_dir, *RAW_TABLES), Lake.scratch(spark))


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the catalog and the stored files, which are the source of truth.

    Returns one row per table and column found on either side, with both types and a status of ``match``,
    ``type_differs``, ``only_in_catalog`` or ``only_in_files``.
    """
    stored_tables = {
        name: spark.read.parquet(get_input_path(data_dir, name))
        for name in (*RAW_TABLES, "released_patients")
    }
    return detect_schema_drift(load(spark, data_dir, "catalog_columns"), stored_tables)
