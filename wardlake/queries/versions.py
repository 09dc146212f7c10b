"""Queries on versioned tables: upserts, time travel, snapshot expiration, migration and recovery."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wardlake.operators.deliveries import diff_snapshots
from wardlake.operators.frames import union_all
from wardlake.operators.lookup import Lookup
from wardlake.plans.deliveries import (
    apply_deliveries,
    get_delivery_history,
    patient_table,
    publish_snapshot,
    build_retention_report,
    retract,
    initialize_patient_table,
)
from wardlake.plans.delivery_gate import publish_checked_deliveries
from wardlake.plans.erasure import erase_everywhere
from wardlake.plans.maintenance import expire_by_business_date, migrate_table
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.sources.evolution import (
    add_column,
    drop_columns,
    rename_column,
    widen_column,
)
from wardlake.sources.file_sizes import TARGET_SIZE_PROPERTY
from wardlake.sources.inputs import get_input_path, load, load_patients
from wardlake.sources.lake import TARGET_FILE_BYTES, Lake
from wardlake.sources.table import Table

# Default as-of date for the queries that compare an earlier table state with the latest one.
TIME_TRAVEL_DATE = date(2026, 2, 4)


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the base extract and return the restricted patient table.

    Each delivery is one commit. An update replaces all rows with its id unless they have a higher
    ``update_id``, so late and duplicate deliveries are safe. Updates without an id are quarantined.
    """
    return patient_table(_build_lake_with_deliveries(spark, data_dir)).read()


def patients_as_of(
    spark: SparkSession, data_dir: str, version: int = 1, day: date = TIME_TRAVEL_DATE
) -> DataFrame:
    """Read the patient table as of a version number and as of a date, to reproduce a past report's input.

    Both snapshots are read from storage after all later commits; ``read_as`` distinguishes the two reads.
    """
    # Reopen the table as a new session would, so that all state is loaded from storage.
    table = patient_table(
        Lake(spark, _build_lake_with_deliveries(spark, data_dir).root.path)
    )
    output_columns = ["id", "update_id", "marital", "city", "zip", "income"]
    return union_all(
        table.read(number).select(
            lit(read_as).alias("read_as"), lit(number).alias("version"), *output_columns
        )
        for read_as, number in (("version", version), ("date", table.version_on(day)))
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries to an empty patient table and return its stored commit history.

    Each row describes one delivery: received and rejected row counts, the number of patients inserted,
    updated or with only ``stale`` updates, and the table's size after the commit.
    """
    lake = Lake.scratch(spark)
    apply_deliveries(load(spark, data_dir, "patient_updates"), lake)
    return get_delivery_history(patient_table(lake)).drop("erased", "blocked")


def snapshot_diff(
    spark: SparkSession, data_dir: str, day: date = TIME_TRAVEL_DATE
) -> DataFrame:
    """Return the field-level diff between the patient snapshot as of ``day`` and the latest snapshot.

    A new patient produces one ``insert`` row; a changed patient produces one ``update`` row per changed column.
    """
    updates_df = load(spark, data_dir, "patient_updates")
    table = Lake.scratch(spark).restricted("snapshots")
    old_version = publish_snapshot(
        updates_df.filter(col("delivered_on") <= day), table, "earlier"
    )
    new_version = publish_snapshot(updates_df, table, "later")
    return diff_snapshots(
        table.read(old_version.number),
        table.read(new_version.number),
        "id",
        PATIENT_COLUMNS[1:],
    )


def expire_snapshots(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Expire versions past the retention period and report each version's status and pending erasures.

    An erased patient remains readable in versions that predate their request until those expire. Expiration
    deletes a version's data but keeps its history entry.
    """
    lake = Lake.scratch(spark)
    requests_df = load(spark, data_dir, "erasure_requests")
    apply_deliveries(load(spark, data_dir, "patient_updates"), lake, requests_df)
    expire_by_business_date(patient_table(lake), timedelta(days=retention_days))
    return build_retention_report(patient_table(lake), requests_df)


def retract_delivery(
    spark: SparkSession, data_dir: str, day: date = date(2026, 2, 2)
) -> DataFrame:
    """Apply all deliveries and erasures, retract the delivery for ``day``, and return the patient table.

    A separate run commits the retraction as one version. Affected patients are flagged as ``restored`` and
    revert to their latest remaining update, falling back to the base extract. Erased patients stay erased.
    """
    initial_lake = _build_lake_with_deliveries(spark, data_dir)
    erase_everywhere(
        load(spark, data_dir, "erasure_requests"),
        initial_lake,
        retention=timedelta(days=30),
    )

    lake = Lake(spark, initial_lake.root.path)
    retraction = retract(
        day,
        load_patients(spark, data_dir),
        load(spark, data_dir, "patient_updates"),
        lake,
    )
    table = patient_table(lake)
    changed_df = table.changes([retraction]) if retraction else table.read().limit(0)
    flagged_df = Lookup(
        changed_df.select("id", lit(True).alias("restored")).distinct()
    ).join(table.read(), ["id"], "left")
    return flagged_df.fillna(False, "restored")


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deliveries that pass the quality rules to silver, and report each outcome and any failed rules.

    Each delivery is validated before writing and rejected as a whole, so readers never see part of an
    invalid delivery. A rejection does not block later deliveries.
    """
    return publish_checked_deliveries(
        load(spark, data_dir, "patient_updates"), Lake.scratch(spark)
    )


def migrate_to_versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the released patients to a versioned table and read its first version.

    The copy is committed only if its schema and row checksum match the source.
    """
    table = Lake.scratch(spark).silver("released_patients")
    return table.read(
        migrate_table(get_input_path(data_dir, "released_patients"), table).number
    )


def compact_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw encounters by year, compact the table, and return each row with its data file's path and size.

    A separate run reads the target size from the table properties and commits the new files as one version.
    """
    encounters_df = load(spark, data_dir, "raw_encounters")
    lake = Lake.scratch(spark)
    properties = {TARGET_SIZE_PROPERTY: str(TARGET_FILE_BYTES)}
    table = lake.restricted("raw_encounters").create_if_missing(
        encounters_df.schema, properties=properties
    )
    for (year,) in sorted(
        encounters_df.select(F.year("loaded_on")).distinct().collect()
    ):
        table.append(
            encounters_df.filter(
                col("loaded_on").between(date(year, 1, 1), date(year, 12, 31))
            )
        )

    reopened_table = Lake(spark, lake.root.path).restricted("raw_encounters")
    reopened_table.compact()
    return reopened_table.read().selectExpr(
        "*", "_metadata.file_path AS data_file", "_metadata.file_size AS file_bytes"
    )


def evolve_release_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the schema of the released patients without rewriting data files, and return the result.

    Drops the leaked columns, renames ``zip``, widens the birth year bucket's type and adds ``reviewed_on``.
    Each change is a separate commit, and the first version remains readable with its original schema.
    """
    table = Lake.scratch(spark).silver("released_patients")
    table.borrow(get_input_path(data_dir, "released_patients"))
    drop_columns(table, "maiden", "drivers", "address")
    rename_column(table, "zip", "zip3")
    widen_column(table, "birth_year_bucket", "bigint")
    add_column(table, "reviewed_on", "date")
    return table.read()


class _SimulatedCrash(BaseException):
    """Aborts a publish like a kill signal, bypassing exception handlers that would clean up."""


def recover_failed_publish(
    spark: SparkSession, data_dir: str, day: date = TIME_TRAVEL_DATE
) -> DataFrame:
    """Simulate a publish crash, restart and resubmission, and report what a new reader sees in each phase.

    The crash occurs between write and commit. The first version stays current until the restart
    commits the second, and the resubmission is a no-op.
    """
    updates_df = load(spark, data_dir, "patient_updates")
    root = Lake.scratch(spark).root.path

    def reopen_table() -> Table:
        return Lake(spark, root).restricted("snapshots")

    def summarize_phase(phase: str) -> DataFrame:
        table = reopen_table()
        return table.read().agg(
            lit(phase).alias("phase"),
            lit(table.current().number).alias("version"),
            count("*").alias("patients"),
            F.min("update_id").alias("min_update_id"),
            F.max("update_id").alias("max_update_id"),
        )

    def crash_before_commit(written_df: DataFrame, row_count: int) -> None:
        raise _SimulatedCrash

    publish_snapshot(
        updates_df.filter(col("delivered_on") <= day), reopen_table(), "first"
    )
    summaries = [summarize_phase("before")]
    with suppress(_SimulatedCrash):
        publish_snapshot(
            updates_df, reopen_table(), "second", verify=crash_before_commit
        )
    summaries.append(summarize_phase("after_crash"))
    for phase in ("after_restart", "after_resubmit"):
        publish_snapshot(updates_df, reopen_table(), "second")
        summaries.append(summarize_phase(phase))
    return union_all(summaries)


def _build_lake_with_deliveries(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    initialize_patient_table(load_patients(spark, data_dir), lake)
    apply_deliveries(load(spark, data_dir, "patient_updates"), lake)
    return lake
