"""Jobs that ingest delivered files into tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from wardlake.errors import VerificationError
from wardlake.operators.catalog import infer_types
from wardlake.operators.encounters import deduplicate_encounters, rejected_encounters
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.patient_lines import get_overflow_lines, parse_patient_records
from wardlake.plans.silver import MALFORMED_REASON
from wardlake.session import run_concurrently, materialize
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import QUARANTINE_REASON_COLUMN, Lake, new_run_id


def quarantine_overflow_lines(lines: DataFrame, lake: Lake, run_id: str) -> int:
    """Quarantine the full text of lines with too many fields, and return their count."""
    overflow_df = get_overflow_lines(lines.select("file_name", "line_text"))
    return lake.set_aside("patient_lines", overflow_df, MALFORMED_REASON, run_id)


def load_patient_lines(
    lines: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Overwrite the raw patient table with records parsed from CSV lines, keeping all columns as strings."""
    run_id = run_id or new_run_id()
    version, _ = run_concurrently(
        lake.spark,
        partial(
            lake.restricted("raw_patients").replace,
            parse_patient_records(lines),
            Change("load", run_id),
        ),
        partial(quarantine_overflow_lines, lines, lake, run_id),
    )
    return version


def load_typed_encounters(
    encounters_df: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Overwrite the typed encounter table, which is partitioned by month and has one row per encounter.

    The version is committed only if every input row was written, superseded or quarantined.
    """
    run_id = run_id or new_run_id()
    rejected_df = rejected_encounters(encounters_df, QUARANTINE_REASON_COLUMN)
    input_count, rejected_count = run_concurrently(
        lake.spark,
        encounters_df.count,
        partial(
            lake.set_aside,
            "rejected_encounters",
            rejected_df,
            col(QUARANTINE_REASON_COLUMN),
            run_id,
        ),
    )

    # Observe after the last shuffle so that a stage retry cannot double-count rows.
    accepted_metrics = Observation()
    deduplicated_df = deduplicate_encounters(encounters_df).hint(
        "rebalance", "start_month"
    )
    deduplicated_df = deduplicated_df.observe(
        accepted_metrics, zeroifnull(F.sum("versions")).alias("rows")
    ).drop("versions")

    def reconcile_row_counts(_: DataFrame, written_count: int) -> dict[str, int]:
        superseded_count = accepted_metrics.get["rows"] - written_count
        row_counts = {
            "input_rows": input_count,
            "superseded_rows": superseded_count,
            "rejected_rows": rejected_count,
        }
        if input_count != written_count + superseded_count + rejected_count:
            raise VerificationError(
                f"{written_count} kept encounters do not reconcile with {row_counts}"
            )
        return row_counts

    return lake.restricted("encounters").replace(
        deduplicated_df,
        Change("load", run_id),
        partition_by=["start_month"],
        verify=reconcile_row_counts,
    )


def crawl_tables(tables: Mapping[str, DataFrame], lake: Lake) -> DataFrame:
    """Infer the types of all string columns, write the schemas to the catalog, and return the inference results."""
    inferred_types_df = materialize(infer_types(tables))
    stored_types_df = create_small_dataframe(
        lake.spark,
        [
            (name, position, *column)
            for name, df in tables.items()
            for position, column in enumerate(df.dtypes, 1)
        ],
        "table_name string, column_no int, column_name string, stored_type string",
    )
    catalog_df = stored_types_df.join(
        inferred_types_df, ["table_name", "column_name"], "left"
    ).select(
        "table_name",
        "column_name",
        "column_no",
        coalesce("inferred_type", "stored_type").alias("data_type"),
        lit(False).alias("is_partition_key"),
    )
    lake.audit("catalog_columns").replace(catalog_df, Change("crawl"))
    return inferred_types_df
