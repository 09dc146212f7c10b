"""Registry of the lake tables that contain patient data, used by the erasure jobs.

Any job that adds a table with patient data must register it here. Erasure warns about unregistered tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from wardlake.functions.csv_fields import csv_fields
from wardlake.operators.patient_rows import get_overflow_columns
from wardlake.plans.profiling import is_profile_table
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.sources.lake import PRIVATE_ZONES, Lake
from wardlake.sources.table import Table

# Returns the array of fields for rows with concatenated records, where an id may be the suffix of any field.
FieldExtractor = Callable[[DataFrame], Column]


@dataclass(frozen=True)
class PatientDataset:
    """A lake table containing patient data. ``where`` is the column or extractor that locates the patient ids.

    If ``figure`` is set, the table's matching row count is reported under that name on the erasure certificate.
    """

    zone: str
    name: str
    where: str | FieldExtractor
    figure: str | None = None


def _row_fields(rows: DataFrame) -> Column:
    return array(*PATIENT_COLUMNS, *get_overflow_columns(rows.columns))


def _line_fields(rows: DataFrame) -> Column:
    return csv_fields(col("line_text"))


SOURCE_ID_DATASETS = (
    PatientDataset("restricted", "raw_patients", "id", "patient_rows"),
    PatientDataset("quarantine", "patients", _row_fields, "quarantine_rows"),
    PatientDataset("restricted", "patient_updates", "id", "update_rows"),
    PatientDataset("restricted", "raw_encounters", "patient", "encounter_rows"),
    PatientDataset("restricted", "raw_conditions", "patient", "condition_rows"),
    PatientDataset("restricted", "raw_claims", "patient", "claim_rows"),
    PatientDataset("restricted", "consent_events", "patient", "consent_rows"),
    PatientDataset("restricted", "patients", "id"),
    PatientDataset("restricted", "checked_patients", "id"),
    PatientDataset("restricted", "snapshots", "id"),
    PatientDataset("restricted", "live_patients", "id"),
    PatientDataset(
        "restricted", "recovered_patients", lambda rows: array("id", "broken_id")
    ),
    PatientDataset("restricted", "consent", "id"),
    PatientDataset("restricted", "date_shift_crosswalk", "source_id"),
    PatientDataset("restricted", "encounters", "patient"),
    PatientDataset("restricted", "stays", "patient"),
    PatientDataset("restricted", "early_consent", "id"),
    PatientDataset("restricted", "readmission_counts", "patient"),
    PatientDataset("restricted", "visit_entries", "patient"),
    PatientDataset("restricted", "claim_matches", "patient"),
    PatientDataset("restricted", "discharge_risks", "patient"),
    PatientDataset("quarantine", "patient_lines", _line_fields),
    PatientDataset("quarantine", "patient_updates", "id"),
    PatientDataset("quarantine", "unreadable_updates", "id"),
    PatientDataset("quarantine", "held_deliveries", "id"),
    PatientDataset("quarantine", "encounters", "patient"),
    PatientDataset("quarantine", "rejected_encounters", "patient"),
    PatientDataset("quarantine", "consent_events", "patient"),
)
TOKEN_DATASETS = (
    PatientDataset("silver", "patients", "id"),
    PatientDataset("silver", "released_patients", "id"),
    PatientDataset("silver", "dim_patient_consent", "id"),
    PatientDataset("silver", "encounters", "patient_token"),
    PatientDataset("restricted", "shifted_encounters", "patient_token"),
)
TOKENIZED_PREFIX = "tokenized_"
CROSSWALK_DATASET = PatientDataset("restricted", "patient_crosswalk", "source_id")

# Restricted tables exempt from erasure: those that audit and enforce it, and one with no patient identifiers.
EXEMPT_TABLES = (
    "erasure_plans",
    "erasure_log",
    "purge_register",
    "blocked_ids",
    "encounter_crosswalk",
)


def get_source_id_datasets(lake: Lake) -> list[PatientDataset]:
    """Return ``SOURCE_ID_DATASETS`` plus the quarantine dataset of each table with a tokenized copy in this lake."""
    quarantine_datasets = (
        PatientDataset("quarantine", name, "patient")
        for name in _list_tokenized_names(lake)
    )
    return list(dict.fromkeys([*SOURCE_ID_DATASETS, *quarantine_datasets]))


def get_token_datasets(lake: Lake) -> list[PatientDataset]:
    """Return ``TOKEN_DATASETS`` plus this lake's tokenized copies."""
    return [
        *TOKEN_DATASETS,
        *(
            PatientDataset("restricted", TOKENIZED_PREFIX + name, "patient")
            for name in _list_tokenized_names(lake)
        ),
    ]


def _list_tokenized_names(lake: Lake) -> list[str]:
    table_names = (lake.root / "restricted").names()
    return [
        name.removeprefix(TOKENIZED_PREFIX)
        for name in table_names
        if name.startswith(TOKENIZED_PREFIX)
    ]


def get_existing_datasets(
    lake: Lake, datasets: Sequence[PatientDataset]
) -> list[tuple[PatientDataset, Table]]:
    """Return a ``(dataset, table)`` pair for each dataset that exists in this lake."""
    dataset_tables = (
        (dataset, lake.table(dataset.zone, dataset.name)) for dataset in datasets
    )
    return [(dataset, table) for dataset, table in dataset_tables if table.current()]


def find_unregistered_tables(lake: Lake) -> list[str]:
    """Return the tables in patient data zones that are neither registered nor exempt, as ``zone/name``."""
    known_tables = {
        (dataset.zone, dataset.name)
        for dataset in (
            *get_source_id_datasets(lake),
            *get_token_datasets(lake),
            CROSSWALK_DATASET,
        )
    }
    known_tables |= {("restricted", name) for name in EXEMPT_TABLES}
    return [
        f"{zone}/{name}"
        for zone in (*PRIVATE_ZONES, "silver")
        for name in (lake.root / zone).names()
        if (zone, name) not in known_tables
        and not is_profile_table(name)
        and lake.table(zone, name).current()
    ]
