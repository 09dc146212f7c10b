"""Privacy queries: detecting identifier leaks and measuring re-identification risk for released patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators.deidentify import generalize_patients
from wardlake.operators.disclosure import (
    count_equivalence_classes_by_size,
    measure_diagnosis_disclosure,
    k_anonymize,
    count_links_to_source,
    find_recoverable_cells,
)
from wardlake.operators.frames import report_per_table
from wardlake.operators.free_text import count_identifier_leaks
from wardlake.operators.identity import build_identity_clusters
from wardlake.operators.phi_scan import identifier_columns, count_pattern_matches
from wardlake.plans.gold import publish_protected_subtotals
from wardlake.queries.readmissions import SUBTOTAL_ATTRIBUTES, readmission_subtotals
from wardlake.sources.inputs import (
    get_input_path,
    load,
    load_all,
    load_patients,
    read_table_or_parquet,
)
from wardlake.sources.lake import Lake


def identifier_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored patient table for the presence and exposure of the 14 direct identifiers.

    Returns one row per table and identifier, with non-null and distinct counts. The identifier list is shared
    with de-identification, so the audited and dropped columns stay in sync.
    """
    table_names = ("raw_patients", "patient_updates", "released_patients")
    return report_per_table(
        {
            name: read_table_or_parquet(spark, get_input_path(data_dir, name))
            for name in table_names
        },
        identifier_columns,
    )


def phi_pattern_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that match PHI patterns in every string column, regardless of column name.

    Returns one row per column and pattern: SSN, phone number, license number, date and email address.
    Values are scanned in full and never included in the output.
    """
    table_names = (
        "raw_patients",
        "released_patients",
        "raw_encounters",
        "raw_conditions",
    )
    return count_pattern_matches(load_all(spark, data_dir, *table_names))


def identifier_value_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose own name, address, birthdate or identity numbers appear in clinical descriptions.

    Patterns cannot detect names, so this searches for known values from the extract. Returns one row per
    table, patient and identifier type, with the number of rows that leak it.
    """
    clinical_tables = load_all(spark, data_dir, "raw_encounters", "raw_conditions")
    return count_identifier_leaks(load_patients(spark, data_dir), clinical_tables)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released patients who are unique or nearly unique on the quasi-identifiers visible to analysts.

    Rows with identical quasi-identifiers form an equivalence class. Returns one row per class size, with the
    cumulative share of rows in classes up to that size. The minimum size is the release's k-anonymity.
    """
    return count_equivalence_classes_by_size(load(spark, data_dir, "released_patients"))


def generalize_to_k_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalize released patients in small equivalence classes to reach k-anonymity with k = 5.

    Level 1 suppresses the ZIP code, 2 widens the birth bucket to 20 years, 3 suppresses race and ethnicity,
    4 suppresses state, and 5 suppresses all quasi-identifiers. Each row gets the lowest sufficient level.
    """
    return k_anonymize(load(spark, data_dir, "released_patients"))


def diagnosis_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk of inferring a patient's diagnoses from silver, given their demographics.

    Returns one row per equivalence class, with its size, distinct diagnosis count, and the share of patients
    with the most common diagnosis. A share of 1 means class membership discloses that diagnosis.
    """
    patients = generalize_patients(load_patients(spark, data_dir))
    return measure_diagnosis_disclosure(
        patients, load(spark, data_dir, "raw_conditions")
    )


def recoverable_suppressed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppressed cells in the readmission subtotals that a single-step differencing attack can recover.

    Suppressing a small cell is ineffective if its total and all other cells in that total are published. Each
    such cell needs a complementary suppression before the table is released.
    """
    subtotals = readmission_subtotals(spark, data_dir)
    return find_recoverable_cells(
        subtotals, SUBTOTAL_ATTRIBUTES, ["patients", "stays", "readmissions"]
    )


def complementary_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply complementary suppression to the readmission subtotals so no suppressed cell can be recovered.

    Cells with fewer than 11 patients are flagged ``small``. Other cells are ``suppressed`` only if publishing
    them would disclose a small cell. The table is verified, then written to gold without the ``small`` column.
    """
    encounters = load(spark, data_dir, "raw_encounters")
    patients = load_patients(spark, data_dir)
    return publish_protected_subtotals(
        encounters, patients, SUBTOTAL_ATTRIBUTES, Lake.scratch(spark)
    )


def release_linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find released IDs that link back to source patients through an untokenized ID or a leaked column.

    Returns one row per released ID and link type: ``id``, ``drivers``, or ``address`` plus city. A patient
    is ``identified`` if the link matches exactly one source ID.
    """
    return count_links_to_source(
        load(spark, data_dir, "released_patients"), load_patients(spark, data_dir)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient ID to a person by clustering on shared identity numbers.

    IDs connected directly or transitively by an SSN, license number or passport number belong to one
    person. ``person_id`` is the smallest ID in the cluster.
    """
    return build_identity_clusters(load_patients(spark, data_dir))
