"""Jobs that publish de-identified silver tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from wardlake.errors import VerificationError
from wardlake.operators.checks import Check
from wardlake.operators.deidentify import (
    STANDARD,
    DeidentificationProfile,
    generalize_encounters,
    generalize_patients,
    shift_encounter_dates,
)
from wardlake.operators.deliveries import get_latest_updates
from wardlake.operators.frames import union_all
from wardlake.operators.key_set import KeySet
from wardlake.operators.patient_rows import get_malformed_rows, get_well_formed_rows
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.plans.block_list import add_blocked_id_requests, exclude_blocked_ids
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.holdings import TOKENIZED_PREFIX
from wardlake.plans.quality import check_table
from wardlake.schemas import PATIENT_COLUMNS
from wardlake.session import run_concurrently, materialize, materialize_with_metrics
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import SILVER_PROPERTIES, Lake, new_run_id
from wardlake.sources.table import Table

MALFORMED_REASON = "malformed_row_extra_fields"


def quarantine_malformed(extract: DataFrame, lake: Lake, run_id: str) -> int:
    """Append the extract's malformed rows to the patient quarantine table and return their count."""
    return lake.set_aside(
        "patients", get_malformed_rows(extract), MALFORMED_REASON, run_id
    )


def publish_patients(
    extract: DataFrame,
    lake: Lake,
    profile: DeidentificationProfile = STANDARD,
    *,
    erasure_requests: DataFrame | None = None,
    gate: Sequence[Check] = (),
    inspect: Callable[[DataFrame], None] | None = None,
    run_id: str | None = None,
) -> Version:
    """Overwrite the silver patient table with the de-identified extract.

    Malformed rows are quarantined, and patients with a current or past erasure request are excluded. The
    new version is committed only if the ``gate`` checks pass, the ``inspect`` callback does not raise,
    and the row counts reconcile with the raw extract. The counts are stored in the commit summary.
    """
    run_id = run_id or new_run_id()
    patients, erased_patients = get_well_formed_rows(extract), None
    if (requests := add_blocked_id_requests(erasure_requests, lake)) is not None:
        erasure_ids = KeySet(requests.select("id"))
        patients, erased_patients = erasure_ids.others(patients), erasure_ids.matching(
            patients
        )

    crosswalk = Crosswalk(lake)
    raw_count, erased_count, quarantine_count, hot_keys, _ = run_concurrently(
        lake.spark,
        extract.count,
        lambda: 0 if erased_patients is None else erased_patients.count(),
        partial(quarantine_malformed, extract, lake, run_id),
        partial(HotKeys.find, extract, ["id"]),
        partial(crosswalk.extend, patients.select("id"), run_id),
    )

    def verify_output(staged_df: DataFrame, silver_count: int) -> dict[str, int]:
        if leaked_columns := set(profile.dropped) & set(staged_df.columns):
            raise VerificationError(
                f"identifying columns would be published: {sorted(leaked_columns)}"
            )
        row_counts = {
            "raw_rows": raw_count,
            "quarantine_rows": quarantine_count,
            "erased_rows": erased_count,
        }
        if raw_count != silver_count + quarantine_count + erased_count:
            raise VerificationError(
                f"{silver_count} silver rows do not reconcile with {row_counts}"
            )
        if gate:
            check_table(
                staged_df,
                gate,
                lake,
                suite="publish_gate",
                source=f"candidate of run {run_id}",
            ).enforce()
        if inspect:
            inspect(staged_df)
        return {**row_counts, "inspected": True} if inspect else row_counts

    silver_df = crosswalk.tokenize_patients(
        generalize_patients(patients, profile), hot_keys
    )
    return lake.silver("patients").replace(
        silver_df,
        Change("deidentify", run_id),
        properties=SILVER_PROPERTIES,
        verify=verify_output,
    )


def publish_updates(
    updates: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Upsert each patient's latest update into silver in a single commit, reusing existing tokens.

    Silver does not record which update a row came from, so pass all updates so far, or only newer ones.
    """
    run_id = run_id or new_run_id()
    latest = materialize(exclude_blocked_ids(get_latest_updates(updates), lake))
    crosswalk = Crosswalk(lake)
    crosswalk.extend(latest.select("id"), run_id)
    silver_df = crosswalk.tokenize(
        generalize_patients(latest.select(*PATIENT_COLUMNS)),
        "id",
        hot=HotKeys.none("id"),
    )
    return lake.silver("patients").merge(silver_df, ["id"], Change("update", run_id))


def publish_encounters(
    encounters: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Overwrite the silver encounter table, quarantining encounters whose patient has no token.

    The input is scanned three times: for its two key columns, the quarantine write and the silver write.
    """
    run_id = run_id or new_run_id()
    patient_crosswalk = Crosswalk(lake)
    encounter_crosswalk = Crosswalk(lake, "encounter")
    keys, metrics = materialize_with_metrics(encounters.select("id", "patient"))
    hot_patient_keys, hot_encounter_keys, *_ = run_concurrently(
        lake.spark,
        partial(HotKeys.find, keys, ["patient"], metrics["rows"]),
        partial(HotKeys.find, keys, ["id"], metrics["rows"]),
        partial(encounter_crosswalk.extend, keys.select("id"), run_id),
        partial(_quarantine_unmatched, "encounters", encounters, lake, run_id, keys),
    )
    with_patient_tokens = patient_crosswalk.tokenize(
        generalize_encounters(encounters), "patient", hot=hot_patient_keys
    )
    silver_df = encounter_crosswalk.tokenize(
        with_patient_tokens, "id", "left", hot_encounter_keys
    ).withColumnsRenamed({"id": "encounter_token", "patient": "patient_token"})
    return lake.silver("encounters").replace(
        silver_df, Change("deidentify", run_id), properties=SILVER_PROPERTIES
    )


def publish_shifted_encounters(
    encounters: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Overwrite the date-shifted encounter table, used for interval analyses such as readmissions.

    Each patient's offset is derived from a separate stored secret, so it is stable across runs and
    cannot be inferred from the published token. Shifted dates do not satisfy Safe Harbor, so the
    table stays in the restricted zone. Patients without a token are excluded.
    """
    run_id = run_id or new_run_id()
    tokens = Crosswalk(lake).lookup("patient", "patient_token")
    secrets = Crosswalk(lake, "date_shift")
    secrets.extend(tokens.select("patient"), run_id)
    projected = encounters.select(
        "patient", "start", "stop", "encounterclass", "code", "reasoncode"
    )
    with_secrets = salted_join(
        projected,
        tokens.join(secrets.lookup("patient", "secret"), "patient"),
        ["patient"],
    )
    shifted = shift_encounter_dates(with_secrets, "secret").select(
        "patient_token",
        "start_date",
        "stop_date",
        "encounterclass",
        "code",
        "reasoncode",
    )
    return lake.restricted("shifted_encounters").replace(
        shifted, Change("shift_dates", run_id)
    )


def tokenized_table(lake: Lake, name: str) -> Table:
    """Return a table's tokenized copy, kept in the restricted zone as it retains exact timestamps and free text."""
    return lake.restricted(TOKENIZED_PREFIX + name)


def tokenize_tables(
    tables: Mapping[str, DataFrame], lake: Lake, run_id: str | None = None
) -> None:
    """Write a copy of each table with the ``patient`` column tokenized. Rows without a token are quarantined."""
    run_id = run_id or new_run_id()
    crosswalk = Crosswalk(lake)

    def write_tokenized_table(name: str) -> None:
        tokenized_df = crosswalk.tokenize(tables[name], "patient")
        tokenized_table(lake, name).replace(tokenized_df, Change("tokenize", run_id))

    run_concurrently(
        lake.spark,
        *(partial(write_tokenized_table, name) for name in tables),
        *(
            partial(_quarantine_unmatched, name, df, lake, run_id)
            for name, df in tables.items()
        ),
    )


def count_rows_per_token(lake: Lake, metric_tables: Mapping[str, str]) -> DataFrame:
    """Count tokenized rows per crosswalk entry. ``metric_tables`` maps output columns to table names."""
    tagged = union_all(
        tokenized_table(lake, name)
        .read()
        .select(col("patient").alias("token"), lit(metric).alias("figure"))
        for metric, name in metric_tables.items()
    )
    counts = tagged.groupBy("token").agg(
        *(count_if(col("figure") == name).alias(name) for name in metric_tables)
    )
    crosswalk_df = Crosswalk(lake).table.read()
    return (
        crosswalk_df.join(counts, "token", "left")
        .select("source_id", "token", *metric_tables)
        .fillna(0)
    )


def _quarantine_unmatched(
    name: str, rows: DataFrame, lake: Lake, run_id: str, keys: DataFrame | None = None
) -> None:
    reason = when(col("patient").isNull(), "missing_patient").otherwise(
        "unknown_patient"
    )
    lake.set_aside(
        name, Crosswalk(lake).rows_without_token(rows, "patient", keys), reason, run_id
    )
