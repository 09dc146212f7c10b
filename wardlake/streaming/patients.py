"""Streaming jobs over patient records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wardlake.operators.deidentify import generalize_patients
from wardlake.operators.deliveries import get_latest_updates
from wardlake.operators.frames import union_all
from wardlake.operators.key_set import KeySet
from wardlake.operators.patient_lines import get_overflow_lines, parse_patient_records
from wardlake.operators.skew import HotKeys
from wardlake.plans.block_list import block_list
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.silver import MALFORMED_REASON
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.sources.table import DELETED
from wardlake.streaming.job import Batch, StreamJob


def deidentify_lines(lines: DataFrame, lake: Lake) -> StreamJob:
    """De-identify incoming patient CSV lines, append them to silver, and quarantine overflow lines.

    Lines for erased patients are excluded.
    """
    patients_df = generalize_patients(parse_patient_records(lines))
    overflow_df = get_overflow_lines(lines.select("file_name", "line_text"))
    silver_table = lake.silver("patients").create_if_missing(patients_df.schema)

    def append_silver(batch: Batch) -> None:
        valid_df = batch.rows.filter(col("line_text").isNull()).select(
            *patients_df.columns
        )
        batch_keys = KeySet(valid_df.select("id"))
        if block_list(lake).current():
            valid_df = KeySet(batch_keys.matching(block_list(lake).read())).others(
                valid_df
            )
        crosswalk = Crosswalk(lake, among=batch_keys)
        crosswalk.extend(valid_df.select("id"), batch.key)
        silver_table.append(
            crosswalk.tokenize_patients(
                valid_df, HotKeys.find(valid_df, ["id"], batch.size)
            ),
            batch.change,
        )

    def append_quarantine(batch: Batch) -> None:
        malformed_df = batch.rows.dropna(subset="line_text").select(
            *overflow_df.columns
        )
        lake.set_aside("patient_lines", malformed_df, MALFORMED_REASON, batch.key)

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            lake.spark, partial(append_silver, batch), partial(append_quarantine, batch)
        )

    return StreamJob(
        "deidentify_lines",
        lake,
        union_all([patients_df, overflow_df]),
        process_batch,
        silver_table,
        [Crosswalk(lake).table],
    )


def live_patients(updates: DataFrame, requests: DataFrame, lake: Lake) -> StreamJob:
    """Upsert each patient's latest update and permanently delete patients who request erasure.

    Erasure requests are first appended to a persistent block list so later updates cannot reinsert the patient.
    Updates with an unparseable ``update_id`` are quarantined.
    """
    patients_table = lake.restricted("live_patients").create_if_missing(updates.schema)
    block_list_table = block_list(lake).create_if_missing("id string")

    def process_batch(batch: Batch) -> None:
        erasure_ids_df = batch.rows.filter("is_request").select("id").distinct()
        batch_updates_df = batch.rows.filter("NOT is_request").drop("is_request")
        invalid_df = batch_updates_df.filter(col("update_id").isNull())
        batch_keys, *_ = run_concurrently(
            lake.spark,
            partial(KeySet, batch.rows.select("id")),
            partial(block_list_table.append, erasure_ids_df, batch.change),
            partial(
                lake.set_aside,
                "unreadable_updates",
                invalid_df,
                "unreadable_update_id",
                batch.key,
            ),
        )

        existing_df = patients_table.read(only=batch_keys.matching).select(
            "id", col("update_id").alias("held_update")
        )
        upserts_df = (
            get_latest_updates(batch_updates_df.dropna(subset="update_id"))
            .join(batch_keys.matching(block_list_table.read()), "id", "left_anti")
            .join(existing_df, "id", "left")
            .filter(
                col("held_update").isNull() | (col("update_id") > col("held_update"))
            )
        )
        deletes_df = erasure_ids_df.join(existing_df, "id").withColumn(
            DELETED, lit(True)
        )
        patients_table.merge(
            union_all([upserts_df, deletes_df]).drop("held_update"),
            ["id"],
            batch.change,
        )

    stream_df = union_all(
        [
            updates.withColumn("is_request", lit(False)),
            requests.selectExpr("id", "true is_request"),
        ]
    )
    return StreamJob(
        "live_patients",
        lake,
        stream_df,
        process_batch,
        patients_table,
        [patients_table, block_list_table],
    )
