"""Job that publishes a delivery to silver only if it passes the data quality rules."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    lit,
    sort_array,
    when,
)

from wardlake.operators.checks import run_checks
from wardlake.operators.deidentify import STANDARD, generalize_patients
from wardlake.operators.frames import create_small_dataframe
from wardlake.plans.crosswalk import Crosswalk
from wardlake.plans.deliveries import (
    apply_deliveries,
    get_delivery_versions,
    quarantine_updates,
    delivery_checksum,
)
from wardlake.rules import DELIVERY_RULES
from wardlake.session import run_concurrently
from wardlake.sources.commit_log import Change
from wardlake.sources.lake import Lake
from wardlake.sources.table import DELETED, VERSION, Table, build_step_column

_CHECK_RESULT_SCHEMA = "delivered_on date, row_count bigint, failed_rules string, published boolean, silver_patients bigint"


def publish_checked_deliveries(
    updates_df: DataFrame, lake: Lake, erasure_requests: DataFrame | None = None
) -> DataFrame:
    """Publish deliveries that pass the quality rules to silver, and quarantine the others in full.

    Passing deliveries are merged into a dedicated restricted table that tracks each patient's latest
    update, and its changes are then de-identified. Each step skips work completed by an earlier run.
    If the rows for a checked date have changed, they are checked again and the result replaces the previous one.
    Returns the overall result for every delivery so far. Per-rule results stay in the audit zone.
    """
    checks_table = lake.audit("delivery_checks")
    date_col = col("delivered_on")
    checksums = {
        str(day): value
        for day, value in updates_df.groupBy(date_col)
        .agg(delivery_checksum())
        .dropna()
        .collect()
    }
    stored_checksums = {
        day: value
        for v in checks_table.history()
        for day, value in v.change.summary.get("receipts", {}).items()
    }
    if new_checksums := dict(checksums.items() - stored_checksums.items()):
        unchecked_df = updates_df.filter(
            date_col.isin([date.fromisoformat(day) for day in new_checksums])
        )
        rule_results_df = run_checks(
            generalize_patients(unchecked_df, STANDARD, "delivered_on"),
            DELIVERY_RULES,
            ["delivered_on"],
        )
        checks_table.merge(
            rule_results_df,
            ["delivered_on"],
            Change("check", summary={"receipts": new_checksums}),
        )
    check_results = _collect_check_results(checks_table)

    passed_checks = date_col.isin(
        [result.delivered_on for result in check_results if result.published]
    ).eqNullSafe(True)
    patients_table = lake.restricted("checked_patients")
    silver_table = lake.silver("patients")
    run_concurrently(
        lake.spark,
        partial(
            quarantine_updates,
            updates_df.filter(~passed_checks),
            lit("failed_rules"),
            lake,
            "held_deliveries",
        ),
        partial(
            apply_deliveries,
            updates_df.filter(passed_checks),
            lake,
            erasure_requests,
            patients_table,
        ),
    )
    _merge_into_silver(patients_table, silver_table, Crosswalk(lake))

    totals_by_date = {
        v.effective_on: v.change.summary["total_patients"]
        for v in get_delivery_versions(silver_table)
    }
    rows, total_patients = [], 0
    for result in check_results:
        total_patients = totals_by_date.get(result.delivered_on, total_patients)
        rows.append((*result, total_patients))
    return create_small_dataframe(lake.spark, rows, _CHECK_RESULT_SCHEMA)


def _collect_check_results(checks_table: Table) -> list[Row]:
    """Return one summary row per checked delivery, ordered by delivery date."""
    if not checks_table.current():
        return []
    failed_rules = sort_array(collect_list(when(~col("success"), col("check_name"))))
    agg_exprs = [
        F.max("element_count").alias("row_count"),
        array_join(failed_rules, ",").alias("failed_rules"),
        bool_and("success").alias("published"),
    ]
    return sorted(checks_table.read().groupBy("delivered_on").agg(*agg_exprs).collect())


def _merge_into_silver(
    patients_table: Table, silver_table: Table, crosswalk: Crosswalk
) -> None:
    """De-identify the changes from deliveries not yet in silver, and merge them in commit order."""
    pending_versions = [
        version
        for version in get_delivery_versions(patients_table)
        if not silver_table.committed(version.change.key)
    ]
    if not pending_versions:
        return
    changes_df = patients_table.changes(pending_versions)
    crosswalk.extend(changes_df.filter(~col(DELETED)).select("id"))
    deidentified_df = crosswalk.tokenize(
        generalize_patients(changes_df, STANDARD, VERSION, DELETED), "id"
    )
    deidentified_df = deidentified_df.select(
        "*",
        build_step_column([version.number for version in pending_versions], VERSION),
    ).drop(VERSION)
    silver_table.merge_in_steps(
        deidentified_df, ["id"], [version.change for version in pending_versions]
    )
