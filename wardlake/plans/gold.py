"""Jobs that publish readmission metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from wardlake.functions.numbers import checksum
from wardlake.operators.consent import get_opted_out_ids
from wardlake.operators.key_set import KeySet
from wardlake.operators.readmission_reports import (
    summarize_by_demographics,
    count_encounters_per_patient,
    compute_monthly_count_deltas,
    compute_monthly_counts,
    compute_readmission_rates,
    compute_rates_with_subtotals,
)
from wardlake.operators.skew import HotKeys
from wardlake.operators.suppression import apply_complementary_suppression
from wardlake.plans.crosswalk import Crosswalk
from wardlake.session import materialize
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import Lake
from wardlake.sources.table import DELETED, Table

_COUNT_COLUMNS = ("stays", "readmissions")
_MIN_DATE = date(1900, 1, 1)


def publish_readmission_summary(
    encounters_df: DataFrame, lake: Lake, run_id: str | None = None
) -> Version:
    """Overwrite the gold readmission summary, grouped by silver patient demographics.

    Encounters are pre-aggregated by patient, so only one row per patient needs to be tokenized.
    """
    patient_counts_df = Crosswalk(lake).tokenize(
        count_encounters_per_patient(encounters_df),
        "patient",
        hot=HotKeys.none("patient"),
    )
    summary_df = summarize_by_demographics(
        patient_counts_df, lake.silver("patients").read()
    )
    return lake.gold("readmission_summary").replace(
        summary_df, Change("publish", run_id)
    )


def publish_consented_summary(
    encounters_df: DataFrame,
    patients_df: DataFrame,
    events_df: DataFrame,
    requests_df: DataFrame,
    lake: Lake,
) -> Version:
    """Overwrite the gold readmission rates by gender and race, excluding patients who have opted out."""
    included_df = KeySet(get_opted_out_ids(events_df, requests_df)).others(patients_df)
    rates_df = compute_readmission_rates(encounters_df, included_df, ["gender", "race"])
    return lake.gold("consented_readmissions").replace(rates_df, Change("publish"))


def publish_protected_subtotals(
    encounters_df: DataFrame,
    patients_df: DataFrame,
    dimensions: Sequence[str],
    lake: Lake,
) -> DataFrame:
    """Overwrite and return the gold subtotals, using complementary suppression so hidden cells cannot be derived.

    The ``small`` column shows why a cell is suppressed. It is returned but not published, as it would aid inference.
    """
    cells_df = materialize(
        apply_complementary_suppression(
            compute_rates_with_subtotals(encounters_df, patients_df, dimensions),
            dimensions,
        )
    )
    lake.gold("readmission_subtotals").replace(
        cells_df.drop("small"), Change("publish")
    )
    return cells_df


def update_monthly_counts(
    encounters_df: DataFrame, table: Table, through: date | None = None
) -> Version:
    """Incrementally update the monthly counts with the encounters loaded up to ``through`` (all by default).

    The table stores a load-date watermark and a checksum of the encounters up to it. While the checksum
    matches, readmissions are recomputed only for patients with newer encounters, and reruns are
    idempotent. If rows up to the watermark were added, deleted or changed, all months are recomputed.
    In both cases, only the months that changed are replaced.
    """
    last_change = next(
        (v.change for v in reversed(table.history()) if v.change.effective_on), None
    )
    watermark = last_change.effective_on if last_change else _MIN_DATE
    through = max(
        watermark,
        through or encounters_df.agg(F.max("loaded_on")).first()[0] or watermark,
    )
    loaded_df = encounters_df.filter(col("loaded_on") <= through)
    is_new = col("loaded_on") > watermark
    row_hash = xxhash64("patient", "start", "stop")
    historical_checksum, full_checksum = loaded_df.agg(
        checksum(when(~is_new, row_hash)), checksum(row_hash)
    ).first()
    change = Change(
        "restate" if last_change else "build",
        effective_on=through,
        summary={"checksum": full_checksum},
    )
    if not last_change:
        return table.replace(compute_monthly_counts(loaded_df), change)

    if historical_checksum != last_change.summary.get("checksum"):
        negated_df = table.read().select(
            "start_month", *((-col(name)).alias(name) for name in _COUNT_COLUMNS)
        )
        deltas_df = _sum_by_month(
            compute_monthly_counts(loaded_df).union(negated_df)
        ).filter("stays != 0 OR readmissions != 0")
    elif full_checksum != historical_checksum:
        deltas_df = compute_monthly_count_deltas(
            KeySet(loaded_df.filter(is_new).select("patient")).matching(loaded_df),
            is_new,
        )
    else:
        return table.current()
    combined_df = deltas_df.withColumn("changed", lit(True)).unionByName(
        table.read(), allowMissingColumns=True
    )
    restated_df = (
        _sum_by_month(combined_df, F.max("changed").alias("changed"))
        .filter("changed")
        .drop("changed")
    )
    return table.merge(
        restated_df.withColumn(DELETED, col("stays") == 0), ["start_month"], change
    )


def _sum_by_month(counts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return counts_df.groupBy("start_month").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS), *extra_aggs
    )


def find_restated_months(table: Table, since: int) -> DataFrame:
    """Return the old and new counts for months added or changed after version ``since``."""
    old_df = table.read(since).toDF("start_month", "old_stays", "old_readmissions")
    new_df = table.read().toDF("start_month", "new_stays", "new_readmissions")
    joined_df = old_df.join(new_df, "start_month", "right").fillna(0)
    return joined_df.filter(
        "old_stays != new_stays OR old_readmissions != new_readmissions"
    )
