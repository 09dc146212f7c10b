"""Streaming jobs over encounters and claims.

Rows can arrive years late and must not be dropped, so history is stored in tables rather than in
watermarked state. Each batch reads and recomputes only the periods and keys that it affects.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.dates import utc_day
from wardlake.operators.claims import (
    CLAIM_KEY,
    MATCH_SCHEMA,
    VISIT_KEY,
    match_claims,
    get_claims_missing_keys,
    union_claims_and_encounters,
)
from wardlake.operators.encounters import get_valid_stays
from wardlake.operators.frames import union_all
from wardlake.operators.integrity import count_daily_invalid_encounters
from wardlake.operators.key_set import KeySet
from wardlake.operators.readmission import READMISSION_DAYS
from wardlake.operators.skew import HotKeys
from wardlake.operators.stay_days import (
    combine_totals,
    compute_patient_totals,
    summarize_daily_stays,
)
from wardlake.session import run_concurrently
from wardlake.sources.lake import Lake
from wardlake.streaming.job import Batch, Rollup, StreamJob
from wardlake.streaming.journal import PERIOD_COLUMN, Journal

logger = logging.getLogger(__name__)

DAYS_PER_PERIOD = 180

# Sentinel journal partition for rows that belong to no single period. Far outside the range of real dates.
_NO_PERIOD = 1_000_000


def quality_monitor(encounters: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that upserts invalid-encounter counts and alerts per load date, and logs each batch's alerts."""
    daily_counts = count_daily_invalid_encounters(encounters)
    metrics = lake.audit("encounter_quality").create_if_missing(daily_counts.schema)

    def process_batch(batch: Batch) -> None:
        alerts = batch.rows.filter("alert").agg(count("*"), F.max("loaded_on"))
        _, (num_days, latest) = run_concurrently(
            lake.spark,
            partial(metrics.merge, batch.rows, ["loaded_on"], batch.change),
            alerts.first,
        )
        if num_days:
            logger.warning(
                "too many faulty encounters on %d landing days, the latest being %s",
                num_days,
                latest,
            )

    return StreamJob(
        "quality_monitor",
        lake,
        daily_counts,
        process_batch,
        metrics,
        [metrics],
        output_mode="update",
    )


def readmission_counts(encounters: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that counts each patient's distinct stays and readmissions, regardless of arrival order.

    A stay affects others only from its start until 30 days after its stop. Counts are stored per patient
    and period, and each batch recomputes the periods overlapping that window. It reads the stays from those
    periods, the period before each, and the sentinel partition holding the few stays with longer windows.
    """
    first_period = _day_to_period(utc_day("start"))
    last_period = _day_to_period(utc_day("stop") + READMISSION_DAYS)
    partition_period = when(last_period <= first_period + 1, first_period).otherwise(
        _NO_PERIOD
    )
    stays = get_valid_stays(encounters, "id").withColumn(
        PERIOD_COLUMN, partition_period
    )
    journal = Journal(lake.restricted("stays"), stays.schema)

    def compute_period_totals(history: DataFrame) -> DataFrame:
        daily_stays = summarize_daily_stays(
            history.distinct().withColumn("day", utc_day("start"))
        )
        return compute_patient_totals(
            daily_stays, _day_to_period(col("day")).alias(PERIOD_COLUMN)
        )

    totals = lake.restricted("readmission_counts").create_if_missing(
        compute_period_totals(journal.read([])).schema
    )

    def process_batch(batch: Batch) -> None:
        spans_df = batch.rows.select(
            first_period.alias("first"), last_period.alias("last")
        ).distinct()
        spans, patients = run_concurrently(
            lake.spark, spans_df.collect, partial(KeySet, batch.rows.select("patient"))
        )
        periods = {
            period for span in spans for period in range(span.first, span.last + 1)
        }
        history = patients.matching(
            journal.read({*periods, *(period - 1 for period in periods), _NO_PERIOD})
        )
        totals.merge(
            compute_period_totals(history).filter(col(PERIOD_COLUMN).isin(periods)),
            ["patient", PERIOD_COLUMN],
            batch.change,
        )

    result = Rollup(totals, combine_totals)
    return StreamJob(
        "readmission_counts",
        lake,
        stays,
        process_batch,
        result,
        [journal.table, totals],
        journal=journal,
    )


def claim_matching(claims: DataFrame, encounters: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that matches each distinct claim to its encounter, regardless of which arrives first.

    Spark's state store maps each visit key hash to its entry count and the periods containing those entries.
    Each batch looks up its visits in this index and reads only those periods of the journal.
    """
    period = coalesce(
        _day_to_period(utc_day(coalesce("start", "billed_at"))), lit(_NO_PERIOD)
    )
    entries = union_claims_and_encounters(claims, encounters).withColumn(
        PERIOD_COLUMN, period
    )
    visits = entries.dropna(subset=VISIT_KEY).groupBy(
        xxhash64(*VISIT_KEY).alias("visit")
    )
    visit_index = visits.agg(
        collect_set(PERIOD_COLUMN).alias("periods"), count("*").alias("entries")
    ).drop("visit")
    journal = Journal(lake.restricted("visit_entries"), entries.schema)
    matches = lake.restricted("claim_matches").create_if_missing(MATCH_SCHEMA)

    def process_batch(batch: Batch) -> None:
        new_entries = batch.rows.dropna(subset=PERIOD_COLUMN).select(*entries.columns)
        visit_periods = batch.rows.select(
            explode("periods").alias(PERIOD_COLUMN), "entries"
        )
        _, visit_keys, (periods, max_visit_entries) = run_concurrently(
            lake.spark,
            partial(journal.append, new_entries, batch.change),
            partial(KeySet, new_entries.select(*VISIT_KEY)),
            visit_periods.agg(
                collect_set(PERIOD_COLUMN), zeroifnull(F.max("entries"))
            ).first,
        )
        null_key_df = new_entries.filter(
            col("patient").isNull() | col("encounter").isNull()
        )
        history = journal.read(periods)
        hot_keys = HotKeys.find(history, VISIT_KEY, max_visit_entries)
        affected_df = visit_keys.matching(history, hot=hot_keys)
        matches.merge(
            match_claims(affected_df, hot_keys).unionByName(
                get_claims_missing_keys(null_key_df)
            ),
            CLAIM_KEY,
            batch.change,
        )

    df = union_all([entries, visit_index])
    return StreamJob(
        "claim_matching",
        lake,
        df,
        process_batch,
        matches,
        [journal.table, matches],
        output_mode="update",
    )


def _day_to_period(day: Column) -> Column:
    return floor(day / DAYS_PER_PERIOD).cast("int")
