"""Tests for edge cases in the readmission definitions and the gold tables built on them."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.support import input_rows, collect_sorted_rows
from wardlake.functions.dates import utc_day
from wardlake.operators.disclosure import find_recoverable_cells
from wardlake.operators.encounters import get_valid_stays
from wardlake.operators.readmission import (
    flag_after_discharge,
    flag_after_previous,
    flag_returns,
)
from wardlake.operators.readmission_reports import compute_rates_with_subtotals
from wardlake.operators.stay_days import compute_patient_totals, summarize_daily_stays
from wardlake.plans.gold import publish_readmission_summary, update_monthly_counts
from wardlake.plans.silver import publish_patients

HISTORY = {
    "1_first": ("2020-01-01", "2020-01-01T23:59:00"),
    "2_two_minutes_on": ("2020-01-02T00:01:00", "2020-01-02T01:00:00"),
    "3_day_30": ("2020-02-01T23:00:00", "2020-02-01T23:30:00"),
    "4_day_31_and_long": ("2020-03-03", "2020-06-01"),
    "5_nested": ("2020-03-10", "2020-03-11"),
    "6_after_long": ("2020-06-10", "2020-06-10"),
    "7_same_start": ("2020-06-10", "2020-06-11"),
    "8_open": ("2020-12-01", None),
    "9_after_open": ("2020-12-02", "2020-12-02"),
}


def history(spark):
    records = [
        {"id": name, "patient": "p", "start": start, "stop": stop}
        for name, (start, stop) in HISTORY.items()
    ]
    return input_rows(
        spark, "raw_encounters", [*records, {"id": "no_patient", "start": "2020-01-01"}]
    )


def test_flag_after_previous_allows_negative_gaps(spark, both_ways):
    flagged = collect_sorted_rows(
        flag_after_previous(history(spark)).select(
            "encounter_id", "days_since_last", "is_readmission"
        )
    )
    assert [gap for _, gap, _ in flagged] == [None, 1, 30, 31, -83, 91, 0, 173, None]
    assert [flag for _, _, flag in flagged] == [0, 1, 1, 0, 1, 0, 1, 0, 0]


def test_flag_after_discharge_handles_nested_stays_and_equal_start_times(
    spark, both_ways
):
    flagged = collect_sorted_rows(
        flag_after_discharge(history(spark), "id").select(
            "id", "gap_days", "is_readmission"
        )
    )
    assert [gap for _, gap, _ in flagged] == [None, 1, 30, 31, -83, 9, 9, 174]
    assert [flag for _, _, flag in flagged] == [0, 1, 1, 0, 0, 1, 1, 0]


def test_flag_returns_requires_start_strictly_after_discharge(spark, both_ways):
    flagged = collect_sorted_rows(
        flag_returns(history(spark), "id").select("id", "returned")
    )
    assert [flag for _, flag in flagged] == [1, 1, 0, 1, 0, 0, 0, 0]


def test_totals_from_daily_summaries_match_stay_level_totals(spark):
    rng, records = random.Random(6), []
    for _ in range(600):
        start = datetime(2020, 1, 1) + timedelta(
            days=16 * rng.randrange(12), hours=rng.randrange(0, 30, 3)
        )
        stop = start + timedelta(hours=rng.choice([0, 1, 1, 4, 30, 500]))
        records.append(
            {"patient": f"p{rng.randrange(30)}", "start": str(start), "stop": str(stop)}
        )
    encounters_df = input_rows(spark, "raw_encounters", records)

    agg_exprs = [
        count("*"),
        F.sum("is_readmission"),
        F.max("stop"),
        expr("max(if(is_readmission = 1, start, NULL))"),
    ]
    expected_df = flag_after_discharge(encounters_df).groupBy("patient").agg(*agg_exprs)
    daily_df = summarize_daily_stays(
        get_valid_stays(encounters_df).withColumn("day", utc_day("start"))
    )
    assert collect_sorted_rows(compute_patient_totals(daily_df)) == collect_sorted_rows(
        expected_df
    )


def test_readmission_summary_joins_silver_patients_on_tokens(spark, lake):
    patients = [
        {"id": "p", "gender": "F", "birthdate": "1967-01-01"},
        {"id": "without_encounters", "gender": "M"},
    ]
    publish_patients(input_rows(spark, "raw_patients", patients), lake)
    publish_readmission_summary(history(spark), lake)
    assert collect_sorted_rows(lake.gold("readmission_summary").read()) == [
        ("F", None, None, None, 1965, 9, 4, 44.44)
    ]


def test_single_suppressed_cell_is_recoverable_but_two_are_not(spark):
    def get_recoverable_cells(states: str) -> list[tuple]:
        patients = [{"id": str(i), "state": state} for i, state in enumerate(states)]
        encounters = [
            {"patient": patient["id"], "start": "2020-01-01", "stop": "2020-01-01"}
            for patient in patients
        ]
        input_dfs = input_rows(spark, "raw_encounters", encounters), input_rows(
            spark, "raw_patients", patients
        )
        return collect_sorted_rows(
            find_recoverable_cells(
                compute_rates_with_subtotals(*input_dfs, ["state"]),
                ["state"],
                ["patients"],
            )
        )

    assert get_recoverable_cells("A" * 11 + "BB") == [(0, "B", 2, 1)]
    assert get_recoverable_cells("A" * 11 + "BC") == []
