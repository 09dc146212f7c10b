"""Tests for job reruns over existing state and for late-arriving data. All patients are synthetic."""

from datetime import date

import pytest

from tests.support import SimulatedCrash, input_rows, reopen_lake, collect_sorted_rows
from wardlake.operators.readmission_reports import compute_monthly_counts
from wardlake.plans.consent import (
    consent_register_table,
    merge_consent,
    register_patients,
)
from wardlake.plans.deliveries import (
    apply_deliveries,
    get_delivery_history,
    patient_table,
    retract,
    initialize_patient_table,
)
from wardlake.plans.delivery_gate import publish_checked_deliveries
from wardlake.plans.gold import publish_readmission_summary, update_monthly_counts
from wardlake.plans.ingest import load_typed_encounters
from wardlake.plans.silver import publish_patients
from wardlake.sources.location import Location

FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (5, 12, 19))
VALID_PATIENT_FIELDS = {
    "birthdate": "1970-01-01",
    "race": "other",
    "gender": "F",
    "zip": "02134",
}


def updates(spark, *rows: tuple[int, date | None, str], **overrides):
    records = [
        {
            "update_id": update_id,
            "delivered_on": day,
            "id": id_,
            **VALID_PATIENT_FIELDS,
            **overrides,
        }
        for update_id, day, id_ in rows
    ]
    return input_rows(spark, "patient_updates", records)


def make_encounters_df(spark, *rows: tuple[str, date]):
    records = [
        {"id": day, "patient": "p", "start": day, "stop": day, "loaded_on": loaded_on}
        for day, loaded_on in rows
    ]
    return input_rows(spark, "raw_encounters", records)


def collect_patients(lake) -> list[tuple]:
    return collect_sorted_rows(patient_table(lake).read().select("id", "update_id"))


def test_late_rows_merge_idempotently_without_restoring_erased_patients(spark, lake):
    rows = [(1, FIRST, "a"), (2, FIRST, "erased"), (9, SECOND, "b")]
    requests_df = input_rows(
        spark, "erasure_requests", [{"id": "erased", "requested_on": SECOND}]
    )
    apply_deliveries(updates(spark, *rows), lake, requests_df)
    for _ in range(2):
        apply_deliveries(
            updates(spark, *rows, (3, FIRST, "a"), (4, FIRST, "b"), (5, None, "c")),
            reopen_lake(lake),
        )
    assert collect_patients(lake) == [("a", 3), ("b", 9)]
    history_df = get_delivery_history(patient_table(lake)).select(
        "version", "delivered_on"
    )
    assert (
        collect_sorted_rows(history_df) == [(1, FIRST), (2, SECOND), (3, FIRST)]
        and patient_table(lake).version_on(FIRST) == 1
    )
    assert collect_sorted_rows(
        lake.quarantine("patient_updates").read().select("id")
    ) == [("c",)]


def test_quality_gate_publishes_or_quarantines_late_rows(spark, lake):
    publish_checked_deliveries(updates(spark, (1, FIRST, "a")), lake)
    publish_checked_deliveries(
        updates(spark, (2, FIRST, "b"), gender="?"), reopen_lake(lake)
    )
    outcomes_df = publish_checked_deliveries(
        updates(spark, (3, FIRST, "c"), gender="M"), reopen_lake(lake)
    )
    assert collect_sorted_rows(lake.silver("patients").read().select("gender")) == [
        ("F",),
        ("M",),
    ]
    assert collect_sorted_rows(
        lake.quarantine("held_deliveries").read().select("id")
    ) == [("b",)]
    assert collect_sorted_rows(outcomes_df) == [(FIRST, 1, "", True, 2)]


def test_retraction_restores_previous_rows_and_persists_after_replay(spark, lake):
    base_df = input_rows(
        spark, "raw_patients", [{"id": "twice"}, {"id": "twice"}, {"id": None}]
    )
    rows_to_retract = [
        (update_id, SECOND, id_)
        for update_id, id_ in enumerate(["twice", "new", "stale", "later"], 10)
    ]
    updates_df = updates(
        spark, *rows_to_retract, (1, THIRD, "stale"), (20, THIRD, "later")
    )
    initialize_patient_table(base_df, lake)
    apply_deliveries(updates_df, lake)
    rows_before_retraction = collect_patients(lake)

    assert retract(FIRST, base_df, updates_df, reopen_lake(lake)) is None
    assert [
        retract(SECOND, base_df, updates_df, reopen_lake(lake)).number for _ in range(2)
    ] == [4, 4]
    apply_deliveries(
        updates_df.union(updates(spark, (30, SECOND, "new"))), reopen_lake(lake)
    )
    assert collect_patients(lake) == [
        (None, None),
        ("later", 20),
        ("stale", 1),
        ("twice", None),
        ("twice", None),
    ]
    assert (
        collect_sorted_rows(patient_table(lake).read(3).select("id", "update_id"))
        == rows_before_retraction
    )


def test_incremental_monthly_counts_match_full_recompute(spark, lake):
    initial = ("2020-01-20", FIRST)
    same_load = ("2020-01-25", FIRST)
    next_load = ("2020-02-01", SECOND)
    for rows in (
        [initial],
        [initial, same_load],
        [initial, same_load, next_load],
        [next_load],
        [next_load],
    ):
        table = reopen_lake(lake).gold("monthly_readmissions")
        update_monthly_counts(make_encounters_df(spark, *rows), table)
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            compute_monthly_counts(make_encounters_df(spark, *rows))
        )
    assert table.current().number == 4


def test_opt_out_received_before_patient_registration_is_applied(spark, lake):
    withdrawal = {
        "event_id": 1,
        "patient": "late",
        "consent_given": False,
        "consent_date": FIRST,
    }
    requests_df = input_rows(
        spark,
        "erasure_requests",
        [{"id": "late", "requested_on": SECOND}, {"id": "undated"}],
    )
    register_patients(input_rows(spark, "raw_patients", [{"id": "early"}]), lake)
    merge_consent(
        input_rows(spark, "consent_events", [withdrawal]),
        requests_df,
        reopen_lake(lake),
        "batch",
    )
    register_patients(
        input_rows(spark, "raw_patients", [{"id": "late"}, {"id": "undated"}]),
        reopen_lake(lake),
    )
    register_df = (
        consent_register_table(lake)
        .read()
        .select("id", "consent_given", "erasure_requested", "erasure_date")
    )
    assert collect_sorted_rows(register_df) == [
        ("early", True, False, None),
        ("late", False, True, SECOND),
        ("undated", True, True, None),
    ]


def test_direct_parquet_read_returns_only_current_rows(spark, lake):
    publish_patients(
        input_rows(spark, "raw_patients", [{"id": "p", **VALID_PATIENT_FIELDS}]), lake
    )
    for days in (
        ["2020-01-01", "2020-03-01", "2020-04-01"],
        ["2020-01-01", "2020-02-01"],
    ):
        publish_readmission_summary(
            make_encounters_df(spark, *((day, FIRST) for day in days)),
            reopen_lake(lake),
        )
        load_typed_encounters(
            make_encounters_df(spark, *((day, FIRST) for day in days)),
            reopen_lake(lake),
        )
    summary_df = spark.read.parquet((lake.root / "gold" / "readmission_summary").path)
    assert collect_sorted_rows(summary_df.select("total_encounters")) == [(2,)]
    encounters_df = spark.read.parquet((lake.root / "restricted" / "encounters").path)
    assert collect_sorted_rows(encounters_df.select("start_month")) == [
        ("2020-01",),
        ("2020-02",),
    ]


@pytest.mark.parametrize(
    ("fatal_move", "survivor"),
    [("/next", "old"), ("/replaced-", "old"), ("summary$", "new")],
)
def test_plain_table_recovers_from_crash_at_any_rename(
    spark, lake, monkeypatch, fatal_move, survivor
):
    def overwrite_table(value: str) -> None:
        reopen_lake(lake).gold("readmission_summary").replace(
            spark.sql(f"SELECT '{value}' AS value")
        )

    def move_or_crash(
        source: Location, target: Location, original_move=Location.move_to
    ) -> None:
        if fatal_move in f"{target.path}$".removeprefix(lake.root.path):
            raise SimulatedCrash(target.path)
        original_move(source, target)

    overwrite_table("old")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "move_to", move_or_crash)
        overwrite_table("new")
    assert collect_sorted_rows(lake.gold("readmission_summary").read()) == [(survivor,)]
    overwrite_table("newest")
    assert collect_sorted_rows(lake.gold("readmission_summary").read()) == [("newest",)]
