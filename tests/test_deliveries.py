"""Tests for merging deliveries of patient records and consent events."""

from datetime import date, datetime

import pytest

from tests.support import input_rows, collect_sorted_rows, read_parquet_as_text
from wardlake.operators.deliveries import diff_snapshots
from wardlake.operators.frames import create_small_dataframe
from wardlake.plans.consent import (
    consent_register_table,
    merge_consent,
    publish_dimension,
    register_patients,
)
from wardlake.plans.deliveries import (
    apply_deliveries,
    get_delivery_history,
    patient_table,
    initialize_patient_table,
)
from wardlake.plans.delivery_gate import publish_checked_deliveries

WEEK_1, WEEK_2, WEEK_3 = (date(2026, 1, day) for day in (5, 12, 19))


def update(delivered_on, update_id, patient_id, **overrides) -> dict:
    defaults = {
        "birthdate": "1970-01-01",
        "race": "other",
        "gender": "F",
        "city": f"city-{update_id}",
    }
    return {
        "delivered_on": delivered_on,
        "update_id": update_id,
        "id": patient_id,
        **defaults,
        **overrides,
    }


UPDATES = [
    update(WEEK_1, 5, "a"),
    update(WEEK_1, 5, "a"),
    update(WEEK_1, 6, None),
    update(WEEK_2, 3, "a"),
    update(WEEK_2, 7, "new"),
    update(WEEK_2, 8, None),
    update(WEEK_3, 9, "new", city=None),
]
FINAL_PATIENTS = [
    (None, None, "base"),
    ("a", 5, "city-5"),
    ("b", None, "base"),
    ("new", 9, None),
]
METRIC_COLUMNS = [
    "version",
    "received_rows",
    "rejected_rows",
    "inserted",
    "updated",
    "stale",
    "total_patients",
]
EXPECTED_HISTORY = [(2, 3, 1, 0, 1, 0, 3), (3, 3, 1, 1, 0, 1, 4), (4, 1, 0, 0, 1, 0, 4)]


@pytest.fixture
def started(spark, lake):
    initial_patients = [
        {"id": patient_id, "city": "base"} for patient_id in ("a", "a", "b", None)
    ]
    initialize_patient_table(input_rows(spark, "raw_patients", initial_patients), lake)
    return lake


def assert_all_deliveries_applied(lake):
    assert (
        collect_sorted_rows(
            patient_table(lake).read().select("id", "update_id", "city")
        )
        == FINAL_PATIENTS
    )
    assert (
        collect_sorted_rows(
            get_delivery_history(patient_table(lake)).select(*METRIC_COLUMNS)
        )
        == EXPECTED_HISTORY
    )
    assert collect_sorted_rows(
        lake.quarantine("patient_updates").read().select("update_id")
    ) == [(6,), (8,)]
    commit_times = [version.committed_at for version in patient_table(lake).history()]
    assert commit_times == sorted(commit_times)


def test_deliveries_apply_incrementally_and_idempotently(spark, started):
    updates_df = input_rows(spark, "patient_updates", UPDATES)
    for day in (WEEK_1, WEEK_2, WEEK_3, WEEK_3):
        apply_deliveries(updates_df.filter(updates_df.delivered_on <= day), started)
    assert_all_deliveries_applied(started)


def test_out_of_order_deliveries_produce_same_result(spark, started):
    updates_df = input_rows(spark, "patient_updates", UPDATES)
    for day in (WEEK_3, WEEK_2, WEEK_1):
        apply_deliveries(updates_df.filter(updates_df.delivered_on == day), started)
    assert (
        collect_sorted_rows(
            patient_table(started).read().select("id", "update_id", "city")
        )
        == FINAL_PATIENTS
    )


def test_later_run_does_not_reinsert_erased_patient(spark, lake):
    requests_df = input_rows(
        spark, "erasure_requests", [{"id": "a", "requested_on": date(2026, 1, 6)}]
    )
    for update_id, day in enumerate((WEEK_1, WEEK_2, WEEK_3)):
        apply_deliveries(
            input_rows(spark, "patient_updates", [update(day, update_id, "a")]),
            lake,
            requests_df,
        )
    assert [patient_table(lake).read(version).count() for version in (1, 2, 3)] == [
        1,
        0,
        0,
    ]


def test_failed_delivery_is_fully_quarantined_and_tokens_stay_stable(spark, lake):
    records = [
        update(WEEK_1, 1, "a"),
        update(WEEK_2, 2, "a"),
        update(WEEK_2, 3, "b", gender="f", zip="x"),
    ]
    # Rows already merged into the unvalidated patient table must not leak from there into silver.
    apply_deliveries(input_rows(spark, "patient_updates", records), lake)
    publish_checked_deliveries(input_rows(spark, "patient_updates", records), lake)
    records.append(update(WEEK_3, 4, "a"))
    results_df = publish_checked_deliveries(
        input_rows(spark, "patient_updates", records), lake
    )
    assert collect_sorted_rows(results_df) == [
        (WEEK_1, 1, "", True, 1),
        (WEEK_2, 2, "gender_domain,zip_format", False, 1),
        (WEEK_3, 1, "", True, 1),
    ]

    silver_table = lake.silver("patients")
    [(token, _)] = collect_sorted_rows(silver_table.read(1).select("id", "city"))
    assert collect_sorted_rows(silver_table.read().select("id", "city")) == [
        (token, "city-4")
    ]
    assert "city-2" not in read_parquet_as_text(silver_table.location.path)
    assert collect_sorted_rows(
        lake.quarantine("held_deliveries").read().select("update_id")
    ) == [(2,), (3,)]


def test_snapshot_diff_distinguishes_null_from_empty_string(spark):
    schema = "id string, city string, income int"
    old_df = create_small_dataframe(
        spark, [("same", None, 1), ("changed", None, 1), ("gone", "x", 1)], schema
    )
    new_df = create_small_dataframe(
        spark, [("same", None, 1), ("changed", "", 2), ("added", "x", 1)], schema
    )
    assert collect_sorted_rows(
        diff_snapshots(old_df, new_df, "id", ["city", "income"])
    ) == [
        ("added", "id", "insert", None, "added"),
        ("changed", "city", "update", None, ""),
        ("changed", "income", "update", "1", "2"),
        ("gone", "id", "delete", "gone", None),
    ]


def test_consent_uses_latest_event_regardless_of_arrival_order(spark, lake):
    def merge_batch(batch_id, events, requests):
        columns = ("event_id", "patient", "consent_given", "consent_date")
        records = [
            dict(zip(columns, event, strict=True), received_at=datetime(2026, 1, 1))
            for event in events
        ]
        input_dfs = input_rows(spark, "consent_events", records), input_rows(
            spark, "erasure_requests", requests
        )
        return merge_consent(*input_dfs, lake, batch_id)

    register_patients(
        input_rows(
            spark, "raw_patients", [{"id": patient_id} for patient_id in "aabc"]
        ),
        lake,
    )
    consent_date = date(2019, 5, 5)
    earlier_date = date(2018, 1, 1)
    merge_batch(
        "first",
        [
            (9, "a", False, consent_date),
            (2, "stranger", True, consent_date),
            (3, "b", None, consent_date),
        ],
        [{"id": "b"}],
    )
    late_batch = [(8, "a", True, consent_date), (10, "a", True, earlier_date)], [
        {"id": "b", "requested_on": WEEK_1}
    ]
    assert (
        merge_batch("second", *late_batch).number
        == merge_batch("second", *late_batch).number
    )
    assert merge_batch("third", *late_batch).written_rows == 0

    assert collect_sorted_rows(
        consent_register_table(lake).read().drop("last_updated", "event_id")
    ) == [
        ("a", False, consent_date, False, None),
        ("b", True, date(2023, 1, 1), True, WEEK_1),
        ("c", True, date(2023, 1, 1), False, None),
    ]
    quarantined_df = (
        lake.quarantine("consent_events").read().select("event_id", "quarantine_reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "unknown_patient"),
        (3, "incomplete_event"),
    ]


def test_consent_dimension_is_stable_across_reads(spark, lake):
    patients = lake.silver("patients")
    dimension = lake.silver("dim_patient_consent")
    patients.replace(spark.range(500).selectExpr("string(id) AS id"))
    version = publish_dimension(patients, dimension, erasure_share=0.5)
    assert version.layout.properties == {
        "format-version": "2",
        "write.target-file-size-bytes": "134217728",
    }
    assert collect_sorted_rows(dimension.read()) == collect_sorted_rows(
        dimension.read().repartition(3)
    )
