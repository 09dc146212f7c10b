"""Tests for the models, including accuracy on held-out data. All patients and logs are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, substring_index

from tests.support import (
    DataSet,
    input_rows,
    get_join_types,
    rows_moved,
    collect_sorted_rows,
)
from wardlake.models.access_anomalies import score_daily_anomalies
from wardlake.models.expenses import estimate_expenses
from wardlake.models.linkage import (
    FIELD_KEYS,
    build_comparison_keys,
    link_patients,
    count_agreement_patterns,
)
from wardlake.models.return_risk import build_discharge_features, train_and_score
from wardlake.models.segments import UTILIZATION_COLUMNS, segment_patients
from wardlake.operators.access_log import StorageConfig
from wardlake.operators.frames import create_small_dataframe
from wardlake.queries import predictions
from wardlake.queries.shared_sql import PATIENTS_CTE, STAYS_CTE
from wardlake.sources.inputs import load, load_patients

DISCHARGES = f"""WITH {STAYS_CTE}
    SELECT DISTINCT patient, stop, EXISTS (
        FROM stays next WHERE next.patient = stays.patient AND next.start > stays.stop
        AND next.start::DATE - stays.stop::DATE <= 30)::INT AS returned
    FROM stays"""


def area_under_roc(scored_pdf) -> float:
    ranks = scored_pdf["risk"].rank()
    is_positive = scored_pdf["returned"] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_readmission_risk_model_beats_base_rate_on_temporal_holdout(on_all_data):
    def check(dataset):
        scored_pdf = dataset.run(predictions.readmission_risk_model).to_pandas()
        holdout_rows = dataset.rows(f"{DISCHARGES} WHERE stop >= '2024-01-01'")
        assert (
            dataset.rows("SELECT patient, stop, returned FROM result") == holdout_rows
        )
        assert scored_pdf["risk"].between(0, 1).all()
        if len(scored_pdf) >= 1_000:
            base_rate = dataset.value(
                f"SELECT avg(returned) FROM ({DISCHARGES} WHERE stop < '2023-12-01')"
            )
            assert area_under_roc(scored_pdf) >= 0.70
            mse, baseline_mse = (
                ((predicted - scored_pdf["returned"]) ** 2).mean()
                for predicted in (scored_pdf["risk"], base_rate)
            )
            assert mse <= 0.9 * baseline_mse

    on_all_data(check)


def test_readmission_risk_model_saves_evaluation_metrics(spark, data_root, lake):
    model_dir = lake.root / "model"
    data_dir = str(data_root / "sf0.001")
    encounters_df = load(spark, data_dir, "raw_encounters")
    patients_df = load_patients(spark, data_dir)
    scored_pdf = (
        train_and_score(
            encounters_df, patients_df, model_dir, date(2023, 12, 1), date(2024, 1, 1)
        )
        .toArrow()
        .to_pandas()
    )
    metrics = (model_dir / "quality.json").read_json()
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(scored_pdf), abs=0.01
    )
    assert metrics["mean_squared_error"] == pytest.approx(
        ((scored_pdf["risk"] - scored_pdf["returned"]) ** 2).mean()
    )


def test_discharge_features_do_not_leak_future_data(spark, both_ways):
    past_stays = [
        {
            "patient": "p",
            "start": f"2020-0{month}-01",
            "stop": f"2020-0{month}-03",
            "encounterclass": "inpatient",
        }
        for month in range(1, 6)
    ]
    stays_ending_later = [
        {
            "patient": "p",
            "start": "2019-12-01",
            "stop": "2020-08-01",
            "encounterclass": "emergency",
        },
        {"patient": "p", "start": "2020-05-04", "stop": "2020-07-01"},
    ]
    patients_df = input_rows(
        spark, "raw_patients", [{"id": "p", "birthdate": "1950-01-01"}]
    )

    def collect_features(stays):
        features_df = build_discharge_features(
            input_rows(spark, "raw_encounters", stays), patients_df
        )
        return collect_sorted_rows(features_df.drop("returned"))[: len(past_stays)]

    assert collect_features(past_stays + stays_ending_later) == collect_features(
        past_stays
    )


def test_every_released_row_gets_a_positive_expense_estimate(on_all_data):
    def check(dataset):
        estimates = dataset.run(predictions.expense_estimates)[
            "estimated_expenses"
        ].to_numpy()
        assert (np.isfinite(estimates) & (estimates > 0)).all()
        expected = dataset.rows(
            "SELECT id, coalesce(id[1] IN ('0', '1', '2'), false) FROM released_patients"
        )
        assert dataset.rows("SELECT id, held_out FROM result") == expected

    on_all_data(check)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_expense_estimates_explain_holdout_variance(spark, data_root, folder):
    if folder == "odd" and not (data_root / folder).is_dir():
        pytest.skip("TEST_DATA_DIR has no odd tables")
    metrics_sql = """
        SELECT count(*), avg(ln(estimated_expenses / healthcare_expenses) ** 2), var_pop(ln(healthcare_expenses))
        FROM result WHERE held_out AND isfinite(healthcare_expenses) AND healthcare_expenses > 0"""
    dataset = DataSet(spark, data_root / folder)
    dataset.run(predictions.expense_estimates)
    [(count, log_mse, log_variance)] = dataset.rows(metrics_sql)
    assert count >= 100
    assert log_mse <= 0.6 * log_variance


def test_expense_estimates_do_not_leak_holdout_labels(spark):
    coverages = [1_000.0 * 1.1**step for step in range(60)]
    train_rows = [
        (True, 2 * coverage, coverage, 50_000, 1960, "F", "M") for coverage in coverages
    ]
    holdout_rows = [
        (False, amount, 20_000.0, 50_000, 1960, "F", "M")
        for amount in (1e-3, 1e12, None)
    ]
    invalid_rows = [
        (True, -1.0, math.inf, -5, 99_999, None, ""),
        (True, math.nan, None, None, None, None, None),
    ]
    schema = """learn boolean, healthcare_expenses double, healthcare_coverage double, income bigint,
        birth_year_bucket int, gender string, marital string"""

    estimates_df = estimate_expenses(
        create_small_dataframe(spark, train_rows + holdout_rows + invalid_rows, schema),
        col("learn"),
    )
    estimates = collect_sorted_rows(
        estimates_df.select("learn", "estimated_expenses").distinct()
    )
    assert [estimate for is_train, estimate in estimates if not is_train] == [
        pytest.approx(40_000, rel=0.05)
    ]
    assert all(0 < estimate < math.inf for _, estimate in estimates)


def test_segments_have_low_within_cluster_variance(on_all_data):
    utilization_sql = f"""WITH {STAYS_CTE}
        SELECT patient, count(*), count(*) FILTER (lower(trim(encounterclass)) = 'inpatient'),
               count(*) FILTER (lower(trim(encounterclass)) = 'emergency'), sum(stop::DATE - start::DATE)::BIGINT
        FROM stays GROUP BY patient"""

    def check(dataset):
        result = dataset.run(predictions.patient_segments)
        assert collect_sorted_rows(result.drop_columns("segment")) == dataset.rows(
            utilization_sql
        )
        points = np.log1p(result.select(UTILIZATION_COLUMNS).to_pandas().to_numpy())
        segments = result["segment"].to_numpy()
        if len(np.unique(points, axis=0)) >= 50:
            assert set(segments) == set(range(5))
            centroids = np.array(
                [points[segments == segment].mean(axis=0) for segment in range(5)]
            )
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
            assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
                (points - points.mean(axis=0)) ** 2
            ).sum()

    on_all_data(check)


def test_distinct_utilization_patterns_get_separate_segments(spark):
    patterns = {
        "rare": (1, "wellness"),
        "frequent": (30, "wellness"),
        "urgent": (30, " Emergency"),
    }
    records = [
        {
            "patient": f"{name}-{extra_visits}",
            "start": "2020-01-01",
            "stop": "2020-01-01",
            "encounterclass": encounter_class,
        }
        for name, (count, encounter_class) in patterns.items()
        for extra_visits in range(3)
        for _ in range(count + extra_visits)
    ]
    encounters_df = input_rows(
        spark, "raw_encounters", [*records, {"patient": "no-stay", "start": "soon"}]
    )
    segments_df = segment_patients(encounters_df, segments=3).select(
        "segment", substring_index("patient", "-", 1)
    )
    segments = collect_sorted_rows(segments_df.distinct())
    assert [segment for segment, _ in segments] == [0, 1, 2]
    assert {pattern for _, pattern in segments} == set(patterns)


def test_review_ranks_follow_descending_anomaly_score(on_all_data):
    def check(dataset):
        scores_pdf = (
            dataset.run(predictions.access_anomaly_scores)
            .sort_by("review_rank")
            .to_pandas()
        )
        assert list(scores_pdf["review_rank"]) == list(range(1, len(scores_pdf) + 1))
        assert scores_pdf["anomaly_score"].is_monotonic_decreasing
        assert not scores_pdf.duplicated(["principal", "day"]).any()

    on_all_data(check)


def test_off_hours_raw_downloads_outrank_steady_high_volume_access(spark):
    def make_access_events(principal, day, hour, key, count):
        event = {
            "eventSource": "storage.cloud.example",
            "eventTime": f"2026-03-{day:02d}T{hour:02d}:00:00Z",
            "userIdentity": {"arn": principal},
            "requestParameters": {"bucketName": "care-lake", "key": key},
        }
        return [event] * count

    records = make_access_events("user/analyst-1", 9, 2, "raw/patients.csv", 15)
    for day in range(1, 15):
        records += make_access_events(
            "role/loader", day, 2, "raw/patients.csv", 100 + day
        )
        for analyst in range(4):
            records += make_access_events(
                f"user/analyst-{analyst}", day, 10, "gold/summary", 3 + day % 3
            )
    log_file = {
        "file_path": "log.json.gz",
        "delivered_at": datetime(2026, 3, 15),
        "body": json.dumps({"Records": records}),
    }

    first, second = (
        score_daily_anomalies(
            input_rows(spark, "access_log_files", [log_file]), StorageConfig()
        )
        .orderBy("review_rank")
        .take(2)
    )
    assert (first.principal, first.day) == ("user/analyst-1", date(2026, 3, 9))
    assert first.main_reason in ("phi_requests", "off_hours_requests")
    assert first.anomaly_score > 3 * second.anomaly_score


def generate_fake_people(count: int) -> list[dict]:
    rng = random.Random(3)
    names = [
        "".join(rng.choice("bcdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4))
        for _ in range(130)
    ]
    return [
        {
            "id": f"p{i:04d}",
            "first": rng.choice(names[:40]),
            "last": rng.choice(names[40:120]),
            "birthdate": str(date(1940, 1, 1) + timedelta(rng.randrange(25_000))),
            "city": rng.choice(names[120:]),
            "address": f"{i} Test Lane",
        }
        for i in range(count)
    ]


@pytest.mark.parametrize(
    "sheltered", [0, 200], ids=["own_homes", "a_third_at_one_address"]
)
def test_linkage_matches_duplicate_registrations_but_not_household_members(
    spark, sheltered
):
    people = generate_fake_people(600)
    for person in people[100 : 100 + sheltered]:
        person.update(city="Testville", address="1 Shelter Road")
    perturbations = [
        lambda person: {"first": person["first"].upper() + " "},
        lambda person: {
            "last": person["last"][1] + person["last"][0] + person["last"][2:]
        },
        lambda person: {"address": f"{person['id']} Other Road"},
        lambda person: {"first": person["first"][0] + person["first"]},
    ]
    duplicates = [
        {**p, **perturbations[n % len(perturbations)](p), "id": f"{p['id']}-again"}
        for n, p in enumerate(people[:80])
    ]
    household_members = [
        {**p, "id": f"q{p['id']}", "first": f"w{n}", "birthdate": None}
        for n, p in enumerate(people[-10:])
    ]
    incomplete_records = [{"id": "blank-1"}, {"id": "blank-2"}, {"first": "nobody"}]

    linked_df = link_patients(
        input_rows(
            spark,
            "raw_patients",
            people + duplicates + household_members + incomplete_records,
        )
    )
    matches = {
        (id_, person_id)
        for id_, person_id, _, _ in collect_sorted_rows(linked_df)
        if id_ != person_id
    }
    assert matches == {
        (record["id"], record["id"].removesuffix("-again")) for record in duplicates
    }


def test_pattern_counts_match_brute_force_pairwise_comparison(spark):
    people = generate_fake_people(60)
    people += [
        {**person, "id": f"copy{person['id']}", "city": None} for person in people[:10]
    ] + [{"id": "blank"}]
    people += [{**person, "address": people[0]["address"]} for person in people[5:25]]
    keys_df = build_comparison_keys(input_rows(spark, "raw_patients", people))
    counts = count_agreement_patterns(keys_df)

    expected = np.zeros_like(counts)
    for left, right in combinations(keys_df.collect(), 2):
        levels = (
            sum(left[key] is not None and left[key] == right[key] for key in keys)
            for keys in FIELD_KEYS.values()
        )
        expected[tuple(levels)] += left.id != right.id
    assert (counts == expected).all()


def test_pattern_counts_are_exact_with_skewed_birthdate_and_last_name(spark, both_ways):
    people = generate_fake_people(80)
    for person in people[:30]:
        person.update(birthdate="1900-01-01")
    for person in people[20:50]:
        person.update(last="Unknown")
    people += [{**person, "first": None} for person in people[::4]]
    people += [
        {**person, "id": f"copy{person['id']}", "birthdate": None}
        for person in people[::5]
    ]
    keys_df = build_comparison_keys(input_rows(spark, "raw_patients", people))
    counts = count_agreement_patterns(keys_df)

    expected = np.zeros_like(counts)
    for left, right in combinations(keys_df.collect(), 2):
        levels = (
            sum(left[key] is not None and left[key] == right[key] for key in keys)
            for keys in FIELD_KEYS.values()
        )
        expected[tuple(levels)] += left.id != right.id
    assert (counts == expected).all()


def test_records_are_not_shuffled_once_per_pattern(spark):
    keys_df = build_comparison_keys(
        input_rows(spark, "raw_patients", generate_fake_people(500))
    )
    with rows_moved(spark) as row_counts:
        count_agreement_patterns(keys_df)
    assert row_counts["shuffled"] < 12 * 500


def test_linkage_does_not_broadcast_based_on_size_estimates(spark, monkeypatch):
    people = generate_fake_people(200)
    patients_df = input_rows(
        spark,
        "raw_patients",
        people + [{**p, "id": f"{p['id']}-again"} for p in people[:30]],
    )
    assert get_join_types(spark, monkeypatch, lambda: link_patients(patients_df)) == {
        "SortMergeJoin"
    }


def test_linkage_assigns_each_id_to_one_consistent_cluster(on_all_data):
    ids_sql = f"WITH {PATIENTS_CTE} FROM (SELECT id FROM patients UNION SELECT id FROM patient_updates) WHERE id IS NOT NULL"
    inconsistent_rows_sql = """FROM result WINDOW person AS (PARTITION BY person_id)
        QUALIFY person_id <> min(id) OVER person OR cluster_size <> count(*) OVER person
             OR (cluster_size > 1) <> (match_probability IS NOT NULL)"""

    def check(dataset):
        assert collect_sorted_rows(
            dataset.run(predictions.probabilistic_patient_linkage).select(["id"])
        ) == dataset.rows(ids_sql)
        assert dataset.rows(inconsistent_rows_sql) == []

    on_all_data(check)
