"""Tests that approximate queries match exact results within their error bounds."""

from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from wardlake.functions.sampling import in_sample
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.sketches import distinct_estimates, find_frequent_values
from wardlake.queries import profiling
from wardlake.queries.shared_sql import (
    TEXT_FIELDS,
    PARSED_ENCOUNTERS_CTE,
    as_number,
    build_unpivot_sql,
)


def test_distinct_estimates_are_within_tolerance(on_all_data):
    def check(data):
        estimates = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(data.run(profiling.approx_distinct_profile))
        }
        tables = ("raw_encounters", "raw_conditions", "raw_claims")
        assert estimates.keys() == {
            (table, column) for table in tables for column in TEXT_FIELDS[table]
        }
        for (table, column), (row_count, null_count, estimate) in estimates.items():
            counts_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
            [(total_rows, non_null_count, distinct_count)] = data.rows(counts_sql)
            assert (row_count, null_count) == (total_rows, total_rows - non_null_count)
            assert abs(estimate - distinct_count) <= (
                max(0.05 * distinct_count, 2) if distinct_count else 0
            )

    on_all_data(check)


def test_distinct_estimates_count_empty_strings_but_not_nulls(spark):
    df = create_small_dataframe(
        spark,
        [("", None), (" ", None), ("", None), (None, None)],
        "some string, nothing string",
    )
    assert collect_sorted_rows(distinct_estimates(df)) == [
        ("nothing", 4, 4, 0),
        ("some", 4, 1, 2),
    ]


def test_cost_quantiles_are_within_rank_error_bounds(on_all_data):
    costs_cte = f"""costs AS (
        SELECT lower(trim(encounterclass, ' ')) AS class, {as_number("total_claim_cost")} AS amount
        FROM raw_encounters WHERE amount IS NOT NULL)"""
    ranks_sql = f"""WITH {costs_cte}
        SELECT pct, value_count, count(*), count(*) FILTER (amount < cost), count(*) FILTER (amount <= cost)
        FROM result JOIN costs ON class IS NOT DISTINCT FROM encounterclass GROUP BY encounterclass, 1, 2"""

    def check(data):
        result = data.run(profiling.approx_cost_quantiles)
        classes = data.rows(f"WITH {costs_cte} SELECT DISTINCT class FROM costs")
        assert result.num_rows == len(data.rows(ranks_sql)) == 6 * len(classes)
        for pct, value_count, class_size, count_below, count_at_or_below in data.rows(
            ranks_sql
        ):
            assert value_count == class_size
            assert count_below < count_at_or_below
            assert (
                count_below - 0.005 * class_size - 1
                <= pct * class_size / 100
                <= count_at_or_below + 0.005 * class_size + 1
            )

    on_all_data(check)


def test_hot_keys_include_frequent_values_and_exclude_rare_ones(on_all_data):
    unpivot_sql = build_unpivot_sql(
        "raw_encounters", ["patient", "organization", "payer", "reasoncode"]
    )

    def check(data):
        total_rows = data.value("SELECT count(*) FROM raw_encounters")
        count_rows = data.rows(
            f"SELECT column_name, cell, count(*) FROM {unpivot_sql} WHERE cell IS NOT NULL GROUP BY ALL"
        )
        exact_counts = {row[:2]: row[2] for row in count_rows}
        hot_keys = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(data.run(profiling.approx_hot_keys))
        }
        assert hot_keys.keys() >= {
            key for key, count in exact_counts.items() if count >= 0.01 * total_rows
        }
        for key, (estimate, row_count) in hot_keys.items():
            assert row_count == total_rows
            assert (
                exact_counts[key]
                >= 0.005 * total_rows
                >= abs(estimate - exact_counts[key])
            )

    on_all_data(check)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' WHEN id % 2 = 0 THEN string(id) END AS key"
    [(_, value, estimate, _)] = collect_sorted_rows(
        find_frequent_values(spark.range(300_000).selectExpr(key_expr), ["key"])
    )
    assert value == "hot"
    assert abs(estimate - 3_000) <= 150


def test_active_patient_estimates_are_within_tolerance(on_all_data):
    exact_counts_sql = f"""WITH {PARSED_ENCOUNTERS_CTE}, visits AS (
            SELECT organization, date_trunc('month', start)::DATE AS month, patient FROM timed
            WHERE organization IS NOT NULL AND start IS NOT NULL AND patient IS NOT NULL)
        SELECT m.organization, m.month, count(*) FILTER (v.month = m.month),
               count(DISTINCT patient) FILTER (v.month = m.month), count(DISTINCT patient)
        FROM (SELECT DISTINCT organization, month FROM visits) m JOIN visits v
          ON v.organization = m.organization AND v.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY 1, 2"""

    def check(data):
        for actual, expected in zip(
            collect_sorted_rows(data.run(profiling.approx_active_patients)),
            data.rows(exact_counts_sql),
            strict=True,
        ):
            assert actual[:3] == expected[:3]
            for estimate, count in zip(actual[3:], expected[3:], strict=True):
                assert abs(estimate - count) <= max(0.05 * count, 2)

    on_all_data(check)


def test_sample_contains_full_histories_for_about_five_percent_of_patients(on_all_data):
    histories_sql = """SELECT id, patient, start, stop, encounterclass FROM raw_encounters
        WHERE patient IN (SELECT patient FROM result)"""

    def check(data):
        assert collect_sorted_rows(
            data.run(profiling.stable_patient_sample)
        ) == data.rows(histories_sql)
        sampled_count, total_count = (
            data.value(f"SELECT count(DISTINCT patient) FROM {t}")
            for t in ("result", "raw_encounters")
        )
        assert abs(sampled_count - 0.05 * total_count) <= 3 + 1.2 * total_count**0.5

    on_all_data(check)


def test_sampling_is_deterministic_by_key(spark):
    def sample_keys(keys_df, fraction=0.05):
        return {
            key
            for (key,) in collect_sorted_rows(
                keys_df.filter(in_sample(col("id").cast("string"), fraction))
            )
        }

    sample = sample_keys(spark.range(4_000))
    assert sample_keys(spark.range(1_000, 4_000).repartition(7)) == {
        key for key in sample if key >= 1_000
    }
    assert sample < sample_keys(spark.range(4_000), fraction=0.2)
