"""Splitting hot keys must spread the work and leave every result as it is."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.support import (
    LARGE_DATA_SETTINGS,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardlake.operators.frames import create_small_dataframe
from wardlake.operators.intervals import merge_intervals
from wardlake.operators.key_set import KeySet
from wardlake.operators.lookup import MAX_BROADCAST_SETTING
from wardlake.operators.quantiles import exact_quantile, with_ranks
from wardlake.operators.skew import (
    MAX_SPLITS,
    MIN_HOT_ROWS_SETTING,
    HotKeys,
    salt,
    salted_join,
)
from wardlake.operators.timeline import (
    Reach,
    largest,
    smallest,
    total,
    with_lag,
    with_running_aggregates,
)

# Shows how rows would be spread over many tasks, which Spark would otherwise merge at this size.
MANY_TASKS = {
    **LARGE_DATA_SETTINGS,
    MIN_HOT_ROWS_SETTING: 500,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_entries() -> list[tuple]:
    """A hot key with many ties, a hot null key, a heap of exact copies and some rare keys."""
    chance = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + [f"rare{number % 25}" for number in range(50)]
    entries = [
        (key, chance.randrange(-20, 20), chance.choice([None, *range(9)]))
        for key in keys
    ]
    return entries + [("hot", 3, 5)] * 80


@pytest.fixture
def lopsided(spark):
    return create_small_dataframe(
        spark, make_skewed_entries(), "key string, at bigint, value bigint"
    )


def max_partition_fraction(rows) -> float:
    """The share of the rows that lies in the fullest partition."""
    sizes = Counter(
        row.partition
        for row in rows.withColumn("partition", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_only_heavy_keys_are_hot(spark):
    rows = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 > 0 THEN id END AS key"
    )
    with settings(spark, MANY_TASKS):
        hot = HotKeys.find(rows, ["key"])
    assert collect_sorted_rows(rows.filter(hot.is_hot).distinct()) == [(None,), (-1,)]
    assert sorted(hot.sizes.values()) == pytest.approx([6_000, 30_000], rel=0.15)
    assert not HotKeys.find(rows, ["key"]).sizes


def test_running_aggregates_equal_brute_force(lopsided, both_ways):
    kinds = {largest: max, smallest: min, total: sum}
    sees = {
        Reach.BEFORE: lambda a, b: a < b,
        Reach.THROUGH: lambda a, b: a <= b,
        Reach.ALL: lambda a, b: True,
    }
    measures = {
        f"{kind.__name__}_{reach.name}": kind(col("value"), reach)
        for kind in kinds
        for reach in sees
    }
    entries = make_skewed_entries()

    def expected(key, at, kind, reach):
        values = [
            value
            for k, a, value in entries
            if k == key and value is not None and sees[reach](a, at)
        ]
        return kinds[kind](values) if values else None

    found = with_running_aggregates(
        lopsided, HotKeys.find(lopsided, ["key"]), col("at"), measures
    )
    assert collect_sorted_rows(found) == sort_rows(
        (
            key,
            at,
            value,
            *(expected(key, at, kind, reach) for kind in kinds for reach in sees),
        )
        for key, at, value in entries
    )


@pytest.mark.parametrize(("value", "place"), [("value", 1), ("at", 2)])
def test_previous_rows_equal_brute_force(lopsided, both_ways, value, place):
    ordered = sort_rows((key, value, at) for key, at, value in make_skewed_entries())
    expected = [
        (*row, before[place] if before and before[0] == row[0] else None)
        for before, row in zip([None, *ordered], ordered, strict=False)
    ]
    found = with_lag(
        lopsided, HotKeys.find(lopsided, ["key"]), ["value", "at"], value, "before"
    )
    assert collect_sorted_rows(found) == sort_rows(expected)


@pytest.mark.parametrize(
    ("position", "shuffled"),
    [("id", False), ("if(id % 3 = 0, 7, id)", False), ("if(id % 3 = 0, 7, id)", True)],
    ids=["distinct_rows", "copies_in_one_split", "shuffled_copies"],
)
def test_no_task_gets_a_key_that_holds_a_third_of_the_rows(
    spark, tmp_path, position, shuffled
):
    one_file = spark.range(0, 60_000, 1, 1).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{position} AS at"
    )
    one_file.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    rows = rows.repartition(24) if shuffled else rows
    lookup = spark.range(-1, 60_000).selectExpr("id AS key", "id AS label")
    with settings(spark, MANY_TASKS):
        hot = HotKeys.find(rows, ["key"])
        assert (
            max_partition_fraction(
                with_lag(rows, HotKeys.none("key"), ["at"], "at", "before")
            )
            > 0.33
        )
        assert (
            max_partition_fraction(with_lag(rows, hot, ["at"], "at", "before")) < 0.15
        )
        ranks = {"rank": total(lit(1), Reach.THROUGH)}
        assert (
            max_partition_fraction(
                with_running_aggregates(
                    rows, hot, col("at"), ranks, from_storage=not shuffled
                )
            )
            < 0.15
        )
        assert (
            max_partition_fraction(
                salted_join(rows, lookup, ["key"], hot=hot, from_storage=not shuffled)
            )
            < 0.15
        )


def test_the_salt_of_shuffled_rows_does_not_depend_on_their_order(spark):
    ascending, descending = (
        spark.range(200).repartition(1).sortWithinPartitions("id", ascending=up)
        for up in (1, 0)
    )
    assert collect_sorted_rows(
        ascending.select("id", salt(ascending, 9))
    ) == collect_sorted_rows(descending.select("id", salt(descending, 9)))


def test_the_plan_stays_small_with_the_most_slices(spark):
    rows = spark.range(2 * MAX_SPLITS).selectExpr("0 AS key", "id AS at")
    hot = HotKeys(
        ("key",), {rows.select(xxhash64("key")).first()[0]: 2 * MAX_SPLITS}, task_rows=1
    )
    found = with_lag(rows, hot, ["at"], "at", "before")
    assert len(get_physical_plan(found)) < 50_000
    assert found.filter("before = at - 1").count() == 2 * MAX_SPLITS - 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, lopsided, how):
    lookup = create_small_dataframe(
        spark,
        list(enumerate(["hot", "hot", "rare3", None, "other"])),
        "label int, key string",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(
            salted_join(lopsided, lookup, ["key"], how)
        ) == collect_sorted_rows(lopsided.join(lookup, "key", how))


def test_salted_join_refuses_to_keep_unmatched_lookup_rows(lopsided):
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        salted_join(lopsided, lopsided, ["key"], "full")


@pytest.mark.parametrize(
    "members", [["hot", "hot", "rare1", None], []], ids=["some", "none"]
)
def test_a_key_set_splits_rows_in_two(spark, lopsided, both_ways, members):
    keys = KeySet(
        create_small_dataframe(spark, [(member,) for member in members], "id string")
    )
    inside = [
        entry for entry in make_skewed_entries() if entry[0] and entry[0] in members
    ]
    assert collect_sorted_rows(keys.matching(lopsided, "key")) == sort_rows(inside)
    assert collect_sorted_rows(keys.others(lopsided, "key")) == sort_rows(
        e for e in make_skewed_entries() if e not in inside
    )


@pytest.mark.parametrize(
    ("limit", "joins"), [(100_000, {"BroadcastHashJoin"}), (2_400, {"SortMergeJoin"})]
)
def test_a_key_set_broadcasts_what_fits_its_limit_and_stays_exact(spark, limit, joins):
    rows = spark.range(3_000).selectExpr("nullif(string(id), '1') AS key")
    with settings(spark, {**LARGE_DATA_SETTINGS, MAX_BROADCAST_SETTING: limit}):
        keys = KeySet(rows.filter("int(key) % 3 = 0"))
        assert (
            set(re.findall(r"\w+Join", get_physical_plan(keys.matching(rows)))) == joins
        )
        assert collect_sorted_rows(keys.matching(rows)) == collect_sorted_rows(
            rows.filter("int(key) % 3 = 0")
        )
        assert collect_sorted_rows(keys.others(rows)) == collect_sorted_rows(
            rows.filter("int(key) % 3 != 0 OR key IS NULL")
        )


def test_exact_quantiles_equal_numpy(lopsided, both_ways):
    shares = [0, 0.05, 0.5, 0.77, 1]
    ranked = with_ranks(lopsided, ["key"], "value")
    for key, *found in (
        ranked.groupBy("key")
        .agg(*(exact_quantile("value", share) for share in shares))
        .collect()
    ):
        values = [
            value
            for k, _, value in make_skewed_entries()
            if k == key and value is not None
        ]
        assert found == (
            pytest.approx(np.quantile(values, shares))
            if values
            else [None] * len(shares)
        )


def test_chained_intervals_equal_brute_force(spark):
    chance, gap = random.Random(2), 5
    starts = [(chance.choice("ab"), chance.randrange(-300, 300)) for _ in range(120)]
    intervals = [
        (key, start, start + chance.choice([0, 0, 1, 3, 25]), 1)
        for key, start in starts
    ]

    runs = []
    for key, start, stop, _ in sorted(intervals):
        if runs and runs[-1][0] == key and start - runs[-1][3] <= gap:
            runs[-1][3:] = max(stop, runs[-1][3]), runs[-1][4] + 1
        else:
            runs.append([key, 1 + sum(run[0] == key for run in runs), start, stop, 1])

    rows = create_small_dataframe(
        spark, intervals, "key string, start int, stop int, members int"
    )
    assert collect_sorted_rows(
        merge_intervals(rows, "key", lambda time: time, gap)
    ) == sort_rows(runs)
