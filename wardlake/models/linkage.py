"""Probabilistic record linkage of patient ids using only names, birthdates and addresses.

Fits a Fellegi-Sunter model by unsupervised expectation maximisation (EM) over all record pairs, without
generating the pairs. Two records agree on a field at a given level when the corresponding comparison key
is equal. Pairs that meet or exceed an agreement pattern can therefore be counted from group sizes, and
the matches for a high-probability pattern are simply the records that share its keys.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from wardlake.functions.parsing import read_date
from wardlake.operators.frames import compute_once, union_all
from wardlake.operators.identity import cluster_by_shared_keys, with_singleton_clusters
from wardlake.operators.key_set import KeySet
from wardlake.operators.skew import HotKeys, never_broadcast, salted_join
from wardlake.session import materialize, materialize_with_metrics

# Comparison keys per field, from weakest to strongest. Agreement on a key implies agreement on earlier keys.
FIELD_KEYS = {
    "first_name": ("first_outline", "first"),
    "last_name": ("last_outline", "last"),
    "birth": ("birthdate",),
    "home": ("city", "address"),
}

# Agreement level per field: 0 for none, otherwise the 1-based index of the strongest matching key.
AgreementPattern = tuple[int, ...]
_PATTERN_SHAPE = tuple(len(keys) + 1 for keys in FIELD_KEYS.values())
_PATTERN_KEY = ("pattern", *FIELD_KEYS)
_EM_ITERATIONS = 200

# Fields with high enough cardinality to use as partition keys.
_VARIED_FIELDS = ("birth", "last_name")
_GROUPS_PER_TASK = 500_000


def link_patients(records: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Return each ``id`` with its ``person_id``, ``cluster_size`` and highest ``match_probability``.

    An id may have multiple records, such as one per past address, and can be linked through any of them.
    """
    keyed_df = materialize(build_comparison_keys(records).distinct())
    match_patterns = select_match_patterns(
        estimate_match_probabilities(count_agreement_patterns(keyed_df)),
        min_probability,
    )

    # Records that satisfy a pattern also satisfy every weaker one, so the minimal patterns find all links.
    minimal_patterns = {
        pattern: probability
        for pattern, probability in match_patterns.items()
        if not any(
            other != pattern and np.less_equal(other, pattern).all()
            for other in match_patterns
        )
    }
    clusters = materialize(
        cluster_by_shared_keys(
            _build_blocking_keys(keyed_df, minimal_patterns), _PATTERN_KEY
        )
    )

    # Scoring the links requires all patterns, but only for the few records that are linked.
    linked_df, metrics = materialize_with_metrics(
        KeySet(clusters.select("id")).matching(keyed_df)
    )
    candidates = _build_blocking_keys(linked_df, match_patterns)
    has_multiple_ids = F.min(xxhash64("id")) != F.max(xxhash64("id"))
    shared_keys = (
        candidates.groupBy(*_PATTERN_KEY)
        .agg(has_multiple_ids.alias("shared"))
        .filter("shared")
    )
    hot_keys = HotKeys.find(candidates, _PATTERN_KEY, metrics["rows"])
    links = salted_join(
        candidates, never_broadcast(shared_keys), _PATTERN_KEY, "left_semi", hot_keys
    )
    match_scores = links.groupBy("id").agg(
        F.max("probability").alias("match_probability")
    )
    return with_singleton_clusters(clusters, keyed_df).join(
        never_broadcast(match_scores), "id", "left"
    )


def select_match_patterns(
    probabilities: np.ndarray, min_probability: float
) -> dict[AgreementPattern, float]:
    """Return the patterns whose shared keys imply a match probability of at least ``min_probability``."""
    # A pair sharing a pattern's keys may have any stronger pattern, so take the minimum probability over them.
    for axis in range(probabilities.ndim):
        probabilities = np.flip(
            np.minimum.accumulate(np.flip(probabilities, axis), axis), axis
        )
    return {
        pattern: float(probabilities[pattern])
        for pattern in np.ndindex(_PATTERN_SHAPE)
        if _has_discriminating_field(pattern)
        and probabilities[pattern] >= min_probability
    }


def _build_blocking_keys(
    keyed_df: DataFrame, patterns: Mapping[AgreementPattern, float]
) -> DataFrame:
    """Return the ``id``, blocking keys and ``probability`` per record and pattern, dropping rows with null keys."""
    struct_exprs = []
    for pattern_id, (pattern, probability) in enumerate(patterns.items()):
        keys = [
            names[level - 1] if level else "0L"
            for names, level in zip(FIELD_KEYS.values(), pattern, strict=True)
        ]
        fields = ", ".join(
            f"{key} AS {field}" for key, field in zip(keys, FIELD_KEYS, strict=True)
        )
        struct_exprs.append(
            f"struct({pattern_id}L AS pattern, {fields}, {probability}D AS probability)"
        )
    struct_type = f"struct<{', '.join(f'{name}: bigint' for name in _PATTERN_KEY)}, probability: double>"
    return keyed_df.selectExpr(
        "id", f"inline(CAST(array({', '.join(struct_exprs)}) AS array<{struct_type}>))"
    ).dropna()


def build_comparison_keys(records: DataFrame) -> DataFrame:
    """Return each record's ``id`` and hashed ``FIELD_KEYS``. Missing values yield null keys, which never match."""
    normalized_df = compute_once(
        records.dropna(subset="id"),
        birthdate=read_date("birthdate"),
        **{
            name: _normalize_alphanumeric(name)
            for name in ("first", "last", "city", "address")
        },
    )
    key_values_df = compute_once(
        normalized_df,
        first_outline=_consonant_key(col("first")),
        last_outline=_consonant_key(col("last")),
        address=concat("city", lit(" "), "address"),
    )
    keys = chain.from_iterable(FIELD_KEYS.values())
    return key_values_df.select(
        "id", *(when(isnotnull(key), xxhash64(key)).alias(key) for key in keys)
    )


def _normalize_alphanumeric(column: str) -> Column:
    return nullif(regexp_replace(lower(column), r"[^\p{L}\p{N}]", ""), lit(""))


def _consonant_key(name: Column) -> Column:
    """Return a name's sorted distinct consonants, to tolerate transpositions, doubled letters and wrong vowels."""
    consonants = regexp_replace(name, "[aeiouyà-æè-ïò-öù-ý]", "")
    return array_sort(array_distinct(split(consonants, "")))


def _has_discriminating_field(pattern: AgreementPattern) -> bool:
    """Check that at least two fields agree, including first name or birthdate, as households share the others."""
    first_name, _, birthdate, _ = pattern
    return bool(first_name or birthdate) and np.count_nonzero(pattern) >= 2


def count_agreement_patterns(keyed_df: DataFrame) -> np.ndarray:
    """Return the exact number of record pairs per agreement pattern, excluding pairs with the same id.

    The array has one axis per field, indexed by agreement level, with 0 for no agreement.
    """
    # Append the records of multi-record ids again, grouped by id and negated, to subtract same-id pairs.
    multi_record_df = KeySet(
        keyed_df.groupBy("id").count().filter(col("count") > 1).select("id")
    ).matching(keyed_df)
    base_df = keyed_df.withColumns({"sign": lit(1), "group": lit(0).cast("bigint")})
    records = base_df.union(
        multi_record_df.withColumns({"sign": lit(-1), "group": xxhash64("id")})
    )

    # Records that agree on a field share its weakest key, so one shuffle on that key covers all patterns
    # with the field. Only records with hot keys need to be shuffled once per pattern.
    pair_count_dfs, row_count = [], keyed_df.count()
    levels = {field: range(len(keys) + 1) for field, keys in FIELD_KEYS.items()}
    for field in _VARIED_FIELDS:
        key = FIELD_KEYS[field][0]
        match_levels = {**levels, field: levels[field][1:]}
        non_null_df = records.dropna(subset=key)
        hot_keys = HotKeys.find(keyed_df.dropna(subset=key), [key], row_count)
        num_partitions = (
            1
            + row_count * math.prod(map(len, match_levels.values())) // _GROUPS_PER_TASK
        )
        pair_count_dfs.append(
            _count_ordered_pairs(
                non_null_df.filter(~hot_keys.is_hot).repartition(num_partitions, key),
                match_levels,
                key,
            )
        )
        if hot_keys.sizes:
            pair_count_dfs.append(
                _count_ordered_pairs(non_null_df.filter(hot_keys.is_hot), match_levels)
            )
        levels[field] = range(1)
    ordered_pair_counts = union_all(
        [*pair_count_dfs, _count_ordered_pairs(records, levels)]
    )

    counts = np.zeros(_PATTERN_SHAPE, dtype=object)
    for sign, pattern, pair_count in ordered_pair_counts.collect():
        counts.flat[pattern] += sign * int(pair_count) // 2
    # Convert cumulative counts ("at least this level") to exact counts, one field at a time.
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return counts.astype(float)


def _count_ordered_pairs(
    records: DataFrame, levels: Mapping[str, range], *partition_columns: str
) -> DataFrame:
    """Count the ordered ``pairs`` that meet or exceed each ``pattern`` within ``levels``, grouped by ``sign``."""
    exploded_df = records.withColumn("pattern", lit(0))
    for field, keys in FIELD_KEYS.items():
        level_keys = array(
            *(keys[level - 1] if level else lit(0) for level in levels[field])
        )
        pattern = col("pattern") * (len(keys) + 1) + levels[field].start + col("choice")
        exploded_df = (
            exploded_df.select("*", posexplode(level_keys).alias("choice", "key"))
            .dropna(subset="key")
            .withColumns({"pattern": pattern, "group": xxhash64("group", "key")})
            .drop("choice", "key")
        )
    group_size = col("count").cast("decimal(18, 0)")
    group_counts = (
        exploded_df.groupBy(*partition_columns, "sign", "pattern", "group")
        .count()
        .filter(col("count") > 1)
    )
    return group_counts.groupBy("sign", "pattern").agg(
        F.sum(group_size * (group_size - 1)).alias("pairs")
    )


def estimate_match_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the match probability of each agreement pattern using EM.

    Pairs are modelled as a mixture of matches and non-matches, with fields conditionally independent
    within each class. Pairs that disagree on at most one field are initialised as matches.
    """
    num_agreeing_fields = np.count_nonzero(np.indices(counts.shape), axis=0)
    probabilities = (num_agreeing_fields >= counts.ndim - 1).astype(float)
    for _ in range(_EM_ITERATIONS):
        matches = _expected_counts(counts * probabilities)
        non_matches = _expected_counts(counts * (1 - probabilities))
        probabilities = matches / (matches + non_matches)
    return probabilities


def _expected_counts(counts: np.ndarray) -> np.ndarray:
    """Compute expected counts from the marginals, assuming independent fields and using additive smoothing."""
    axes = range(counts.ndim)
    marginals = [
        counts.sum(axis=tuple(other for other in axes if other != axis)) + 0.5
        for axis in axes
    ]
    return (counts.sum() + 1e-9) * reduce(
        np.multiply.outer, (marginal / marginal.sum() for marginal in marginals)
    )
