"""Disclosure control: measuring and reducing the re-identification risk of a released table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.numbers import checksum, round_down
from wardlake.functions.text import normalize_text, null_to_empty
from wardlake.operators.frames import (
    alias_columns,
    make_struct,
    top_n_per_group,
    union_all,
)
from wardlake.operators.key_set import KeySet
from wardlake.operators.lookup import Lookup
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.schemas import QUASI_IDENTIFIERS
from wardlake.session import materialize, materialize_with_metrics

# Limits join fan-out: if more source patients than this share a value, they are never joined to each released id.
MAX_RARE_HOLDERS = 20
_LINK = ["link_kind", "value"]
_SUBJECT = ["release_id", "link_kind"]

SUPPRESSED_LEVEL = 5
_WIDE_BUCKET_LEVEL = 2
_WIDE_BUCKET_YEARS = 20

# The lowest generalisation level at which each attribute is suppressed.
_SUPPRESSION_LEVEL_BY_COLUMN = {
    "zip": 1,
    "race": 3,
    "ethnicity": 3,
    "state": 4,
    "gender": SUPPRESSED_LEVEL,
    "birth_year_bucket": SUPPRESSED_LEVEL,
}


def count_equivalence_classes_by_size(release: DataFrame) -> DataFrame:
    """Count the equivalence classes of each size. The smallest size is the release's k-anonymity."""
    size_counts = (
        release.groupBy(*QUASI_IDENTIFIERS)
        .agg(F.count("*").alias("class_size"))
        .groupBy("class_size")
        .agg(F.count("*").alias("classes"), F.sum("class_size").alias("patient_rows"))
    )
    # n rows have fewer than sqrt(2n) distinct class sizes, so an unpartitioned window is safe.
    running_window = Window.orderBy("class_size")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("patient_rows")
    return size_counts.withColumn(
        "cumulative_share", row_count.over(running_window) / row_count.over(full_window)
    )


def k_anonymize(release: DataFrame, k: int = 5) -> DataFrame:
    """Generalise each row to the lowest level at which its equivalence class has at least ``k`` rows.

    Rows assigned to a lower level do not count towards ``k``. Levels are computed only for classes with
    fewer than ``k`` rows, whose number shrinks at each level. The rows themselves are joined once, at the end.
    """
    quasi_ids = col("description")
    size = col("size")
    rows = release.select("id", struct(*QUASI_IDENTIFIERS).alias("description"))
    small_classes = materialize(
        rows.groupBy("description").agg(F.count("*").alias("size")).filter(size < k)
    )

    # Any k member classes prove that a group is large enough. A group that is still too small therefore has
    # fewer than k classes, so collecting them into an array is safe.
    unresolved = small_classes.withColumn("classes", array(quasi_ids))
    level_dfs = [small_classes.select(quasi_ids, lit(1).alias("level_no"))]
    for level in range(1, SUPPRESSED_LEVEL):
        generalized = unresolved.withColumn(
            "description", _generalize_to_level(quasi_ids, lit(level))
        )
        unresolved = (
            top_n_per_group(generalized, "description", [size], k, "place")
            .groupBy("description")
            .agg(
                F.sum(size).alias("size"),
                flatten(collect_list("classes")).alias("classes"),
            )
            .filter(size < k)
        )
        level_dfs.append(
            unresolved.select(
                explode("classes").alias("description"),
                lit(level + 1).alias("level_no"),
            )
        )

    levels = (
        union_all(level_dfs)
        .groupBy("description")
        .agg(F.max("level_no").alias("level_no"))
    )
    return (
        salted_join(rows, levels, ["description"], "left")
        .fillna(0, "level_no")
        .withColumn("description", _generalize_to_level(quasi_ids, col("level_no")))
        .select("id", "level_no", "description.*")
    )


def _generalize_to_level(quasi_ids: Column, level: Column) -> Column:
    values = {name: quasi_ids[name] for name in QUASI_IDENTIFIERS}
    bucket = values["birth_year_bucket"]
    wide_bucket = round_down(bucket, _WIDE_BUCKET_YEARS)
    values["birth_year_bucket"] = when(
        level >= _WIDE_BUCKET_LEVEL, wide_bucket
    ).otherwise(bucket)
    return make_struct(
        **{
            name: when(level < _SUPPRESSION_LEVEL_BY_COLUMN[name], value)
            for name, value in values.items()
        }
    )


def count_links_to_source(release: DataFrame, patients: DataFrame) -> DataFrame:
    """Count the source patients that each released id links to by id, driver's licence or address.

    A value may be heavily skewed on both sides, so an id with a single value just takes that value's patient
    count. An id with multiple values is joined to source patients only on its rare values. Matches on its
    common values are counted once for all ids that share the same set of common values.
    """
    source_values = _extract_link_values(patients).withColumnRenamed("id", "source_id")
    release_values = _extract_link_values(release).withColumnRenamed("id", "release_id")
    value_counts = source_values.groupBy(*_LINK).agg(
        count_distinct("source_id").alias("holders")
    )
    links, metrics = materialize_with_metrics(
        salted_join(release_values, value_counts, _LINK).distinct()
    )
    is_common = col("holders") > MAX_RARE_HOLDERS
    common_set_hash = struct(
        *(checksum(when(is_common, xxhash64(lit(seed), *_LINK))) for seed in range(2))
    )
    subjects = materialize(
        links.groupBy(*_SUBJECT).agg(
            F.max(struct("holders", "value")).alias("widest"),
            F.count("*").alias("values"),
            common_set_hash.cast("string").alias("common_set"),
        )
    )

    multi_valued = materialize(
        Lookup(subjects.filter(col("values") > 1)).join(links, _SUBJECT)
    )
    linked_sources, metrics = materialize_with_metrics(
        KeySet(multi_valued.select(*_LINK)).matching(source_values).distinct()
    )
    hot_keys = HotKeys.find(linked_sources, _LINK, metrics["rows"])

    def find_additional_matches(values: DataFrame, *by: str) -> DataFrame:
        """Return, per group, the source patients that match these values but not the group's most common one."""
        other_values = (
            values.filter(col("value") != col("widest.value"))
            .select(*by, *_LINK, "widest")
            .distinct()
        )
        matches = salted_join(
            linked_sources, other_values, _LINK, hot=hot_keys, from_storage=True
        )
        candidates = matches.select(
            *by, "link_kind", "source_id", "widest.value"
        ).distinct()
        return candidates.join(linked_sources, [*_LINK, "source_id"], "left_anti")

    common_matches = find_additional_matches(
        multi_valued.filter(is_common), "common_set"
    )
    rare_matches = find_additional_matches(
        multi_valued.filter(~is_common), "common_set", "release_id"
    )
    rare_only_matches = rare_matches.join(
        common_matches, ["common_set", "source_id"], "left_anti"
    )
    match_counts = Lookup(
        common_matches.groupBy("common_set").agg(F.count("*").alias("by_set"))
    ).join(
        subjects.join(
            rare_only_matches.groupBy(*_SUBJECT).agg(F.count("*").alias("by_id")),
            _SUBJECT,
            "left",
        ),
        ["common_set"],
        "left",
    )
    patient_count = col("widest.holders") + zeroifnull("by_set") + zeroifnull("by_id")
    is_identified = patient_count == 1
    return match_counts.select(
        *_SUBJECT,
        patient_count.alias("source_patients"),
        is_identified.alias("identified"),
    )


def _extract_link_values(rows: DataFrame) -> DataFrame:
    """Return each id's normalised values by ``link_kind``. Values are arrays because an address includes its city."""
    columns_by_kind = {
        "id": ["id"],
        "drivers": ["drivers"],
        "address": ["address", "city"],
    }
    links = [
        make_struct(
            link_kind=lit(kind),
            value=array(*(null_to_empty(normalize_text(name)) for name in columns)),
        )
        for kind, columns in columns_by_kind.items()
    ]
    values = rows.filter(col("id").isNotNull()).select("id", inline(array(*links)))
    return values.filter(~array_contains("value", ""))


def measure_diagnosis_disclosure(
    patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return the most common diagnosis in each equivalence class of generalised patients.

    A large class prevents identity disclosure, but not attribute disclosure if its members share a diagnosis.
    ``top_share`` is the probability that a patient known to be in the class has the diagnosis ``top_code``.
    """
    members = (
        patients.dropna(subset="id")
        .groupBy(col("id").alias("patient"))
        .agg(F.min(struct(*QUASI_IDENTIFIERS)).alias("description"))
    )
    # Each member is also counted once with a null code, which gives the class size.
    diagnoses = (
        conditions.select("patient", "code")
        .dropna()
        .distinct()
        .join(members, "patient")
    )
    counts = union_all([diagnoses, members]).groupBy("description", "code").count()

    code, count = col("code"), col("count")
    class_size = F.max(when(code.isNull(), count))
    top_diagnosis = F.min(when(code.isNotNull(), struct(-count, code, count)))
    aggs = {
        "patients": class_size,
        "diagnoses": F.count(code),
        "top_code": top_diagnosis["code"],
        "top_share": zeroifnull(top_diagnosis["count"]) / class_size,
    }
    return (
        counts.groupBy("description")
        .agg(*alias_columns(aggs))
        .select("description.*", *aggs)
    )


def find_recoverable_cells(
    subtotals: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the suppressed cells that can be recovered by a single differencing step, with their measures.

    A cell is recoverable if it is the only suppressed component of a published total. ``ways`` counts those
    totals. ``subtotals`` must have a ``suppressed`` flag and a ``level_no`` bitmask of the rolled-up dimensions.
    """
    level = col("level_no")
    is_suppressed = col("suppressed")
    is_total = col("is_total")
    rollups = []
    for index, split_by in enumerate(dimensions):
        bit = 1 << (len(dimensions) - 1 - index)
        other_dimensions = array(
            *(col(name).cast("string") for name in dimensions if name != split_by)
        )
        total_key = make_struct(
            split_by=lit(split_by),
            level_no=level.bitwiseOR(bit),
            others=other_dimensions,
        )
        rollups.append(
            make_struct(total=total_key, is_total=level.bitwiseAND(bit) != 0)
        )

    residuals = {
        name: F.sum(when(is_total, col(name)).otherwise(-col(name)))
        for name in measures
    }
    return (
        subtotals.select("*", inline(array(*rollups)))
        .groupBy("total")
        .agg(
            count_if(is_suppressed).alias("hidden"),
            F.min(when(is_suppressed & ~is_total, struct(level, *dimensions))).alias(
                "cell"
            ),
            *alias_columns(residuals),
        )
        .filter((col("hidden") == 1) & col("cell").isNotNull())
        .groupBy("cell", *measures)
        .agg(F.count("*").alias("ways"))
        .select("cell.*", *measures, "ways")
    )
