"""Cross-row and cross-table integrity checks: foreign key violations, duplicate keys and invalid dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, zeroifnull

from wardlake.functions.dates import utc_date
from wardlake.functions.numbers import sum_where
from wardlake.functions.parsing import read_date, read_number
from wardlake.functions.text import concat_matching_names
from wardlake.operators.encounters import with_parsed_timestamps
from wardlake.operators.frames import aggregate_to_rows, make_struct, union_all
from wardlake.operators.key_set import KeySet
from wardlake.operators.skew import HotKeys, salted_join


def prepare_encounters_for_checks(
    encounters: DataFrame, patients: DataFrame, from_storage: bool = False
) -> DataFrame:
    """Parse encounters and add ``start_date`` and the patient's earliest ``born_on`` and latest ``died_on``.

    Set ``from_storage`` if the encounters come directly from storage, so that only the columns used by
    the checks are read.
    """
    patient_dates = patients.groupBy(col("id").alias("patient")).agg(
        F.min(read_date("birthdate")).alias("born_on"),
        F.max(read_date("deathdate")).alias("died_on"),
    )
    parsed = with_parsed_timestamps(encounters).withColumns(
        {name: read_number(name) for name in ("total_claim_cost", "payer_coverage")}
    )
    joined = salted_join(
        parsed,
        patient_dates,
        ["patient"],
        "left",
        HotKeys.find(encounters, ["patient"]),
        from_storage,
    )
    return joined.withColumn("start_date", utc_date("start"))


def count_foreign_key_violations(
    parent_df: DataFrame,
    child_tables: Mapping[str, DataFrame],
    foreign_key: str,
    owner: str | None = None,
) -> DataFrame:
    """For each child table, count the rows whose ``foreign_key`` is null or not an ``id`` in ``parent_df``.

    If ``owner`` names a column on both sides, ``mismatch_rows`` counts the rows whose key exists in the
    parent table but never with the same owner. Parents and children are aggregated together, so each
    table is read once and neither duplicate parents nor a hot key can cause row fan-out.
    """
    owner_columns = [owner] if owner else []
    tagged_dfs = [parent_df.select(col("id").alias("key"), *owner_columns)] + [
        rows.select(
            col(foreign_key).alias("key"), *owner_columns, lit(name).alias("child")
        )
        for name, rows in child_tables.items()
    ]
    counts = (
        union_all(tagged_dfs)
        .groupBy("key", *owner_columns)
        .agg(
            bool_or(col("child").isNull()).alias("has_parent"),
            *(count_if(col("child") == name).alias(name) for name in child_tables),
        )
    )
    has_parent = col("has_parent")
    has_key = col("key").isNotNull()
    if owner:
        is_owner_mismatch = ~has_parent & col(owner).isNotNull()
        counts = counts.groupBy("key").agg(
            bool_or(has_parent).alias("has_parent"),
            *(F.sum(name).alias(name) for name in child_tables),
            *(
                sum_where(is_owner_mismatch, col(name)).alias(f"{name}_strangers")
                for name in child_tables
            ),
        )

    def build_report_row(name: str) -> Column:
        row_count = col(name)
        mismatches = (
            sum_where(has_key & has_parent, col(f"{name}_strangers"))
            if owner
            else lit(None)
        )
        return make_struct(
            table_name=lit(name),
            column_name=lit(foreign_key),
            child_rows=zeroifnull(F.sum(row_count)),
            null_rows=sum_where(~has_key, row_count),
            orphan_rows=sum_where(has_key & ~has_parent, row_count),
            orphan_keys=count_if(has_key & ~has_parent & (row_count > 0)),
            mismatch_rows=mismatches.cast("bigint"),
        )

    return aggregate_to_rows(counts, [build_report_row(name) for name in child_tables])


def repeated_keys(
    rows: DataFrame, key: str = "id", ignore: Sequence[str] = ()
) -> DataFrame:
    """Return each duplicate ``key`` with its ``copies``, distinct ``versions`` and ``differing_columns``.

    Keys are counted first so that full rows are compared only for duplicate keys.
    """
    compared_columns = [
        name for name in rows.columns if name != key and name not in ignore
    ]
    duplicate_keys = KeySet(
        rows.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    # Wrap values in a struct so that ``min`` and ``max`` do not skip nulls.
    differs = {
        name: expr(f"min(struct(`{name}`)) != max(struct(`{name}`))")
        for name in compared_columns
    }
    return (
        duplicate_keys.matching(rows)
        .groupBy(key, *compared_columns)
        .agg(count("*").alias("copies"))
        .groupBy(key)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_matching_names(differs).alias("differing_columns"),
        )
    )


def count_daily_invalid_encounters(
    encounters: DataFrame, valid_percent_threshold: int = 99
) -> DataFrame:
    """Count invalid encounters per load date. Supports streaming DataFrames.

    ``alert`` is set when the percentage of valid rows is at or below ``valid_percent_threshold``.
    """
    violations = {
        "missing_keys": col("id").isNull() | col("patient").isNull(),
        "bad_starts": col("start").isNull(),
        "reversed_stays": col("stop") < col("start"),
    }
    violations["bad_rows"] = (
        violations["missing_keys"]
        | violations["bad_starts"]
        | violations["reversed_stays"]
    )
    valid_count = col("row_count") - col("bad_rows")
    return (
        with_parsed_timestamps(encounters)
        .groupBy("loaded_on")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn(
            "alert", 100 * valid_count <= valid_percent_threshold * col("row_count")
        )
    )
