"""Hot key detection and salted joins for skewed data.

Clinical data is inherently skewed: every unidentified walk-in is recorded under one placeholder patient.
The choice of hot keys only affects how work is distributed, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MIN_HOT_ROWS_SETTING = "spark.wardlake.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 50_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SPLITS = 4_096

# Expected sample count for a key at the threshold, which estimates its size to within about 10%.
_SAMPLES_AT_THRESHOLD = 100
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` that have more than ``task_rows`` rows.

    ``sizes`` maps each key's hash to its estimated row count. Hashing keeps patient ids out of query plans
    and logs, and lets null be treated like any other key.
    """

    columns: tuple[str, ...]
    sizes: Mapping[int, int]
    task_rows: int

    @classmethod
    def none(cls, *columns: str) -> HotKeys:
        """Return an empty instance for data known to have no hot keys, e.g. because the key is unique."""
        return cls(columns, {}, DEFAULT_MIN_HOT_ROWS)

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Detect hot keys by estimating row counts from a small sample of the key columns.

        A key is hot if it exceeds both ``spark.wardlake.skew.minHotRows`` and half of an average
        shuffle partition. The sampling job is skipped if ``row_count`` is given and does not exceed the former.
        """
        conf = df.sparkSession.conf
        min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        if row_count is not None and row_count <= min_hot_rows:
            return cls.none(*columns)

        fraction = min(1.0, _SAMPLES_AT_THRESHOLD / min_hot_rows)
        top_keys = (
            df.sample(fraction, seed=0)
            .select(xxhash64(*columns).alias("key"))
            .rollup("key")
            .agg((count("*") / fraction).cast("bigint").alias("size"))
            .filter(col("size") > min_hot_rows)
            .orderBy(desc("size"))
            .limit(MAX_HOT_KEYS + 1)
        )
        sizes = dict(top_keys.collect())
        total_rows = sizes.pop(None, 0)
        task_rows = max(
            min_hot_rows,
            total_rows // (2 * int(conf.get("spark.sql.shuffle.partitions"))),
        )
        return cls(
            tuple(columns),
            {key: size for key, size in sizes.items() if size > task_rows},
            task_rows,
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key."""
        return xxhash64(*self.columns).isin(list(self.sizes))

    def pieces(self, row_count: int) -> int:
        """Return the number of tasks to split ``row_count`` rows across."""
        return min(MAX_SPLITS, math.ceil(row_count / self.task_rows))


def salt(df: DataFrame, num_buckets: int, from_storage: bool = False) -> Column:
    """Return a salt in ``[0, num_buckets)`` that is deterministic across task retries after executor loss.

    The salt is derived from the partition id and row content, so exact duplicates in a partition share a salt.
    Set ``from_storage`` if the rows are read from storage with no shuffle in between, so their order is stable.
    The salt is then derived from row position, which also distributes duplicates and reads no columns.
    """
    hash_inputs = (
        [monotonically_increasing_id()]
        if from_storage
        else [spark_partition_id(), *df.columns]
    )
    return pmod(xxhash64(*hash_inputs), lit(num_buckets)).cast("int")


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join where both sides grow with the data, so that neither is collected on the driver.

    Spark estimates sizes from the compressed files, even across a checkpoint, and ignores growth from explode
    and collect functions. It can therefore estimate a gigabyte as a few megabytes and try to broadcast it.
    """
    return df.hint("merge")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    from_storage: bool = False,
) -> DataFrame:
    """Perform an equi-join, salting the hot keys of ``facts`` to distribute them across tasks.

    Only the ``lookup`` rows of hot keys are replicated, and without hot keys this is a plain join.
    Spark's built-in skew handling is not enough, as it skips joins in which one side is aggregated
    by the join key. ``hot`` may be computed from any cheaper DataFrame with similar key sizes, and
    ``from_storage`` applies to ``facts`` as described in :func:`salt`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    hot = hot or HotKeys.find(facts, on)
    if not hot.sizes:
        return facts.join(lookup, list(on), how)

    num_buckets = hot.pieces(max(hot.sizes.values()))
    salted_facts = facts.withColumn(
        _SALT_COLUMN,
        when(hot.is_hot, salt(facts, num_buckets, from_storage)).otherwise(0),
    )
    max_salt = when(hot.is_hot, num_buckets - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), max_salt))
    )
    return salted_facts.join(replicated_lookup, [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
