"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlake.operators.lookup import Lookup

# Sample size does not grow with the corpus, so a small fixed number of tasks is enough.
SAMPLE_TASKS = 16


def distinct_sample(df: DataFrame, limit: int, *group_columns: str) -> DataFrame:
    """Sample up to ``limit`` distinct rows, overall or per group if ``group_columns`` are given.

    Rows are hashed into ``limit`` buckets, and the minimum hash in each bucket is selected. This takes one
    aggregation over the hashes and a second scan to fetch the rows. Duplicate rows count once, and the
    result does not depend on partitioning.
    """
    hashed = df.withColumn("_draw", xxhash64(*df.columns))
    min_hashes = hashed.groupBy(*group_columns, pmod("_draw", lit(limit))).agg(
        F.min("_draw").alias("_draw")
    )
    sample_lookup = Lookup(min_hashes.select("_draw").coalesce(SAMPLE_TASKS))
    return (
        sample_lookup.join(hashed, ["_draw"], "left_semi")
        .select(*df.columns)
        .distinct()
    )
