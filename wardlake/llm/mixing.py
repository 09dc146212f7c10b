"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Each document is assigned a sampling rate, its expected number of copies. Among all capped rates that meet
every source's target word count, those closest in relative entropy to one copy per document are
``min(cap, exp(tilt * words))``, with one exponential tilt parameter per source. The tilts minimise the convex
dual, whose gradient is each source's expected word count minus its target. They are solved with Newton's
method, using one aggregation per iteration for all sources. Systematic rounding then converts the rates to
integer copy counts.

A rate depends only on source and length, so all iterations run on document counts instead of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.errors import LakeError
from wardlake.llm.columns import array_literal, create_literal_df, unique_column_name
from wardlake.operators.frames import make_struct
from wardlake.session import (
    NARROW_ROWS_PER_TASK,
    materialize_narrow,
    coalesce_for_row_count,
)

# Per-source weights, totals and tilts are held on the driver and sent to every task.
MAX_SOURCES = 100_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents with the same source and length are ranked within this many hash buckets to avoid skew.
_NUM_BUCKETS = 4_096
_WORDS_PER_TASK = 2_000_000
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100
# With this tilt, the rate underflows to zero for any non-empty document.
_MIN_TILT = -1_000.0

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. :func:`allocate_budget` splits ``scale`` times the total word count according to ``weights``."""

    weights: Mapping[Source, float]
    scale: float = 1.0
    max_copies: int = 2
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if (
            len(self.weights) > MAX_SOURCES
            or min([self.scale, *self.weights.values()]) < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                f"a mix needs at most {MAX_SOURCES} weights, nothing negative, and a cap of 1 or more"
            )


def list_sources(documents: DataFrame, source_column: str = "source") -> list[Source]:
    """Return the distinct sources in code point order, nulls last. Raise if there are more than ``MAX_SOURCES``."""
    sources_df = documents.select(
        col(source_column).cast("string").alias("source")
    ).distinct()
    sources = [
        row.source
        for row in sources_df.orderBy(asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .collect()
    ]
    if len(sources) > MAX_SOURCES:
        raise LakeError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return sources


def allocate_budget(
    sizes: list[int], weights: list[float], budget: float, max_copies: int
) -> list[float]:
    """Split ``budget`` by weight, capping each share at ``max_copies`` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    weighted_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        weighted_indices, key=lambda index: sizes[index] / weights[index]
    ):
        share = budget * weights[index] / max(remaining_weight, weights[index])
        targets[index] = float(min(share, max_copies * sizes[index]))
        budget = budget - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``size`` in words, ``rate`` and ``copies``, and its source's ``source_size`` and ``target``.

    A source's sampled word count is within half its longest document of the target, and results are
    deterministic regardless of partitioning. Null is treated as a regular source. Sources without a weight
    are grouped into one zero-weight source and get no copies. Null and empty texts have size 0 and get one
    copy if their source has a positive weight. Duplicate rows and rows with a null id each count as a
    document. Existing columns with the output names are overwritten. The input is counted and scanned
    twice, so pass a materialised DataFrame.
    """
    plan_column = unique_column_name(documents, "plan")
    planned = _with_mix_plan(documents, config, plan_column)
    return planned.withColumns(
        {
            field: col(plan_column)[field]
            for field in planned.schema[plan_column].dataType.names
        }
    ).drop(plan_column)


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, leaving the columns unchanged."""
    plan_column = unique_column_name(documents, "plan")
    copies = explode(array_repeat(lit(0), col(plan_column)["copies"]))
    return (
        _with_mix_plan(documents, config, plan_column)
        .withColumn(plan_column, copies)
        .drop(plan_column)
    )


def _with_mix_plan(documents: DataFrame, config: MixConfig, name: str) -> DataFrame:
    """Add each row's sampling plan as the struct column ``name``."""
    bucket_column = unique_column_name(documents, "lane")
    hash_column = unique_column_name(documents, "draw")
    max_copies = config.max_copies
    # Hash before the shuffle, so Spark can prune the text column unless the caller selects it.
    bucketed = _assign_buckets(
        documents.withColumn(
            hash_column, xxhash64(config.id_column, config.text_column)
        ),
        config,
        col(hash_column),
        bucket_column,
    )
    bucket_counts = bucketed.groupBy(col(bucket_column).alias("key")).agg(
        count("*").alias("documents")
    )
    row_count = documents.count()
    bucket_counts = materialize_narrow(coalesce_for_row_count(bucket_counts, row_count))
    strata = materialize_narrow(
        bucket_counts.groupBy("key.source", "key.size").agg(
            F.sum("documents").alias("documents")
        )
    )

    # Sources are indexed by their position in the weights mapping, with one extra index for all unlisted sources.
    weights = [*config.weights.values(), 0.0]
    words_by_source = dict(
        strata.groupBy("source").agg(F.sum(col("size") * col("documents"))).collect()
    )
    sizes = [words_by_source.get(index, 0) for index in range(len(weights))]
    targets = allocate_budget(sizes, weights, config.scale * sum(sizes), max_copies)
    tilts = _solve_dual(strata, sizes, targets, max_copies)
    rate = when(
        array_literal(weights, "array<double>")[col("source")] > 0,
        _sampling_rate(tilts, max_copies),
    ).otherwise(0.0)

    bucket_offsets = _compute_bucket_offsets(
        bucket_counts, strata.withColumn("rate", rate)
    ).toDF(bucket_column, name)
    offset = col(name)
    source = col(bucket_column)["source"]
    rank = offset["documents_before"] + row_number().over(
        Window.partitionBy(bucket_column).orderBy(hash_column)
    )
    plan = make_struct(
        size=col(bucket_column)["size"],
        source_size=array_literal(sizes, "array<bigint>")[source],
        target=array_literal(targets, "array<double>")[source],
        rate=offset["rate"],
        copies=least(
            _copy_count(offset["rate"], offset["carried"], rank), lit(max_copies)
        ).cast("int"),
    )
    # The join and the window use the same key, so the rows are shuffled only once.
    planned = (
        bucketed.join(bucket_offsets, bucket_column, "left")
        .withColumn(name, plan)
        .drop(bucket_column, hash_column)
    )
    return planned.coalesce(
        1 + row_count // NARROW_ROWS_PER_TASK + sum(sizes) // _WORDS_PER_TASK
    )


def _assign_buckets(
    documents: DataFrame, config: MixConfig, row_hash: Column, name: str
) -> DataFrame:
    """Add the struct column ``name`` with each row's ``source`` index, ``size`` and hash bucket (``lane``)."""
    source_rows = [
        {"source": source, "number": index}
        for index, source in enumerate(config.weights)
    ]
    source_lookup = create_literal_df(
        documents.sparkSession, source_rows, "source string, number int"
    )
    join_condition = (
        col(config.source_column).cast("string").eqNullSafe(col(name)["source"])
    )
    bucket_key = make_struct(
        source=coalesce(col(name)["number"], lit(len(source_rows))),
        size=zeroifnull(
            regexp_count(col(config.text_column).cast("string"), lit(WORD_PATTERN))
        ).cast("bigint"),
        lane=pmod(row_hash, lit(_NUM_BUCKETS)),
    )
    indexed = documents.join(
        broadcast(source_lookup.select(struct("*").alias(name))), join_condition, "left"
    )
    return indexed.withColumn(name, bucket_key)


def _sampling_rate(tilts: list[float], max_copies: int) -> Column:
    exponent = array_literal(tilts, "array<double>")[col("source")] * col("size")
    return when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        exp(exponent)
    )


@dataclass
class _BoundedNewtonSolver:
    """Newton solver for one source's tilt that falls back to bisection if a step leaves the root's bracket."""

    target: float
    low: float
    high: float
    tilt: float = 0.0

    def step(self, expected_words: float, slope: float) -> bool:
        """Update the tilt from the current ``expected_words`` and its derivative ``slope``. Return False if converged."""
        if abs(expected_words - self.target) <= _TOLERANCE * self.target:
            return False
        self.low, self.high = (
            (self.tilt, self.high)
            if expected_words < self.target
            else (self.low, self.tilt)
        )
        # Take the step on the log of the word count, where it is exact for equal-length documents.
        newton_tilt = (
            self.tilt + math.log(self.target / expected_words) * expected_words / slope
            if slope
            else math.inf
        )
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def _solve_dual(
    strata: DataFrame, sizes: list[int], targets: list[float], max_copies: int
) -> list[float]:
    """Solve for each source's tilt. Sources are disjoint, so the Hessian is diagonal."""
    max_tilt = math.log(max_copies)
    tilts = [max_tilt if target else _MIN_TILT for target in targets]
    active_solvers = {
        index: _BoundedNewtonSolver(
            target, min(0.0, math.log(target / size)) - 1, max_tilt
        )
        for index, (size, target) in enumerate(zip(sizes, targets, strict=True))
        if 0 < target < max_copies * size
    }
    for _ in range(_MAX_ITERATIONS):
        if not active_solvers:
            return tilts
        for index, solver in active_solvers.items():
            tilts[index] = solver.tilt
        expected_words = (
            col("documents") * col("size") * _sampling_rate(tilts, max_copies)
        )
        is_uncapped = (
            array_literal(tilts, "array<double>")[col("source")] * col("size")
            <= max_tilt
        )
        derivative = when(is_uncapped, expected_words * col("size"))
        source_totals = strata.groupBy("source").agg(
            F.sum(expected_words).alias("words"), F.sum(derivative).alias("slope")
        )
        active_solvers = {
            index: active_solvers[index]
            for index, total, slope in source_totals.collect()
            if index in active_solvers and active_solvers[index].step(total, slope)
        }
    raise LakeError(
        f"the rates did not meet their targets within {_MAX_ITERATIONS} steps"
    )


def _compute_bucket_offsets(bucket_counts: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each bucket's ``rate`` and its starting offsets for systematic rounding.

    ``carried`` sums the fractional rates of the source's longer documents, and ``documents_before`` counts
    the documents in the stratum's earlier buckets. The first window processes one row per source and length,
    and the second one row per bucket.
    """
    size_window = (
        Window.partitionBy("source")
        .orderBy(desc("size"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy("source", "size")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fraction_offset = zeroifnull(
        F.sum(col("documents") * (col("rate") % 1)).over(size_window)
    )
    rates = strata.select("source", "size", "rate", fraction_offset.alias("carried"))
    offset = struct(
        "rate",
        "carried",
        zeroifnull(F.sum("documents").over(bucket_window)).alias("documents_before"),
    )
    return (
        bucket_counts.select("key", "key.*", "documents")
        .join(rates, ["source", "size"])
        .select("key", offset)
    )


def _copy_count(rate: Column, fraction_offset: Column, rank: Column) -> Column:
    """Return the floor of the rate, plus one where the rounded cumulative sum of fractional rates increases."""

    def rounded_cumsum(document_count: Column) -> Column:
        # The last digits of a tilt depend on floating-point summation order. An irrational offset stops that
        # noise from breaking rounding ties, which rates such as 0.5 would otherwise produce.
        return floor(
            fraction_offset + document_count * (rate % 1) + 0.5 + math.pi * 1e-6
        )

    return floor(rate) + rounded_cumsum(rank) - rounded_cumsum(rank - 1)
