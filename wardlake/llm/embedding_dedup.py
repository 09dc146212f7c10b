"""Near-duplicate detection for embeddings, using an exact range join partitioned by pivot.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, the radius. Each vector
is assigned to its home cell, the Voronoi cell of its nearest pivot. If two vectors in different cells are
within the radius, the triangle inequality puts one of them within half the radius of the cell boundary.
Each vector is therefore replicated to every cell whose boundary is that close, and cells are joined
independently.

Vectors within half the radius of their pivot form the cell's core. By the same inequality they all match
each other, so they are counted instead of compared, and a large group of near duplicates takes linear time.
Large cells are split into tiles of bounded size. Each tile is multiplied in small batches, which allows
large tiles and keeps replication low. The join is exact for any choice of pivots; the speedup depends on
how clustered the vectors are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.llm.arrays import union_components, normalize_rows
from wardlake.llm.components import propagate_min_label
from wardlake.operators.lookup import Lookup
from wardlake.operators.skew import HotKeys
from wardlake.session import materialize, materialize_with_metrics

MAX_PIVOT_BYTES = 16 * 1024 * 1024
MAX_STRIP_BYTES = 32 * 1024 * 1024

_CORE, _RIM, _VISITOR = _ROLES = range(3)
_CELL_KEYS = ["block", "dimensions", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
# Floating-point tolerance for the geometric bounds. Always errs toward comparing more pairs.
_TOLERANCE = 1e-7
_COSINES_PER_STEP = 1 << 21


def find_embedding_groups(
    embeddings: DataFrame,
    min_cosine: float,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_column: str | None = None,
    vectors_per_pivot: int = 2_048,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Group vectors with a cosine similarity of at least ``min_cosine``, optionally blocking on ``block_column``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).

    A vector has no matches if its blocking key is null, or if it is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows match each
    other and are all returned. Rows with a null id are matched, but never supply the component id. Other
    columns are not read. ``vectors_per_pivot`` and ``tile_rows`` affect only performance.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    block = col(block_column) if block_column else lit(0)
    df = embeddings.select(
        col(id_column).alias("id"),
        block.alias("block"),
        col(vector_column).alias("vector"),
    )
    valid_df = df.filter(_is_valid_embedding())

    # Deduplicate exact copies before the shuffle. Materialize so that the generated node ids stay stable.
    points, metrics = materialize_with_metrics(
        valid_df.groupBy("block", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumns(
            {
                "first": col("id"),
                "node": monotonically_increasing_id(),
                "dimensions": size("vector"),
            }
        ),
        longest=F.max("dimensions"),
    )
    radius = math.sqrt(2 - 2 * min_cosine)
    max_pivots = min(
        metrics["rows"] // vectors_per_pivot,
        MAX_PIVOT_BYTES // (8 * (metrics["longest"] or 1)),
    )
    pivots = embeddings.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, max_pivots, radius)
    )
    matches = materialize(
        _join_cells(_assign_cells(points, pivots, radius), min_cosine, tile_rows)
    )

    nodes = propagate_min_label(points, matches.selectExpr("node AS a", "root AS b"))
    degrees = Lookup(matches.groupBy("node").agg(F.sum("links").alias("links")))
    results = degrees.join(nodes, ["node"], "left", HotKeys.none("node"))
    grouped_df = _expand_results_to_rows(
        results.withColumn("n_links", zeroifnull("links") + col("copies") - 1), valid_df
    )
    invalid_df = df.filter(~_is_valid_embedding()).select(
        "id", lit(0).cast("bigint"), "id"
    )
    return grouped_df.union(invalid_df).select(
        col("id").alias(id_column),
        "n_links",
        col("first").alias("component_id"),
        col("id").eqNullSafe(col("first")).alias("kept"),
    )


def _expand_results_to_rows(results: DataFrame, rows: DataFrame) -> DataFrame:
    """Map the results for deduplicated points back to the input rows. Only points with duplicates need a join."""
    is_unique = col("copies") == 1
    duplicates = Lookup(
        results.filter(~is_unique).select("block", "vector", "n_links", "first")
    )
    columns = "id", "n_links", "first"
    return (
        results.filter(is_unique)
        .select(*columns)
        .union(duplicates.join(rows, ["block", "vector"]).select(*columns))
    )


def _is_valid_embedding() -> Column:
    finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return coalesce(
        col("block").isNotNull() & finite & exists("vector", lambda value: value != 0),
        lit(False),
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to L2-normalized float64 rows. Scaling first avoids overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _group_comparable_vectors(
    blocks: pa.Array, vectors: pa.Array
) -> Iterator[tuple[tuple[int, int], list[int]]]:
    """Group vector indices by block hash and dimension. Only vectors in the same group are comparable."""
    indices = defaultdict(list)
    for index, group_key in enumerate(
        zip(blocks.to_pylist(), vectors.value_lengths().to_pylist(), strict=True)
    ):
        indices[group_key].append(index)
    return iter(indices.items())


def _choose_pivots(
    points: DataFrame, max_pivots: int, radius: float
) -> dict[tuple[int, int], np.ndarray]:
    """Sample pivots by hash, in proportion to block size. A block with no pivots is a single cell."""
    sample = (
        points.orderBy(xxhash64("block", "vector"))
        .limit(max_pivots)
        .select(xxhash64("block"), "vector")
        .toArrow()
    )
    blocks, vectors = (column.combine_chunks() for column in sample.columns)
    pivots = {}
    for group_key, indices in _group_comparable_vectors(blocks, vectors):
        candidates = _normalize_vectors(vectors.take(indices))
        # Nearby pivots would split a group of near duplicates into cells that all replicate to each other.
        keep_mask = np.ones(len(candidates), bool)
        for i, candidate in enumerate(candidates):
            if keep_mask[i]:
                keep_mask[i + 1 :] &= (
                    2 - 2 * (candidates[i + 1 :] @ candidate) > radius**2 + _TOLERANCE
                )
        pivots[group_key] = candidates[keep_mask]
    return pivots


def _assign_cells(points: DataFrame, pivots: Broadcast, radius: float) -> DataFrame:
    """Add each point's ``home`` cell, its ``in_core`` flag, and the cells it is replicated to (``visits``)."""
    result_type = pa.struct(
        {"home": pa.int32(), "in_core": pa.bool_(), "visits": pa.list_(pa.int32())}
    )

    def assign_batch(blocks: pa.Array, vectors: pa.Array) -> pa.Array:
        assignments = [(0, False, [])] * len(blocks)
        for group_key, indices in _group_comparable_vectors(blocks, vectors):
            if (group_pivots := pivots.value.get(group_key)) is not None:
                for chunk in np.array_split(indices, math.ceil(len(indices) / 128)):
                    chunk_assignments = _compute_cell_assignments(
                        _normalize_vectors(vectors.take(chunk)), group_pivots, radius
                    )
                    for index, assignment in zip(chunk, chunk_assignments, strict=True):
                        assignments[index] = assignment
        return pa.array(assignments, result_type)

    assignment = arrow_udf(
        assign_batch, "home int, in_core boolean, visits array<int>"
    )(xxhash64("block"), "vector")
    return materialize(
        points.drop("id", "first").select("*", inline(array(assignment)))
    )


def _compute_cell_assignments(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[tuple[int, bool, list[int]]]:
    cosines = vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    max_cosines = cosines.max(axis=1)
    # The distance to a cell boundary is the difference in cosines divided by the distance between the two pivots.
    pivot_distances = np.sqrt(np.maximum(0, 2 - 2 * (pivots[home_cells] @ pivots.T)))
    near_boundary = (
        max_cosines[:, None] - cosines <= pivot_distances * radius / 2 + _TOLERANCE
    )
    near_boundary[np.arange(len(vectors)), home_cells] = False
    in_core = 2 - 2 * max_cosines < (radius / 2) ** 2 - _TOLERANCE
    return zip(
        home_cells.tolist(),
        in_core.tolist(),
        (np.flatnonzero(row).tolist() for row in near_boundary),
        strict=True,
    )


def _join_cells(assigned_df: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Self-join each cell, returning ``node``, a partial match count (``links``) and a connected ``root`` node."""
    home_role = when(col("in_core"), _CORE).otherwise(_RIM)
    members = assigned_df.withColumn(
        "cell", explode(array_prepend("visits", col("home")))
    ).withColumn(
        "role", when(col("cell") == col("home"), home_role).otherwise(_VISITOR)
    )
    is_core = col("role") == _CORE
    strip_rows = least(lit(tile_rows), ceil(MAX_STRIP_BYTES / 8 / col("dimensions")))
    cell_stats = Lookup(
        members.groupBy(*_CELL_KEYS)
        .agg(
            array(
                *(ceil(count_if(col("role") == role) / strip_rows) for role in _ROLES)
            ).alias("strips"),
            (count("*") > strip_rows).alias("is_large"),
            F.min(when(is_core, col("node"))).alias("core_root"),
            F.sum(when(is_core, col("copies"))).alias("core_copies"),
        )
        .filter(col("is_large") | col("core_root").isNotNull())
    )
    members = cell_stats.join(members, _CELL_KEYS, "left")
    core_matches = members.filter(is_core).selectExpr(
        "node", "core_copies - copies AS links", "core_root AS root"
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    replica_cells = when(col("role") != _VISITOR, col("visits")).alias("visits")
    tiles = _in_tiles(members).select(
        *_TILE_KEYS, "strip", "role", "home", replica_cells, "node", "copies", "vector"
    )
    return (
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(join_tile, "node bigint, links bigint, root bigint")
        .union(core_matches)
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition large cells into strips per role, and replicate each strip to its tiles (``low``, ``high``).

    Strips are ordered by role: core, rim (other vectors in their home cell), then visitor (replicas from
    other cells). No tile pairs two core strips or two visitor strips. A small cell is a single strip and tile.
    """
    n_core, n_rim, n_replica = (col("strips")[role] for role in _ROLES)

    def select_by_role(*values: Column) -> Column:
        return when(col("is_large"), array(*values)[col("role")]).otherwise(0)

    zero = lit(0)
    n_home = n_core + n_rim
    n_total = n_core + n_rim + n_replica
    n_strips = greatest(select_by_role(n_core, n_rim, n_replica), lit(1))
    bucketed_df = members.withColumn(
        "strip", select_by_role(zero, n_core, n_home) + pmod(xxhash64("node"), n_strips)
    )
    first = select_by_role(n_core, zero, zero)
    last = select_by_role(n_total - 1, n_total - 1, n_home - 1)
    paired_df = bucketed_df.filter(first <= last).withColumn(
        "partner", explode(sequence(first, last))
    )
    return paired_df.withColumns(
        {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's two strips and return the match count and local component root of each matched node."""
    tile = tile.sort_by([(name, "ascending") for name in ("strip", "role", "node")])
    strips, roles, home_cells = (
        tile[name].to_numpy() for name in ("strip", "role", "home")
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    vectors = _normalize_vectors(tile["vector"].combine_chunks())
    replica_cells = tile["visits"].combine_chunks()
    replica_keys = (
        replica_cells.value_parent_indices().to_numpy().astype(np.int64) << 32
        | replica_cells.flatten().to_numpy()
    )

    # The sort keeps replicas off the left side and core rows off the right, so there are no such same-role pairs.
    n_probes = np.count_nonzero((strips == low) & (roles != _VISITOR))
    candidate_start = np.count_nonzero((strips != high) | (roles == _CORE))
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _find_near_pairs(vectors, n_probes, candidate_start, min_cosine):
        # Vectors replicated to each other's cells match twice. Count the pair only in the lower-numbered cell.
        is_duplicate = (home_cells[right] < cell) & np.isin(
            left << 32 | home_cells[right], replica_keys
        )
        left = left[~is_duplicate]
        right = right[~is_duplicate]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        union_components(roots, left, right)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _find_near_pairs(
    vectors: np.ndarray, n_probes: int, candidate_start: int, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matches between the first ``n_probes`` rows and later rows from ``candidate_start``, in bounded batches."""
    batch_size = max(1, _COSINES_PER_STEP // len(vectors))
    for start in range(0, n_probes, batch_size):
        offset = max(start + 1, candidate_start)
        cosines = (
            vectors[start : min(start + batch_size, n_probes)] @ vectors[offset:].T
        )
        left, right = np.nonzero(cosines >= min_cosine)
        left, right = left + start, right + offset
        if (is_ordered := left < right).any():
            yield left[is_ordered], right[is_ordered]
