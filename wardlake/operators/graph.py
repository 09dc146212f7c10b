"""Connected components and shortest paths implemented as iterative joins.

Both algorithms shorten chains by a constant factor per iteration, so a chain of a thousand edges takes
about ten iterations. The edge count never grows, and every iteration is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.frames import make_struct
from wardlake.operators.lookup import Lookup
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.session import materialize_with_metrics, coalesce_for_row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge (``a``, ``b``) to another node.

    Each iteration maps every node to the lowest-ranked node among itself and its neighbours, until no edges
    remain between the contracted nodes. The first iteration ranks by node id, which collapses any star
    centred on its smallest node. Later iterations use pseudo-random ranks, which shortens chains.
    """
    edges, metrics = materialize_with_metrics(_to_undirected_edges(edges))
    label_mappings = []
    while edge_count := metrics["rows"]:
        relabelled = edges = coalesce_for_row_count(edges, edge_count)
        label_mappings.append(
            Lookup(
                coalesce_for_row_count(
                    _select_representatives(edges, seed=len(label_mappings)), edge_count
                )
            )
        )
        for endpoint in ("a", "b"):
            relabelled = _relabel(relabelled, endpoint, label_mappings[-1], edges)
        edges, metrics = materialize_with_metrics(
            coalesce_for_row_count(_to_undirected_edges(relabelled), edge_count)
        )

    if not label_mappings:
        return edges.toDF("node", "component")
    # Resolve labels in reverse order so that each of the large early mappings is joined only once.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = Lookup(_relabel(mapping.rows, "component", labels, mapping.rows))
    return labels.rows


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return make_struct(
            rank=xxhash64(lit(seed), endpoint) if seed else lit(0), node=col(endpoint)
        )

    candidate = least(rank_node("a"), rank_node("b")).alias("offer")
    candidates = edges.select(explode(array("a", "b")).alias("node"), candidate)
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: Lookup, materialized_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its label, if it has one.

    ``materialized_df`` is used for hot key detection and must have the same values in ``column`` as ``df``.
    """
    node_column = col(column).alias("node")
    hot_keys = (
        None
        if labels.is_small
        else HotKeys.find(materialized_df.select(node_column), ["node"])
    )
    other_columns = [name for name in df.columns if name != column]
    labelled = labels.join(
        df.select(node_column, struct(*other_columns).alias("others")),
        ["node"],
        "left",
        hot_keys,
    )
    return labelled.select(
        "others.*", coalesce("component", "node").alias(column)
    ).select(*df.columns)


def find_nearest_origins(edges: DataFrame, from_origin: Column) -> DataFrame:
    """Traverse the edges (``source``, ``target``), starting from the sources that satisfy ``from_origin``.

    Returns every reachable ``target`` with its minimum ``hops`` and the smallest ``origin`` at that
    distance. The state is a table of paths, where a null source marks a path resolved to an origin.
    Each iteration extends the resolved paths by one more path, and shortcuts nodes that have a single
    incoming path, which doubles path lengths along chains (pointer jumping).
    """
    paths = edges.select(
        when(~from_origin, col("source")).alias("source"),
        "target",
        lit(1).alias("hops"),
        when(from_origin, col("source")).alias("origin"),
        lit(True).alias("is_new"),
    )
    is_resolved = col("source").isNull()
    while True:
        shortest_path = F.min(struct("hops", "origin", "is_new")).alias("best")
        paths, metrics = materialize_with_metrics(
            paths.groupBy("source", "target")
            .agg(shortest_path)
            .select("source", "target", "best.*"),
            improved=count_if(is_resolved & col("is_new")),
            open=count_if(~is_resolved),
        )
        resolved_paths = paths.filter(is_resolved)
        if not (metrics["improved"] and metrics["open"]):
            return resolved_paths.select("target", "hops", "origin")
        paths = resolved_paths.withColumn("is_new", lit(False)).unionByName(
            _extend_paths(paths, metrics["open"])
        )


def _extend_paths(paths: DataFrame, unresolved_count: int) -> DataFrame:
    """Extend each unresolved path backwards using the paths that end at its source."""
    is_resolved = col("source").isNull()
    path = struct("source", "hops", "origin")
    incoming_paths = paths.groupBy("target").agg(
        F.min(when(is_resolved, path)).alias("route"),
        F.min(when(~is_resolved, path)).alias("feeder"),
        count("source").alias("feeders"),
    )
    unresolved_paths = paths.filter(~is_resolved).select("source", "target", "hops")
    hot_keys = HotKeys.find(unresolved_paths, ["source"], unresolved_count)
    joined = salted_join(
        unresolved_paths,
        incoming_paths.withColumnRenamed("target", "source"),
        ["source"],
        hot=hot_keys,
    )

    empty_prefix = make_struct(
        source=col("source"), hops=lit(0), origin=lit(None).cast("string")
    )
    prefixes = array(
        "route", when(col("feeders") > 1, empty_prefix).otherwise(col("feeder"))
    )
    return (
        joined.withColumn("lead_in", explode(prefixes))
        .filter(
            col("lead_in").isNotNull()
            & ~col("lead_in.source").eqNullSafe(col("target"))
        )
        .select(
            "lead_in.source",
            "target",
            (col("lead_in.hops") + col("hops")).alias("hops"),
            "lead_in.origin",
            lit(True).alias("is_new"),
        )
    )
