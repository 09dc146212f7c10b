"""Label each connected component with the minimum label of its nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardlake.operators.graph import connected_components
from wardlake.operators.lookup import Lookup
from wardlake.operators.skew import HotKeys
from wardlake.session import materialize_narrow


def propagate_min_label(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each ``node``'s ``first`` label with the minimum label reachable through ``edges`` (``a``, ``b``).

    ``nodes`` must have one row per node and is read twice. Isolated nodes are excluded from the graph traversal.
    """
    no_hot_keys = HotKeys.none("node")
    components = Lookup(connected_components(edges))
    connected_df = materialize_narrow(
        components.join(nodes.select("node", "first"), ["node"], hot=no_hot_keys)
    )
    component_labels = Lookup(
        connected_df.groupBy("component").agg(F.min("first").alias("reached"))
    )
    node_labels = Lookup(
        component_labels.join(connected_df, ["component"]).select("node", "reached")
    )
    labeled_df = node_labels.join(nodes, ["node"], "left", no_hot_keys)
    return labeled_df.withColumn("first", coalesce("reached", "first")).select(
        *nodes.columns
    )
