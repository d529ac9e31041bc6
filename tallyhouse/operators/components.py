"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edges` to its `component`, the minimum reachable id.

    The node with that minimum id is omitted from the result. Each node's minimum neighbour is
    checkpointed before it is joined back, which lets Spark split the edges of a high-degree node
    across tasks. Duplicate edges do not affect the result, so they are kept to avoid a shuffle.
    """
    endpoints = edges.columns
    edge_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_id = F.col("lowest")
    edges = _select_edges(edges, F.greatest(*endpoints), F.least(*endpoints)).filter(
        node != neighbour
    )
    while True:
        edges = edge_checkpoint.store(edges)
        neighbour_bounds = node_checkpoint.store(
            _aggregate_neighbours(_symmetrize_edges(edges))
        )
        # Converged once every component is a star: a node with a lower neighbour has no others.
        if not neighbour_bounds.filter(
            (min_id < node) & (min_id < F.col("highest"))
        ).count():
            return neighbour_bounds.filter(min_id < node).select(
                "node", min_id.alias("component")
            )

        # Large star: replace each edge's lower endpoint with the minimum id in its neighbourhood.
        endpoint_bounds = neighbour_bounds.withColumnRenamed("node", "neighbour")
        rewired = _select_edges(
            edges.join(endpoint_bounds, "neighbour"), node, F.least(neighbour, min_id)
        )
        edges = edge_checkpoint.store(rewired)

        # Small star: connect each node and its lower neighbours to the minimum id among them.
        lower_neighbour_bounds = node_checkpoint.store(_aggregate_neighbours(edges))
        child = F.coalesce(F.nullif(neighbour, min_id), node)
        edges = _select_edges(edges.join(lower_neighbour_bounds, "node"), child, min_id)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(_select_edges(edges, F.col("neighbour"), F.col("node")))


def _select_edges(df: DataFrame, node: Column, neighbour: Column) -> DataFrame:
    return df.select(node.alias("node"), neighbour.alias("neighbour"))
