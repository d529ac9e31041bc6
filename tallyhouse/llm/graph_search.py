"""Approximate nearest-neighbour search of a `NeighbourGraph`, with recall checked by brute force.

All queries run a greedy beam search at the same time. Each keeps a beam of the nearest nodes seen
so far. Every iteration expands the best unexpanded nodes, until none remain near the head of the
beam. Each iteration scans the index, so the search uses few iterations with large frontiers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.nn_descent import (
    NeighbourGraph,
    node_block_id,
    filter_valid_vectors,
)
from tallyhouse.llm.tasks import to_matrix
from tallyhouse.runtime import IterationCheckpoint, materialize

SEARCH_HIT_SCHEMA = "query_id bigint, node bigint, distance double"

# A search starts from the query's own vector, if indexed, and from evenly spaced entry points.
# This fraction of the beam width sets both the number of entry points and the size of the next
# frontier, which grows in later iterations.
INITIAL_STRIDE_FRACTION = 1 / 16
# A search ends once every node in this leading fraction of its beam has been expanded.
BEAM_HEAD_FRACTION = 1 / 8
# Maximum number of query vector components to process against a block at once, or to broadcast.
QUERY_COMPONENTS = 2**24


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the `recall` on the sampled queries, and the final `beam` width."""

    neighbours: DataFrame
    recall: float
    beam: int


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam: int = 384,
    min_recall: float = 0.95,
    audited_queries: int = 500,
) -> SearchResult:
    """Run `search`, doubling the beam width until a sample of the queries reaches `min_recall`."""
    if not 0 <= min_recall <= 1:
        raise ValueError("Recall lies between 0 and 1.")
    shuffled_queries = _prepare_queries(graph, queries).orderBy(
        F.xxhash64("query_id"), "query_id"
    )
    sampled_queries = shuffled_queries.limit(audited_queries)
    ground_truth = materialize(
        find_exact_neighbours(graph, sampled_queries.toDF("vec_id", "embedding"), k)
    )
    num_expected = ground_truth.count()
    while True:
        neighbours = materialize(search(graph, queries, k, beam))
        num_missed = ground_truth.join(
            neighbours, ["query_id", "vec_id"], "left_anti"
        ).count()
        recall = 1 - num_missed / max(num_expected, 1)
        if recall >= min_recall or beam * INITIAL_STRIDE_FRACTION >= graph.size:
            return SearchResult(neighbours.orderBy("query_id", "rank"), recall, beam)
        beam *= 2


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10, beam: int = 384
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    `queries` must have `vec_id` and `embedding`; other columns are ignored. The result has
    `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision Euclidean distance.
    Ties are broken by the lower id. Queries that are not valid for indexing produce no rows.
    Duplicate query ids are deduplicated, keeping the vector that sorts first.
    """
    beam = max(beam, k + 1)
    stride = max(int(beam * INITIAL_STRIDE_FRACTION), 1)
    head_size = max(int(beam * BEAM_HEAD_FRACTION), k + 1)
    entry_points = F.sequence(
        F.lit(0), F.lit(graph.size), F.lit(max(graph.size // stride, 1))
    )
    node_lookup = graph.nodes.select("vector", "node")
    checkpoint = IterationCheckpoint()
    search_state = checkpoint.store(
        _prepare_queries(graph, queries)
        .join(node_lookup, "vector", "left")
        .select(
            "query_id",
            "vector",
            F.array()
            .cast("array<struct<distance: double, node: bigint>>")
            .alias("beam"),
            F.array().cast("array<bigint>").alias("left"),
            F.array_compact(F.concat(F.array("node"), entry_points)).alias("frontier"),
        )
    )
    while num_active := search_state.filter(F.size("frontier") > 0).count():
        hits = _expand_frontier(graph, search_state, num_active, beam)
        search_state = checkpoint.store(
            _update_beams(search_state, hits, beam, stride, head_size)
        )
        stride = min(4 * stride, beam)
    return _rank_results(graph, search_state.select("query_id", F.inline("beam")), k)


def find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the ground truth for `search` by brute force.

    The queries are broadcast, so the query set must be small.
    """
    max_queries = QUERY_COMPONENTS // max(graph.dimensions, 1)
    query_table = _prepare_queries(graph, queries).limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(f"Brute force takes at most {max_queries} queries at a time.")
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, vectors = _get_sorted_vectors(pa.table(batch))
            all_rows = np.arange(len(nodes))
            requests = ((all_rows, np.inf) for _ in range(len(broadcast_queries.value)))
            yield from _find_top_k_in_block(
                broadcast_queries.value, requests, nodes, vectors, k + 1
            ).to_batches()

    return _rank_results(
        graph,
        graph.nodes.select("node", "vector").mapInArrow(
            scan_partition, SEARCH_HIT_SCHEMA
        ),
        k,
    )


def _prepare_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    valid_queries = filter_valid_vectors(queries, graph.dimensions)
    return valid_queries.groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )


def _expand_frontier(
    graph: NeighbourGraph, search_state: DataFrame, num_active: int, beam: int
) -> DataFrame:
    """Return the neighbours of each query's frontier that are close enough to enter its beam.

    Each query sends one request per block, listing all its candidate nodes there. Large query sets
    are salted across replicas of each block, so that a hot block does not overload a single task.
    """
    num_blocks = graph.blocks
    num_salts = -(-num_active * graph.dimensions // QUERY_COMPONENTS)
    max_distance = F.coalesce(F.get("beam", beam - 1)["distance"], F.lit(np.inf)).alias(
        "bound"
    )
    salt = F.pmod(F.hash("query_id"), F.lit(num_salts)).alias("shift")
    requests = (
        search_state.select("query_id", F.explode("frontier").alias("node"))
        .join(graph.nodes.select("node", "links"), "node")
        .groupBy("query_id")
        .agg(F.flatten(F.collect_list("links")).alias("linked"))
        .join(search_state, "query_id")
        .select(
            "query_id", F.explode(F.array_except("linked", "beam.node")).alias("node")
        )
        .groupBy("query_id", node_block_id(num_blocks))
        .agg(F.sort_array(F.collect_list("node")).alias("wanted"))
        .join(search_state.select("query_id", "vector", max_distance, salt), "query_id")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("shift")
    replicated_nodes = graph.nodes.select(
        node_block_id(num_blocks), all_salts, "node", "vector"
    )

    def search_block(requests: pa.Table, block: pa.Table) -> pa.Table:
        node_requests = zip(requests["wanted"], requests["bound"].to_numpy())
        row_requests = (
            (nodes.values.to_numpy() // num_blocks, max_distance)
            for nodes, max_distance in node_requests
        )
        return _find_top_k_in_block(
            requests, row_requests, *_get_sorted_vectors(block), beam
        )

    cogrouped = requests.groupBy("block", "shift").cogroup(
        replicated_nodes.groupBy("block", "shift")
    )
    return cogrouped.applyInArrow(search_block, SEARCH_HIT_SCHEMA)


def _update_beams(
    search_state: DataFrame, hits: DataFrame, beam: int, stride: int, head_size: int
) -> DataFrame:
    hits_by_query = hits.groupBy("query_id").agg(
        F.collect_list(F.struct("distance", "node")).alias("arrivals")
    )
    merged_beam = F.sort_array(F.concat("beam", F.coalesce("arrivals", F.array())))
    is_active = F.size(F.array_except(F.slice("beam.node", 1, head_size), "left")) > 0
    frontier = F.slice(
        F.array_except("beam.node", "left"), 1, F.when(is_active, stride).otherwise(0)
    )
    return (
        search_state.join(hits_by_query, "query_id", "left")
        .withColumns(
            {
                "beam": F.slice(merged_beam, 1, beam),
                "left": F.concat("left", "frontier"),
            }
        )
        .withColumn("frontier", frontier)
        .drop("arrivals")
    )


def _rank_results(graph: NeighbourGraph, hits: DataFrame, k: int) -> DataFrame:
    """Map nodes to vector ids and return the top `k` for each query.

    Only a node's `k + 1` lowest ids can appear in any query's results.
    """
    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    candidates = graph.members.withColumn("place", member_rank).filter(
        F.col("place") <= k + 1
    )
    distance_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        hits.join(materialize(candidates), "node")
        .filter(F.col("vec_id") != F.col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("score"))
        .select(
            "query_id",
            F.row_number().over(distance_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _get_sorted_vectors(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    nodes = nodes.sort_by("node")
    return nodes["node"].to_numpy(), to_matrix(nodes["vector"]).astype(np.float64)


def _find_top_k_in_block(
    queries: pa.Table,
    requests: Iterator[tuple[np.ndarray, float]],
    nodes: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the `k` nearest candidate nodes for each query.

    `requests` yields each query's candidate row indices into `vectors` and its maximum distance.
    """
    rows = [np.empty(0, int)]
    distances = [np.empty(0)]
    for query, (candidate_rows, max_distance) in zip(queries["vector"], requests):
        diffs = vectors[candidate_rows] - query.values.to_numpy()
        candidate_distances = np.sqrt(np.einsum("vd,vd->v", diffs, diffs))
        in_range = np.flatnonzero(candidate_distances <= max_distance)
        top_k = in_range[np.argsort(candidate_distances[in_range], kind="stable")[:k]]
        rows.append(candidate_rows[top_k])
        distances.append(candidate_distances[top_k])
    return pa.table(
        {
            "query_id": np.repeat(
                queries["query_id"].to_numpy(), list(map(len, rows[1:]))
            ),
            "node": nodes[np.concatenate(rows)],
            "distance": np.concatenate(distances),
        }
    )
