"""An approximate k-nearest-neighbour graph, built with NN-descent (Dong, Charikar and Li, 2011).

Every node starts with random neighbours. Each iteration unions the graph with its reverse to get
each node's neighbourhood: its forward and reverse neighbours. Members of a neighbourhood are within
two hops of each other. They are compared pairwise, and each keeps the nearest nodes found so far.

Neighbourhoods are partitioned into blocks of bounded size. A vector is joined once to each block
that needs it, and distances within a block are computed by matrix multiplication.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    to_list_array,
    to_matrix,
    flatten_list_array,
    ship_package,
)
from tallyhouse.operators.sequences import with_row_numbers
from tallyhouse.runtime import IterationCheckpoint, materialize

# Upper bound on the vector components needed by the neighbourhoods of one block.
VECTOR_COMPONENTS_PER_BLOCK = 2**25
NEIGHBOURHOOD_BATCH_SIZE = 128
# A node belongs to dozens of neighbourhoods, so keep only its nearest few candidates from each.
CANDIDATES_PER_NEIGHBOURHOOD = 8

CANDIDATES_SCHEMA = "node bigint, neighbours array<bigint>, distances array<double>"


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index. Identical vectors share a node, so duplicates cannot fill a neighbour list.

    `nodes` has `node` (0-based, ordered by minimum id), `vector` and `links` (its neighbourhood).
    `members` maps each `vec_id` to its `node`.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    dimensions: int
    blocks: int


def filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Return `vec_id` and `vector` for rows with an id and a finite, non-zero `embedding`."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    if dimensions is not None:
        is_valid &= F.size(vector) == dimensions
    return df.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    max_iterations: int = 20,
    tolerance: float = 0.15,
) -> NeighbourGraph:
    """Index every row of `embeddings` (`vec_id`, `embedding`) by Euclidean distance.

    Iteration stops once the fraction of new edges is at most `tolerance`, since search only needs
    approximate neighbours. Rows without an id are skipped, as are vectors that are null, are zero,
    have a null or non-finite component, or differ from the most common length. Duplicate rows are
    indexed once.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    length_counts = (
        filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimensions = (
        length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
    )
    vectors = filter_valid_vectors(embeddings, dimensions)

    distinct_vectors = materialize(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    )
    numbered = with_row_numbers(distinct_vectors, "number", "first_id", "vector")
    nodes = materialize(numbered.select((F.col("number") - 1).alias("node"), "vector"))
    members = materialize(
        vectors.join(nodes, "vector").select("node", "vec_id").distinct()
    )
    num_nodes = nodes.count()
    min_blocks = math.ceil(
        num_nodes * (2 * degree + 1) * dimensions / VECTOR_COMPONENTS_PER_BLOCK
    )
    num_blocks = max(min_blocks, spark.sparkContext.defaultParallelism)

    graph = _init_random_graph(nodes, num_nodes, degree)
    checkpoint = IterationCheckpoint()
    for _ in range(max_iterations):
        graph = checkpoint.store(_refine_graph(graph, degree, num_blocks))
        num_new_edges = (
            graph.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0] or 0
        )
        if num_new_edges <= tolerance * num_nodes * degree:
            break
    links = _build_neighbourhoods(graph, degree).select(
        "node", F.col("members").alias("links")
    )
    return NeighbourGraph(
        materialize(nodes.join(links, "node")),
        members,
        num_nodes,
        dimensions,
        num_blocks,
    )


def node_block_id(num_blocks: int) -> Column:
    """Return a node's block id. Its index within the block is `node // num_blocks`."""
    return (F.col("node") % num_blocks).alias("block")


def _init_random_graph(nodes: DataFrame, num_nodes: int, degree: int) -> DataFrame:
    def sample_neighbour(seed: Column) -> Column:
        return F.pmod(F.xxhash64("node", seed), F.lit(max(num_nodes, 1)))

    return nodes.withColumns(
        {
            "neighbours": F.transform(
                F.sequence(F.lit(1), F.lit(degree)), sample_neighbour
            ),
            "distances": F.array_repeat(F.lit(math.inf), degree),
            "fresh": F.array_repeat(F.lit(True), degree),
        }
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Collect each node's `members`: itself, its neighbours, and `degree` reverse neighbours.

    A node with high in-degree keeps the reverse neighbours that rank it highest. The first
    `n_fresh` members were added in the latest iteration.
    """
    edges = graph.select(
        "node", F.posexplode(F.arrays_zip("neighbours", "fresh"))
    ).select(
        "node",
        F.col("col.neighbours").alias("member"),
        "col.fresh",
        F.col("pos").alias("rank"),
    )
    self_loops = graph.select("node", "node", F.lit(False), F.lit(-1))
    rank_window = Window.partitionBy("node").orderBy(
        "rank", F.xxhash64("node", "member")
    )
    new_members = F.sort_array(F.collect_set(F.when(F.col("fresh"), F.col("member"))))
    return (
        edges.withColumn("rank", F.lit(-1))
        .union(self_loops)
        .union(edges.select("member", "node", "fresh", "rank"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2 * degree + 1)
        .groupBy("node")
        .agg(
            F.array_union(new_members, F.sort_array(F.collect_list("member"))).alias(
                "members"
            ),
            F.size(new_members).alias("n_fresh"),
        )
    )


def _refine_graph(graph: DataFrame, degree: int, num_blocks: int) -> DataFrame:
    block_id = node_block_id(num_blocks)
    neighbourhoods = (
        _build_neighbourhoods(graph, degree)
        .filter("n_fresh > 0")
        .select(block_id, "members", "n_fresh")
    )
    radius = F.coalesce(F.get("distances", degree - 1), F.lit(math.inf)).alias("radius")
    block_vectors = (
        neighbourhoods.select("block", F.explode("members").alias("node"))
        .groupBy("node")
        .agg(F.collect_set("block").alias("hosts"))
        .join(graph.select("node", "vector", radius), "node")
        .select(F.explode("hosts").alias("host"), "node", "vector", "radius")
    )
    candidates = (
        neighbourhoods.groupBy("block")
        .cogroup(block_vectors.groupBy("host"))
        .applyInArrow(
            lambda left, right: _generate_candidates(left, right, degree),
            CANDIDATES_SCHEMA,
        )
    )
    return (
        graph.select(block_id, "*")
        .groupBy("block")
        .cogroup(candidates.select(node_block_id(num_blocks), "*").groupBy("block"))
        .applyInArrow(
            lambda left, right: _merge_candidates(left, right, degree),
            graph.schema.toNullable(),
        )
    )


def _generate_candidates(
    neighbourhoods: pa.Table, block_vectors: pa.Table, degree: int
) -> pa.Table:
    """For each node in a block's neighbourhoods, find other members closer than its `radius`.

    Distances are squared. Pairs with no new member were already compared and are skipped.
    """
    block_vectors = block_vectors.sort_by("node")
    nodes = block_vectors["node"].to_numpy()
    radii = block_vectors["radius"].to_numpy()
    vectors = to_matrix(block_vectors["vector"])

    members, row_idx = flatten_list_array(neighbourhoods["members"])
    sizes = np.bincount(row_idx)
    slots = np.arange(sizes.max())
    padded_idx = np.full((len(neighbourhoods), len(slots)), -1)
    padded_idx[slots < sizes[:, None]] = np.searchsorted(nodes, members)
    new_mask = slots < neighbourhoods["n_fresh"].to_numpy()[:, None]

    candidate_batches = []
    for start in range(0, len(neighbourhoods), NEIGHBOURHOOD_BATCH_SIZE):
        node_idx, is_new = (
            array[start : start + NEIGHBOURHOOD_BATCH_SIZE]
            for array in (padded_idx, new_mask)
        )
        sq_distances = _squared_distances(vectors[node_idx])
        is_candidate = (
            (is_new[:, :, None] | is_new[:, None])
            & (slots[:, None] != slots)
            & (node_idx[:, None] >= 0)
        )
        is_candidate &= (
            sq_distances < np.where(node_idx >= 0, radii[node_idx], -np.inf)[:, :, None]
        )
        over_limit = is_candidate.sum(axis=2) > CANDIDATES_PER_NEIGHBOURHOOD
        if over_limit.any():
            masked_distances = np.where(
                is_candidate[over_limit], sq_distances[over_limit], np.inf
            )
            kth = CANDIDATES_PER_NEIGHBOURHOOD - 1
            is_candidate[over_limit] = (
                masked_distances <= np.partition(masked_distances, kth)[:, kth, None]
            )
        row_idx, src_slot, dst_slot = is_candidate.nonzero()
        candidate_batches.append(
            (
                node_idx[row_idx, src_slot],
                node_idx[row_idx, dst_slot],
                sq_distances[is_candidate],
            )
        )

    src, dst, distances = map(np.concatenate, zip(*candidate_batches))
    top_k = _top_k_indices(src, dst, distances, degree)
    src, counts = np.unique(src[top_k], return_counts=True)
    return pa.table(
        {
            "node": nodes[src],
            "neighbours": to_list_array(nodes[dst[top_k]], counts),
            "distances": to_list_array(distances[top_k], counts),
        }
    )


def _merge_candidates(
    adjacency: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Merge candidates into a block's adjacency lists, keeping the `degree` nearest per node."""
    adjacency = adjacency.sort_by("node")
    nodes = adjacency["node"].to_numpy()
    old_dst, old_src = flatten_list_array(adjacency["neighbours"])
    new_dst, row_idx = flatten_list_array(candidates["neighbours"])
    src = np.append(
        old_src, np.searchsorted(nodes, candidates["node"].to_numpy())[row_idx]
    )
    dst = np.append(old_dst, new_dst)
    distances = np.append(
        flatten_list_array(adjacency["distances"])[0],
        flatten_list_array(candidates["distances"])[0],
    )

    finite_idx = np.flatnonzero(np.isfinite(distances))
    top_k = finite_idx[
        _top_k_indices(src[finite_idx], dst[finite_idx], distances[finite_idx], degree)
    ]
    counts = np.bincount(src[top_k], minlength=len(nodes))
    return pa.table(
        {
            "node": nodes,
            "vector": adjacency["vector"],
            "neighbours": to_list_array(dst[top_k], counts),
            "distances": to_list_array(distances[top_k], counts),
            "fresh": to_list_array(top_k >= len(old_dst), counts),
        }
    )


def _squared_distances(groups: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances within each group of vectors.

    Centring each group on its first vector preserves precision for nearly identical vectors.
    """
    centred = np.subtract(groups, groups[:, :1], dtype=np.float64)
    sq_norms = np.einsum("gvd,gvd->gv", centred, centred)
    return (
        sq_norms[:, :, None]
        + sq_norms[:, None]
        - (2 * centred) @ centred.transpose(0, 2, 1)
    )


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each source's `k` shortest edges, sorted by source and distance.

    Only the first occurrence of a duplicate edge is considered.
    """
    edge_keys = src * (dst.max(initial=0) + 1) + dst
    unique_idx = np.unique(edge_keys, return_index=True)[1]
    ranked = unique_idx[np.lexsort((distances[unique_idx], src[unique_idx]))]
    return ranked[
        np.arange(len(ranked)) - np.searchsorted(src[ranked], src[ranked]) < k
    ]
