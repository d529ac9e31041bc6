"""Near-duplicate document clustering using b-bit MinHash LSH with exact verification.

The full list of candidate pairs is never materialized, regardless of bucket or cluster size:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node that shares an LSH bucket gets an anchor: the most central node of its largest bucket.
   Nodes with the same anchor are compared with it, and with each other, in bounded-size blocks.
   This takes linear time and resolves every cluster whose members resemble a single original.
3. Buckets that still span several clusters are compared in tiles using only signatures, skipping
   pairs within the bucket's largest cluster. The resulting candidates are then verified, one
   block pair at a time.
4. Connected components merges the labels produced by steps 2 and 3. Clusters already resolved in
   step 2 are excluded from that iteration.

During verification, pairs with a high enough estimated similarity are checked against their full
shingle sets, unless they are already connected. Each task emits only a spanning forest.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import quoted, to_utf8_bytes
from tallyhouse.llm.shingles import SKETCH_SCHEMA, BitMinHash, shingle_set
from tallyhouse.llm.tasks import to_list_array, make_broadcast_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.runtime import materialize, materialize_with_cleanup

# Target size of a block (nodes or shingles, whichever is reached first) and of one side of a tile.
BLOCK_NODES = 128
SHINGLES_PER_BLOCK = 2**17
TILE_NODES = 128

BLOCK_PAIR_SCHEMA = "low bigint, high bigint, nodes array<bigint>"
LINK_SCHEMA = "cell bigint, label bigint, root bigint"


def find_near_duplicate_groups(
    docs: DataFrame, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `docs` must have `doc_id` and `text`; other columns are ignored. `component_id` is the lowest id
    among transitively connected near duplicates, and only that document is `kept`. Texts that are
    null or have no words are never linked. Duplicate rows produce duplicate results, and different
    texts with the same id share their links. A row with a null id is grouped with a document that
    has the same shingles, if any; otherwise it is kept with a null `component_id`. Empty input
    produces an empty result.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _compute_duplicate_groups(docs, minhash)
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest id in each near-duplicate group.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    representatives = find_near_duplicate_groups(docs, minhash).filter("kept")
    min_text_row = F.min_by(F.struct(*map(quoted, docs.columns)), to_utf8_bytes("text"))
    return (
        docs.groupBy("doc_id")
        .agg(min_text_row.alias("row"))
        .join(representatives, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.filter(F.col("doc_id").isNull()))
    )


def _compute_duplicate_groups(docs: DataFrame, minhash: BitMinHash) -> DataFrame:
    sketch_udf = make_broadcast_udf(docs.sparkSession, minhash.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        docs.select("doc_id", F.inline(F.array(sketch_udf(to_utf8_bytes("text")))))
    )
    nodes = materialize(
        sketches.dropna()
        .groupBy("fingerprint", "n_shingles", "signature", "buckets")
        .agg(F.min("doc_id").cast("bigint").alias("node"))
    )
    bucket_members = _find_shared_buckets(nodes)
    anchored_nodes = _select_anchors(bucket_members).join(
        nodes.select("node", "n_shingles", "signature"), "node"
    )
    candidates, anchors = _assign_blocks(materialize(anchored_nodes), "anchor")
    texts = materialize(
        docs.select(
            F.col("doc_id").cast("bigint").alias("node"),
            to_utf8_bytes("text").alias("text"),
        )
        .join(candidates.select("node", "signature").hint("shuffle_hash"), "node")
        .distinct()
    )

    intra_block_links = materialize(
        _find_intra_block_links(candidates, anchors, texts, minhash)
    )
    labelled_nodes = materialize(_with_component_labels(candidates, intra_block_links))
    inter_block_links = _find_inter_block_links(
        bucket_members, labelled_nodes, texts, minhash
    )
    # An anchor labels its own blocks, but may itself belong to another anchor's block.
    anchor_labels = labelled_nodes.join(
        anchors.select(F.col("anchor").alias("node")), "node", "left_semi"
    )
    label_links = inter_block_links.drop("cell").union(
        anchor_labels.select("node", "label")
    )

    roots = nodes.join(
        _find_min_connected_node(labelled_nodes, label_links), "node", "left"
    ).select("fingerprint", F.coalesce("lowest", "node").alias("root"))
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(materialize(roots), "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and bucket `size` for LSH buckets with more than one node."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = bucket_members.groupBy("bucket").agg(F.count("*").alias("size"))
    return materialize(
        bucket_members.join(
            materialize(bucket_sizes.filter(F.col("size") > 1)), "bucket"
        )
    )


def _select_anchors(bucket_members: DataFrame) -> DataFrame:
    """Select each node's `anchor`: the most central node of its largest bucket.

    Centrality favours originals, which share more buckets with their copies than any copy does.
    """
    node_stats = materialize(
        bucket_members.groupBy("node").agg(
            F.sum("size").alias("centrality"),
            F.max(F.struct("size", "bucket"))["bucket"].alias("home"),
        )
    )
    bucket_anchors = (
        bucket_members.join(node_stats.drop("home"), "node")
        .groupBy(F.col("bucket").alias("home"))
        .agg(F.min(F.struct(-F.col("centrality"), "node"))["node"].alias("anchor"))
    )
    return node_stats.join(materialize(bucket_anchors), "home").select("node", "anchor")


def _assign_blocks(nodes: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Group nodes by `keys` and hash-partition each group into blocks of about the target size.

    Returns the nodes with a `block` column, and the number of `blocks` for each group.
    """
    node_cost = F.greatest(F.lit(SHINGLES_PER_BLOCK // BLOCK_NODES), "n_shingles")
    num_blocks = F.ceil(F.sum(node_cost) / SHINGLES_PER_BLOCK).alias("blocks")
    block_counts = materialize(nodes.groupBy(*keys).agg(num_blocks))
    block_id = _block_id(F.pmod(F.xxhash64("node"), "blocks"), *keys)
    blocked_nodes = (
        nodes.join(block_counts, list(keys))
        .withColumn("block", block_id)
        .drop("blocks")
    )
    return materialize(blocked_nodes), block_counts


def _block_id(number: Column, *keys: str) -> Column:
    return F.xxhash64(*keys, number.cast("bigint"))


def _find_intra_block_links(
    candidates: DataFrame, anchors: DataFrame, texts: DataFrame, minhash: BitMinHash
) -> DataFrame:
    """Find links among each block's nodes and its anchor. The anchor is the root of its tree."""
    anchor_blocks = anchors.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    anchor_rows = anchor_blocks.select(
        _block_id(F.col("number"), "anchor"), "anchor", F.lit(True)
    )
    non_anchor_rows = candidates.filter(F.col("node") != F.col("anchor")).select(
        "block", "node", F.lit(False)
    )
    cell_members = (
        anchor_rows.union(non_anchor_rows)
        .toDF("cell", "node", "leads")
        .withColumn("label", F.col("node"))
    )
    return _verify_candidate_links(cell_members, texts, minhash)


def _with_component_labels(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Add `label` (the root of the node's tree) and `leads` (whether that root is its anchor)."""
    roots = links.toDF("block", "node", "root")
    label = F.coalesce("root", "node")
    return (
        candidates.join(roots, ["block", "node"], "left")
        .withColumns({"label": label, "leads": label == F.col("anchor")})
        .withColumnRenamed("block", "first_block")
        .drop("root")
    )


def _find_inter_block_links(
    bucket_members: DataFrame,
    labelled_nodes: DataFrame,
    texts: DataFrame,
    minhash: BitMinHash,
) -> DataFrame:
    """Find links between the labels of nodes that share a bucket but have not been compared.

    Nodes that did not match their anchor get separate blocks, so a text is shuffled once per block
    of unmatched nodes rather than once per unmatched node.
    """
    blocked_nodes, _ = _assign_blocks(labelled_nodes, "anchor", "leads")
    block_pairs = (
        _assign_tiles(bucket_members, blocked_nodes)
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _find_candidate_block_pairs(minhash, tile), BLOCK_PAIR_SCHEMA
        )
    )
    # Several bands can produce the same block pair, so merge and deduplicate its nodes.
    distinct_nodes = F.array_distinct(F.flatten(F.collect_list("nodes")))
    cell_members = (
        block_pairs.groupBy(F.xxhash64("low", "high").alias("cell"))
        .agg(F.explode(distinct_nodes).alias("node"))
        .join(blocked_nodes.select("node", "label", "leads"), "node")
    )
    return _verify_candidate_links(cell_members, texts, minhash)


def _find_min_connected_node(
    labelled_nodes: DataFrame, label_links: DataFrame
) -> DataFrame:
    """Map each `node` to the `lowest` node id that has the same label or a connected one."""
    components = connected_components(label_links).withColumnRenamed("node", "label")
    group_id = F.coalesce("component", "label").alias("group")
    node_groups = materialize(
        labelled_nodes.join(components, "label", "left").select("node", group_id)
    )
    min_nodes = materialize(
        node_groups.groupBy("group").agg(F.min("node").alias("lowest"))
    )
    return node_groups.join(min_nodes, "group").drop("group")


def _assign_tiles(bucket_members: DataFrame, blocked_nodes: DataFrame) -> DataFrame:
    """Partition unresolved buckets and replicate each member to every `tile` that uses its `part`.

    Nodes with a minority label fill the parts numbered from 0, followed by nodes with the bucket's
    most common label. A tile pairs a minority part with itself or with a later part.
    """

    def count_parts(node_count: Column) -> Column:
        return F.ceil(node_count / TILE_NODES)

    unresolved_buckets = materialize(
        bucket_members.join(blocked_nodes, "node")
        .groupBy("bucket", "label")
        .agg(
            F.count("*").alias("n"),
            F.min("first_block").alias("lowest_block"),
            F.max("first_block").alias("highest_block"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "label"))["label"].alias("main"),
            count_parts(F.max("n")).alias("main_parts"),
            count_parts(F.sum("n") - F.max("n")).alias("stray_parts"),
            (F.min("lowest_block") == F.max("highest_block")).alias("all_met"),
        )
        .filter((F.col("stray_parts") > 0) & ~F.col("all_met"))
    )
    minority_parts = F.col("stray_parts")
    has_main_label = F.col("label") == F.col("main")
    node_hash = F.xxhash64("node")
    part = F.when(
        has_main_label, minority_parts + F.pmod(node_hash, "main_parts")
    ).otherwise(F.pmod(node_hash, minority_parts))
    last_partner = (
        F.when(has_main_label, minority_parts).otherwise(
            minority_parts + F.col("main_parts")
        )
        - 1
    )
    return (
        bucket_members.join(unresolved_buckets, "bucket")
        .join(blocked_nodes, "node")
        .withColumn("part", part)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumn("tile", F.sort_array(F.array("part", "partner")))
        .select(
            "bucket",
            "tile",
            "part",
            "node",
            "label",
            "first_block",
            "block",
            "signature",
        )
    )


def _find_candidate_block_pairs(minhash: BitMinHash, tile: pa.Table) -> pa.Table:
    """For each block pair in a tile, return the nodes that may form a new link between them."""
    node_ids, labels, first_blocks, block_ids, parts = (
        tile[name].to_numpy()
        for name in ("node", "label", "first_block", "block", "part")
    )
    signatures = minhash.unpack(tile["signature"].to_pylist())
    left, right = (np.flatnonzero(parts == part) for part in tile["tile"][0].as_py())
    is_candidate = (
        minhash.estimates(signatures[left], signatures[right]) >= minhash.least_estimate
    )
    is_candidate &= (labels[left, None] != labels[right]) & (
        first_blocks[left, None] != first_blocks[right]
    )
    rows, columns = is_candidate.nonzero()
    endpoints = np.stack([left[rows], right[columns]])

    unique_blocks, block_indices = np.unique(block_ids, return_inverse=True)
    low, high = np.sort(block_indices[endpoints], axis=0)
    pair_node_keys = np.unique(
        (low * len(unique_blocks) + high) * len(node_ids) + endpoints
    )
    pair_keys, node_counts = np.unique(
        pair_node_keys // len(node_ids), return_counts=True
    )
    return pa.table(
        {
            "low": unique_blocks[pair_keys // len(unique_blocks)],
            "high": unique_blocks[pair_keys % len(unique_blocks)],
            "nodes": to_list_array(
                node_ids[pair_node_keys % len(node_ids)], node_counts
            ),
        }
    )


def _verify_candidate_links(
    cell_members: DataFrame, texts: DataFrame, minhash: BitMinHash
) -> DataFrame:
    return (
        cell_members.join(texts, "node")
        .groupBy("cell")
        .applyInArrow(lambda cell: _build_spanning_forest(minhash, cell), LINK_SCHEMA)
    )


def _build_spanning_forest(minhash: BitMinHash, cell: pa.Table) -> pa.Table:
    """Run union-find over a cell's verified pairs and link each non-root label to its root."""
    cell = cell.sort_by([("leads", "descending"), ("label", "ascending")])
    labels = cell["label"].to_pylist()
    signatures = minhash.unpack(cell["signature"].to_pylist())
    estimates = minhash.estimates(signatures, signatures)
    candidate_pairs = np.argwhere(np.triu(estimates >= minhash.least_estimate, 1))
    ranked_pairs = candidate_pairs[np.argsort(-estimates[tuple(candidate_pairs.T)])]

    first_row_by_label: dict[int, int] = {}
    parents = [
        first_row_by_label.setdefault(label, row) for row, label in enumerate(labels)
    ]

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    @cache
    def get_shingles(row: int) -> set:
        return shingle_set(cell["text"][row].as_py(), minhash.shingle_words)

    for left, right in ranked_pairs.tolist():
        roots = find_root(left), find_root(right)
        if roots[0] != roots[1] and minhash.confirms(
            get_shingles(left), get_shingles(right)
        ):
            parents[max(roots)] = min(roots)

    links = {
        label: labels[find_root(row)]
        for label, row in first_row_by_label.items()
        if find_root(row) != row
    }
    columns = [
        [cell["cell"][0].as_py()] * len(links),
        list(links),
        list(links.values()),
    ]
    return pa.table(
        [pa.array(column, pa.int64()) for column in columns], ["cell", "label", "root"]
    )
