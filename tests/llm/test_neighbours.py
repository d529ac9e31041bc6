"""Test k-NN graph construction and search against brute-force nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.llm import graph_search, jobs, nn_descent
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_knn(vectors, query_ids, k):
    vectors = {vec_id: np.float32(vector).tolist() for vec_id, vector in vectors}
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        )


def recall(actual, expected):
    pairs = [{(row[0], row[2]) for row in rows} for rows in (actual, expected)]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


@pytest.fixture(scope="module")
def points():
    return list(enumerate(np.random.default_rng(0).normal(size=(3000, 8)).tolist()))


@pytest.fixture(scope="module")
def graph(spark, points):
    return nn_descent.build_graph(
        create_df(spark, EMBEDDINGS_SCHEMA, points), degree=10
    )


def test_nn_descent_converges_to_nearest_neighbours(graph, points):
    adjacency = dict(rows_of(graph.nodes.select("node", "links")))
    assert len(adjacency) == len(points) and max(map(len, adjacency.values())) <= 21
    expected = list(brute_force_knn(points, range(0, 3000, 30), 5))
    assert (
        np.mean([neighbour in adjacency[node] for node, _, neighbour, _ in expected])
        > 0.95
    )


def test_beam_widens_until_unseen_queries_reach_target_recall(
    spark, graph, points, monkeypatch
):
    monkeypatch.setattr(graph_search, "QUERY_COMPONENTS", 30 * 8)
    unseen_queries = list(
        enumerate(np.random.default_rng(1).normal(size=(60, 8)).tolist(), 10_000)
    )
    queries_df = create_df(spark, EMBEDDINGS_SCHEMA, unseen_queries)
    result = graph_search.find_nearest_neighbours(
        graph, queries_df, 3, beam=16, audited_queries=30
    )
    expected = [
        row
        for query in unseen_queries
        for row in brute_force_knn([*points, query], [query[0]], 3)
    ]
    assert (
        result.recall >= 0.95 and recall(rows_of(result.neighbours), expected) >= 0.95
    )


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    valid_rows = [(vec_id, [1.0, 1.0]) for vec_id in range(10, 70)]
    valid_rows += [
        (1, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (-(2**63), [-0.0, 5.0]),
        (3, [3e38, -3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 100),
    ]
    embeddings_df = with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    graph = nn_descent.build_graph(embeddings_df)
    assert (graph.size, graph.members.count()) == (5, len(valid_rows))

    expected = list(brute_force_knn(valid_rows, dict(valid_rows), 3))
    assert_same_rows(rows_of(graph_search.search(graph, embeddings_df, k=3)), expected)
    assert_same_rows(
        rows_of(graph_search.find_exact_neighbours(graph, embeddings_df, k=3)), expected
    )


@pytest.mark.parametrize("size", [1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    rows = [(vec_id, [vec_id + 1.0]) for vec_id in range(size)]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    result = graph_search.search(nn_descent.build_graph(embeddings_df), embeddings_df)
    assert_same_rows(rows_of(result), brute_force_knn(rows, range(size), 10))


def test_recall_on_sample_data(spark, large_dir):
    vectors = query_duckdb(large_dir, "SELECT vec_id, embedding FROM embeddings")
    expected = list(
        brute_force_knn(
            vectors, [vec_id for vec_id, _ in vectors if vec_id % 100 == 0], 10
        )
    )
    result = jobs.nearest_vectors(spark, large_dir)
    assert [dtype for _, dtype in result.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(rows_of(result), expected) >= 0.95
