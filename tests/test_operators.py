"""Test the distributed operators against simple reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.analytics import affinity
from tallyhouse.operators import groups, ranking, sequences
from tallyhouse.operators.baskets import TIER_LIMITS, Baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.linear import solve_symmetric
from tallyhouse.plans import baskets as basket_jobs
from tallyhouse.runtime import materialize
from tests.scoring import exact_page_rank
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of


@pytest.fixture
def skewed(spark, settings, monkeypatch):
    """Skewed data (one key has half the rows) with many ties, slices and partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sequences, "SLICE_BITS", 3)
    rng = Random(0)
    rows = [
        (
            row_id,
            rng.choice((0, rng.randrange(30))),
            rng.choice((0, rng.randint(-5, 5), rng.randint(-(10**4), 10**4))),
            f"mark {row_id}" if rng.random() < 0.05 else None,
        )
        for row_id in rng.sample(range(5000), 1000)
    ]
    return create_df(spark, "id BIGINT, key BIGINT, value BIGINT, mark STRING", rows)


@pytest.mark.parametrize("descending", [False, True])
def test_running_values_match_window_functions(skewed, descending):
    result = sequences.with_running_values(
        sequences.slice_by_sort_order(skewed, "key", "id"),
        ["key"],
        ["id"],
        sums={"total": F.col("value")},
        previous={"last_mark": F.col("mark")},
        descending=descending,
    )
    window = Window.partitionBy("key").orderBy(F.desc("id") if descending else "id")
    last_mark = F.last("mark", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.select("id", F.sum("value").over(window), last_mark)
    assert_same_rows(
        rows_of(result.select("id", "total", "last_mark")), rows_of(expected)
    )


def test_slice_size_does_not_exceed_limit(skewed):
    sizes = (
        sequences.slice_by_sort_order(skewed, "key", "id")
        .groupBy(sequences.SLICE_COLUMN)
        .count()
    )
    assert max(size for _, size in rows_of(sizes)) == 2**sequences.SLICE_BITS


def test_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = sequences.with_row_numbers(skewed, "number", F.desc("value"), "id")
    sorted_df = numbered_df.orderBy(F.desc("value"), "id").select("number")
    assert rows_of(sorted_df) == [(number,) for number in range(1, 1001)]


@pytest.mark.parametrize("descending", [False, True])
def test_ranks_match_window_function(skewed, descending):
    result = ranking.with_rank(skewed, "value", "rank", ["key"], descending)
    window = Window.partitionBy("key").orderBy(
        F.desc("value") if descending else "value"
    )
    expected = skewed.select("id", F.rank().over(window))
    assert_same_rows(rows_of(result.select("id", "rank")), rows_of(expected))


@pytest.mark.parametrize("within", [[], ["key"]])
def test_top_n_keeps_all_ties(skewed, within):
    df = skewed.filter("value <= 0 OR value > 9900")
    window = Window.partitionBy(*within).orderBy(F.desc("value"))
    expected = df.withColumn("rank", F.rank().over(window))
    result = rows_of(ranking.top_n_with_ties(df, "value", "rank", 10, within))
    assert len(result) > 300
    assert_same_rows(result, rows_of(expected.filter("rank <= 10")))


def test_group_aggregates_match_window_functions(skewed):
    aggregates = {"low": (F.min, "value"), "size": (F.sum, F.lit(1))}
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.min("value").over(window), F.count("*").over(window)
    )
    result = groups.with_group_aggregates(skewed, ["key"], "id", aggregates)
    assert_same_rows(rows_of(result), rows_of(expected))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(0).sample(range(-500, 500), 400)
    chain = nodes[:150]
    star = nodes[150:398]
    pair = nodes[398:]
    star_edges = [(star[0], node) for node in star]
    edges = [*zip(chain, chain[1:]), *star_edges, pair, pair[::-1], (900, 900)]
    result = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in sorted(group)[1:]
    ]
    assert_same_rows(rows_of(result), expected)


def test_solver_converges_or_raises(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 2]])
    targets = [1.0, 2.0, 3.0]
    diagonal = zip(range(3), matrix.diagonal(), targets)
    equations = create_df(spark, "id INT, diagonal DOUBLE, target DOUBLE", diagonal)
    off_diagonal = [
        (*idx, entry) for idx, entry in np.ndenumerate(matrix) if idx[0] != idx[1]
    ]

    def multiply(vector):
        terms = create_df(spark, "row INT, id INT, entry DOUBLE", off_diagonal).join(
            vector, "id"
        )
        return terms.selectExpr("row AS id", "entry * value AS value")

    solution = solve_symmetric(equations, multiply, tolerance=1e-12).select(
        "id", "solution"
    )
    assert_same_rows(
        rows_of(solution), enumerate(np.linalg.solve(matrix, targets).tolist())
    )
    with pytest.raises(ArithmeticError):
        solve_symmetric(equations, multiply, tolerance=1e-12, max_steps=1)


@pytest.fixture(scope="module")
def orders():
    """Orders of 1 to 45 line items, including duplicate products and two identical large orders."""
    rng = Random(0)
    sizes = [1, 2, 2, 3, 4] * 20 + [6, 8, 10, 14] * 3 + [30, 45]
    product_lists = [rng.choices(range(-5, size + 12), k=size) for size in sizes]
    return [*product_lists, product_lists[-1], [100] * 20, [101, 102] * 10]


@pytest.fixture(
    scope="module", params=[TIER_LIMITS, (4, 15), (0,)], ids=["none", "two", "all"]
)
def baskets(spark, orders, request):
    """The same orders with no bulk tiers, two bulk tiers, or every order treated as bulk."""
    items = [
        (order_id, product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    items += [(None, 1), (None, 2), (0, None)]
    return Baskets(
        create_df(spark, "order_id BIGINT, product_id BIGINT", items), request.param
    )


def test_pair_counts_are_independent_of_tiers(baskets, orders):
    counts = Counter(
        pair for order in orders for pair in combinations(sorted(set(order)), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_same_rows(rows_of(baskets.frequent_pairs(3)), expected)
    assert baskets.count() == len(orders)


def assert_page_rank(result, orders):
    expected = exact_page_rank([set(order) for order in orders])
    assert {
        product: (neighbours, score) for product, neighbours, score in rows_of(result)
    } == {
        product: (neighbours, pytest.approx(score, rel=1e-3))
        for product, (neighbours, score) in expected.items()
    }


def test_centrality_is_independent_of_tiers(baskets, orders):
    assert_page_rank(affinity.product_centrality(baskets), orders)


def test_centrality_matches_exact_page_rank_on_sample_data(spark, sample_dir):
    query = """SELECT list(product_id) FROM order_items
               WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id"""
    orders = [products for (products,) in query_duckdb(sample_dir, query)]
    assert_page_rank(basket_jobs.product_centrality(spark, sample_dir), orders)


def test_full_catalogue_order_is_not_exploded_into_pairs(spark):
    size = 200_000
    bulk_order = spark.range(size).selectExpr("0L AS order_id", "id AS product_id")
    small_orders = spark.range(2, 6).selectExpr(
        "id DIV 2 AS order_id", "id % 2 AS product_id"
    )
    baskets = Baskets(bulk_order.union(small_orders))
    assert rows_of(baskets.frequent_pairs(3)) == [(0, 1, 3)]
    counts = (
        baskets.companions(baskets.ordinary_pairs())
        .groupBy("neighbours", "weight")
        .count()
    )
    assert_same_rows(
        rows_of(counts), [(size - 1, size - 1, size - 2), (size - 1, size + 1, 2)]
    )


def test_overlapping_bulk_orders_materialize_each_candidate_pair_at_most_once(
    spark, monkeypatch
):
    rng = Random(1)
    orders = [sorted(rng.sample(range(2000), 520)) for _ in range(6)]
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "tallyhouse.operators.baskets.materialize", materialize_and_count
    )
    monkeypatch.setattr("tallyhouse.operators.baskets.TILE_ROWS", 8)
    items = [
        (order_id, product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    result = Baskets(
        create_df(spark, "order_id BIGINT, product_id BIGINT", items)
    ).frequent_pairs(3)

    pair_counts = Counter(pair for order in orders for pair in combinations(order, 2))
    assert_same_rows(
        rows_of(result), [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    )
    # Six orders have 42 subsets of size three or more.
    assert row_counts[-1] <= 42 * 43 / 2 and max(row_counts) <= len(items)


def test_finds_frequent_itemsets_of_all_sizes_despite_very_large_basket(spark):
    itemset = (-3, 2, 10, 11, 200)
    rows = [(basket, item) for basket in range(4) for item in itemset]
    rows += [(99, item) for item in range(-3, 1500)] * 5
    expected = [
        (",".join(map(str, items)), size, 5)
        for size in range(2, 6)
        for items in combinations(itemset, size)
    ]
    result = find_frequent_itemsets(
        create_df(spark, "basket BIGINT, item BIGINT", rows), min_baskets=5
    )
    assert_same_rows(rows_of(result), expected)
