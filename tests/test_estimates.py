"""Approximate results stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from tallyhouse import SalesTables, load_tables
from tallyhouse.analytics import estimates
from tallyhouse.plans import estimates as jobs
from tests import datasets
from tests.support import assert_same_rows, query_duckdb, rows_of


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_within_error_bound(spark, folder):
    exact_sql = """
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM wide_lines)
        WHERE has_product AND customer_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        tuple(key): count for *key, count in query_duckdb(folder, exact_sql)
    }
    estimated = rows_of(jobs.approx_unique_customers(spark, folder))
    assert_same_rows([row[:3] for row in estimated], exact_counts)
    for *key, estimate in estimated:
        assert estimate == pytest.approx(exact_counts[tuple(key)], rel=0.05)


def test_approx_unique_customers_ignores_duplicate_line_items(spark, large_dir):
    original = load_tables(spark, large_dir)
    items = original.items.union(original.items.filter("discount > 0")).repartition(5)
    duplicated = SalesTables.of(
        products=original.products, sales_orders=original.orders, order_items=items
    )
    first, second = (
        estimates.approx_unique_customers(estimates.buyer_sketches(tables)).drop(
            "line_items"
        )
        for tables in (original, duplicated)
    )
    assert_same_rows(rows_of(first), rows_of(second))


def test_order_value_quantiles(spark, folder):
    assert_quantiles(spark, folder)


def test_quantiles_of_amounts_beyond_float_precision(spark, tmp_path):
    orders = [(order_id, 1, "2024-01-01", "", None) for order_id in range(3000)]
    items = [(n, n, 1, 1, "0", f"{9 * 10**17 + n // 4}e-2") for n in range(3000)]
    tables = {**datasets.TINY_DATASET, "sales_orders": orders, "order_items": items}
    assert_quantiles(spark, datasets.write(tmp_path, tables))


def assert_quantiles(spark, folder):
    exact_sql = "SELECT segment, year(order_day), count(*), list(revenue) FROM purchases GROUP BY ALL"
    groups = {row[:3]: row[3] for row in query_duckdb(folder, exact_sql)}
    estimated = rows_of(jobs.approx_order_value_quantiles(spark, folder))
    assert_same_rows([row[:3] for row in estimated], groups)
    for row in estimated:
        values = groups[row[:3]]
        assert row[3] <= row[4] <= row[5]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (
                quantile + 0.002
            ) * len(values)
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.002
            ) * len(values)


def assert_best_sellers(estimated, exact):
    total_lines = sum(exact.values())
    assert all(
        product in estimated
        for product in exact
        if exact[product] >= 0.002 * total_lines
    )
    for product, estimate in estimated.items():
        assert exact[product] >= 0.001 * total_lines
        assert abs(estimate - exact[product]) <= 0.001 * total_lines


def test_best_sellers(spark, folder):
    exact_sql = "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1"
    estimated = rows_of(jobs.approx_best_sellers(spark, folder))
    assert_best_sellers(dict(estimated), dict(query_duckdb(folder, exact_sql)))


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id < 300 THEN -2 ELSE id END AS product_id"
    )
    items = spark.range(0, 300_000, numPartitions=6).selectExpr(product_expr)
    estimated = dict(rows_of(estimates.approx_best_sellers(items)))
    assert list(estimated) == [-1]
    assert_best_sellers(estimated, dict(rows_of(items.groupBy("product_id").count())))


def test_sample_contains_complete_orders_and_estimates_monthly_revenue(
    spark, folder, tmp_path
):
    estimated = rows_of(jobs.sampled_revenue_estimate(spark, folder, str(tmp_path)))
    tables = load_tables(spark, folder)
    sample = load_tables(spark, f"{tmp_path}/sample")
    expected_items = tables.items.join(sample.orders, "order_id", "left_semi")
    assert_same_rows(
        rows_of(sample.items), rows_of(expected_items.select(*sample.items.columns))
    )

    exact_sql = """
        SELECT month, count(*), sum(value), sqrt(sum(value * value))
        FROM (SELECT month, order_id, coalesce(sum(revenue), 0)::DOUBLE AS value
              FROM wide_orders LEFT JOIN order_items USING (order_id) GROUP BY ALL)
        GROUP BY ALL"""
    monthly_stats = {row[:2]: row[2:] for row in query_duckdb(folder, exact_sql)}
    assert_same_rows([row[:2] for row in estimated], monthly_stats)
    for month, order_count, sample_size, estimate in estimated:
        revenue, l2_norm = monthly_stats[month, order_count]
        assert abs(sample_size - order_count / 10) <= 2 + 1.8 * math.sqrt(order_count)
        assert abs(float(estimate) - revenue) <= 18 * l2_norm
