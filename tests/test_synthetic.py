"""Synthetic data is deterministic and has the expected value ranges and distributions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyhouse import load_tables
from tallyhouse.plans import demo
from tallyhouse.sources import synthetic
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_text,
    query_duckdb,
    rows_of,
)


def assert_matches_distribution(values, choices):
    """Assert that `values` follows the distribution of `choices`, where repeats act as weights.

    Both must have the same distinct values, and each observed count must be within
    five standard deviations of its expected count.
    """
    observed_counts = Counter(values)
    weights = Counter(choices)
    assert set(observed_counts) == set(weights)
    for choice, weight in weights.items():
        probability = weight / weights.total()
        expected_count = observed_counts.total() * probability
        assert abs(observed_counts[choice] - expected_count) <= 5 * math.sqrt(
            expected_count * (1 - probability)
        )


def test_customers_have_expected_values_and_distribution(spark):
    rows = sorted(rows_of(synthetic.generate_customers(spark, 12_000)))
    assert [row[0] for row in rows] == list(range(1, 12_001))
    assert rows[6][:3] == (7, "Customer_0007", "cust7@example.com")
    assert rows[-1][1] == "Customer_12000"
    region_segment_pairs = [
        (region, segment) for region in range(1, 6) for segment in synthetic.SEGMENTS
    ]
    assert_matches_distribution((row[3:] for row in rows), region_segment_pairs)


def test_orders_have_expected_values_and_distribution(spark, sample_dir):
    row_counts_sql = (
        "SELECT (SELECT count(*) FROM customers), (SELECT count(*) FROM sales_orders)"
    )
    [(customer_count, order_count)] = query_duckdb(sample_dir, row_counts_sql)
    order_ids, customer_ids, order_dates, ship_dates, statuses = zip(
        *rows_of(demo.generate_orders(spark, sample_dir))
    )
    assert sorted(order_ids) == list(range(1, order_count + 1))
    assert 1 <= min(customer_ids) <= max(customer_ids) <= customer_count
    assert demo.generate_customers(spark, sample_dir).count() == customer_count
    assert_matches_distribution(
        order_dates, [date(2024, 1, 1) + timedelta(days) for days in range(730)]
    )
    assert_matches_distribution(
        ((end - start).days for start, end in zip(order_dates, ship_dates)), range(1, 8)
    )
    assert set(statuses) == {"Completed"}


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_generates_items_for_given_orders_and_products(spark, request, dataset):
    input_dir = request.getfixturevalue(dataset)
    prices = dict(
        query_duckdb(input_dir, "SELECT product_id, unit_price FROM products")
    )
    items = rows_of(demo.generate_order_items(spark, input_dir))
    item_ids, order_ids, product_ids, quantities, discounts, _ = zip(*items)
    assert len(set(item_ids)) == len(set(zip(order_ids, product_ids))) == len(items)
    assert {(order_id,) for order_id in order_ids} == set(
        query_duckdb(input_dir, "SELECT order_id FROM sales_orders")
    )
    assert_matches_distribution(Counter(order_ids).values(), range(1, 6))
    assert_matches_distribution(product_ids, list(prices))
    assert_matches_distribution(quantities, range(1, 11))
    assert_matches_distribution(
        discounts, [Decimal(percent) / 100 for percent in (0, 0, 0, 5, 10, 15, 20)]
    )
    for _, _, product_id, quantity, discount, revenue in items:
        unrounded_revenue = prices[product_id] * quantity * (1 - discount)
        assert revenue == unrounded_revenue.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("catalogue_size", [0, 1, 2])
def test_items_per_order_do_not_exceed_product_count(spark, catalogue_size):
    products = synthetic.generate_products(spark).filter(
        f"product_id <= {catalogue_size}"
    )
    items = synthetic.generate_order_items(
        synthetic.generate_orders(spark, 100), products
    )
    items_per_order = Counter(order_id for _, order_id, *_ in rows_of(items))
    assert set(items_per_order.values()) == set(range(1, catalogue_size + 1))
    assert len(items_per_order) == (100 if catalogue_size else 0)


@pytest.mark.parametrize("dataset", ["tiny_dir", "awkward_dir"])
def test_items_depend_on_seed_but_not_on_partitioning(spark, request, dataset):
    tables = load_tables(spark, request.getfixturevalue(dataset))

    def generate_items(num_partitions, seed):
        inputs = (
            df.repartition(num_partitions) for df in (tables.orders, tables.products)
        )
        return sorted(rows_of(synthetic.generate_order_items(*inputs, seed)))

    assert (
        generate_items(1, seed=42)
        == generate_items(7, seed=42)
        != generate_items(1, seed=43)
    )


def test_demo_dataset_overwrites_previous_output_and_is_consistent(
    spark, tiny_dir, tmp_path
):
    demo.generate_demo_dataset(spark, tiny_dir, str(tmp_path))
    summary = demo.generate_demo_dataset(
        spark, tiny_dir, str(tmp_path), customers=500, orders=3500
    )
    [(*row_counts, item_count, violation_count)] = rows_of(summary)
    assert (row_counts, violation_count) == ([5, 500, 20, 3500], 0)
    assert abs(item_count - 3 * 3500) <= 8 * math.sqrt(3500)
    assert_same_rows(
        query_duckdb(tmp_path, "SELECT category, count(*) FROM products GROUP BY ALL"),
        [("Technology", 8), ("Furniture", 5), ("Office Supplies", 7)],
    )
    # An average order has 3 line items of 5.5 units each at the mean list price, discounted by 1/14.
    [(mean_price,)] = query_duckdb(
        tmp_path, "SELECT avg(unit_price)::DOUBLE FROM products"
    )
    [(mean_order_value,)] = query_duckdb(
        tmp_path, "SELECT avg(revenue)::DOUBLE FROM purchases"
    )
    assert mean_order_value == pytest.approx(3 * 5.5 * mean_price * 13 / 14, rel=0.08)


def test_generates_no_orders_without_customers(spark, tiny_dir):
    summary = demo.generate_demo_dataset(spark, tiny_dir, customers=0)
    assert collect_as_text(summary) == ["5, 0, 20, 0, 0, 0"]


def test_products_have_expected_categories_and_price_range(spark):
    product_ids, names, categories, _, prices = zip(
        *rows_of(synthetic.generate_products(spark))
    )
    assert product_ids == tuple(range(1, 21)) and len(set(names)) == 20
    assert Counter(categories) == {
        "Technology": 8,
        "Furniture": 5,
        "Office Supplies": 7,
    }
    assert (min(prices), max(prices)) == (Decimal("5.99"), Decimal("1299.99"))


def test_adding_max_bigint_order_id_preserves_items_of_earlier_orders(spark):
    def generate_items(*order_ids):
        orders = create_df(spark, "order_id BIGINT", zip(order_ids))
        return set(rows_of(synthetic.generate_order_items(orders, products)))

    products = synthetic.generate_products(spark)
    assert generate_items(-(2**63), 5, 9) < generate_items(-(2**63), 5, 9, 2**63 - 1)
    assert generate_items(5, 9) < generate_items(5, 9, 2**63 - 1)


def test_items_from_generate_tables_match_generate_order_items(spark):
    tables = synthetic.generate_tables(spark, customers=5, orders=40)
    expected_items = synthetic.generate_order_items(tables.orders, tables.products)
    assert_same_rows(rows_of(tables.items), rows_of(expected_items))
