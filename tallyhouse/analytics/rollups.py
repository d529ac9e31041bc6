"""Line item aggregates by order, month, customer, region, product and category.

Reports are built on these rollups. Each one pre-aggregates by the join key, so a skewed key such as
a walk-in account or a best seller enters the join as one row. A report joins only the tables it
needs, because every inner join drops line items with a null or unmatched foreign key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.money import AMOUNT_TYPE, total
from tallyhouse.operators.spreading import (
    SHARD,
    crowded_keys,
    join_evenly,
    spread_evenly,
    tasks_for,
)
from tallyhouse.runtime import materialize, thread_safe_cache
from tallyhouse.schema import ORDERS, SalesTables

Rollup = Callable[[SalesTables], DataFrame]


class SharedRollups(SalesTables):
    """A `SalesTables` wrapper that materializes each rollup once for reuse across reports."""

    def __init__(self, tables: SalesTables):
        super().__init__(tables.__getitem__)
        self.stored = thread_safe_cache(lambda rollup: materialize(rollup(self)))


def _shared_rollup(rollup: Rollup) -> Rollup:
    @wraps(rollup)
    def wrapper(tables: SalesTables) -> DataFrame:
        return (
            tables.stored(rollup)
            if isinstance(tables, SharedRollups)
            else rollup(tables)
        )

    return wrapper


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Parse the date columns of `orders` and add `days_to_ship`. Invalid dates become null."""
    parsed = orders.withColumns(
        {name: parse_date(F.col(name)) for name in ORDERS.dates}
    )
    return parsed.withColumn(
        "days_to_ship", F.datediff("ship_date", "order_date").cast("bigint")
    )


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Parse the date columns and return the orders with a valid order date."""
    return parse_order_dates(orders).filter(F.isnotnull("order_date"))


def get_customers_with_known_region(tables: SalesTables) -> DataFrame:
    """Return the customers whose `region_id` is in the region table.

    Spark estimates an inner join's size as the product of its inputs, and would then broadcast the
    wrong side of the next join. A semi-join preserves the customer table's size estimate.
    """
    return tables.customers.join(tables.regions, "region_id", "left_semi")


def filter_known_customers(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the rows whose `customer_id` is in the customer table."""
    return df.join(tables.customers, "customer_id", "left_semi")


def aggregate_lines_by_order(items: DataFrame) -> DataFrame:
    """Return `line_items` and `revenue` for each order id in `items`."""
    return items.groupBy("order_id").agg(
        F.count("revenue").alias("line_items"), F.sum("revenue").alias("revenue")
    )


@_shared_rollup
def order_totals(tables: SalesTables) -> DataFrame:
    """Return the customer, date, `line_items` and `revenue` of each known order with line items."""
    headers = parse_order_dates(tables.orders).select(
        "order_id", "customer_id", "order_date"
    )
    # Force a sort-merge join. Order files compress so well that Spark would otherwise broadcast
    # millions of rows, which is slower.
    return aggregate_lines_by_order(tables.items).join(
        headers.hint("merge"), "order_id"
    )


def dated_order_totals(tables: SalesTables) -> DataFrame:
    """Return totals for orders with a valid order date."""
    return order_totals(tables).filter(F.isnotnull("order_date"))


def aggregate_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate order totals by `month_start`. Undated orders are grouped under a null month."""
    return orders.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.sum("revenue").cast(AMOUNT_TYPE).alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.sum("line_items").alias("line_items"),
    )


@_shared_rollup
def month_totals(tables: SalesTables) -> DataFrame:
    """Return monthly totals for all line items with a matching order."""
    return aggregate_by_month(order_totals(tables))


@_shared_rollup
def customer_totals(tables: SalesTables) -> DataFrame:
    """Aggregate order totals by customer id, including unmatched and null ids."""
    return (
        order_totals(tables)
        .groupBy("customer_id")
        .agg(
            total("revenue").alias("total_revenue"), F.count("*").alias("total_orders")
        )
    )


def aggregate_by_buyer_group(customer_sales: DataFrame, group_col: str) -> DataFrame:
    """Aggregate customer totals by a customer attribute.

    Each order has one customer and each customer has one group, so plain counts are exact distinct
    counts.
    """
    return customer_sales.groupBy(group_col).agg(
        F.sum("total_orders").alias("total_orders"),
        F.count("*").alias("unique_customers"),
        total("total_revenue").alias("total_revenue"),
    )


@_shared_rollup
def region_id_totals(tables: SalesTables) -> DataFrame:
    """Aggregate all order totals by region id. `region_name` is null for unmatched ids."""
    sales = customer_totals(tables).join(tables.customers, "customer_id", "left")
    return aggregate_by_buyer_group(sales, "region_id").join(
        tables.regions, "region_id", "left"
    )


def region_totals(tables: SalesTables) -> DataFrame:
    """Return totals for each known region with line items."""
    return region_id_totals(tables).filter(F.isnotnull("region_name"))


def region_day_totals(tables: SalesTables) -> DataFrame:
    """Return `revenue` and `total_orders` per known region and valid order date."""
    return (
        dated_order_totals(tables)
        .join(get_customers_with_known_region(tables), "customer_id")
        .groupBy("region_id", "order_date")
        .agg(total("revenue").alias("revenue"), F.count("*").alias("total_orders"))
    )


@_shared_rollup
def product_totals(tables: SalesTables) -> DataFrame:
    """Return totals for each known product with line items, without joining to orders."""
    return (
        tables.items.groupBy("product_id")
        .agg(
            total("revenue").alias("total_revenue"),
            F.sum("quantity").alias("units_sold"),
            F.sum("discount").alias("discount_sum"),
            F.count("discount").alias("discount_count"),
        )
        .join(tables.products, "product_id")
    )


@_shared_rollup
def category_totals(tables: SalesTables) -> DataFrame:
    """Return `total_revenue` and `units_sold` for each category with line items."""
    return (
        product_totals(tables)
        .groupBy("category")
        .agg(
            total("total_revenue").alias("total_revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )


def product_period_totals(tables: SalesTables, period: str) -> DataFrame:
    """Return `revenue`, `units` and `category` per known product and month, quarter or year.

    The result is partitioned by product, with the partition count based on input size, so windows
    partitioned by product need no further shuffle. Skewed products are pre-aggregated in shards.
    """
    partitions = max(tasks_for(tables.items), tasks_for(tables.products))
    group_cols = ("product_id", "period_start")
    order_periods = get_dated_orders(tables.orders).select(
        "order_id", F.trunc("order_date", period).alias("period_start")
    )
    line_items = join_evenly(tables.items, order_periods, ["order_id"], "item_id")
    products = tables.products.select("product_id", "category").repartition(
        partitions, "product_id"
    )
    return (
        spread_evenly(
            line_items,
            crowded_keys(tables.items, ["product_id"]),
            "item_id",
            partitions,
        )
        .groupBy(*group_cols, SHARD)
        .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
        .repartition(partitions, "product_id")
        .groupBy(*group_cols)
        .agg(total("revenue").alias("revenue"), F.sum("units").alias("units"))
        # Product files compress so well that Spark would otherwise broadcast millions of rows.
        .join(products.hint("shuffle_hash"), "product_id")
    )
