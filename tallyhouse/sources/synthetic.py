"""Synthetic sales data for an office goods shop of any size, for demos and load tests.

Rows are generated on the executors, and the output is deterministic for a given seed and sizes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.money import line_revenue
from tallyhouse.operators.sequences import with_row_numbers
from tallyhouse.runtime import materialize, run_concurrently
from tallyhouse.schema import (
    CUSTOMERS,
    FRACTION,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SalesTables,
)
from tallyhouse.sources.tables import conform_table, from_rows

ROWS_PER_TASK = 2_000_000

# Regions, segments and discounts to sample from. Repeating a value increases its weight.
REGION_NAMES = ("North", "South", "East", "West", "Central")
SEGMENTS = ("Consumer", "Corporate", "Home Office")
DISCOUNTS = ("0", "0", "0", "0.05", "0.10", "0.15", "0.20")

MAX_LINES_PER_ORDER = 5
MAX_QUANTITY = 10
MAX_DAYS_TO_SHIP = 7

# List prices for the demo shop's mail room and lobby products, by category and sub-category.
CATALOGUE = {
    ("Office Supplies", "Mailing"): {
        "Parcel Tape, Six Rolls": "17.40",
        "Padded Envelopes": "23.75",
        "Fragile Stickers": "5.99",
        "Poster Tubes": "31.20",
    },
    ("Office Supplies", "Visitors"): {"Lanyards": "11.50", "Guest Book": "27.00"},
    ("Office Supplies", "Safety"): {"First-Aid Kit": "46.80"},
    ("Technology", "Shipping"): {
        "Parcel Scale": "84.00",
        "Barcode Scanner": "128.50",
        "Thermal Label Printer": "215.00",
        "Franking Machine": "940.00",
    },
    ("Technology", "Presentation"): {
        "Short-Throw Projector": "765.00",
        "Laser Pointer": "36.25",
    },
    ("Technology", "Access"): {"Badge Reader": "172.00", "Door Intercom": "289.00"},
    ("Furniture", "Acoustics"): {
        "Soundproof One-Person Phone Booth": "1299.99",
        "Felt Room Divider": "244.00",
    },
    ("Furniture", "Reception"): {
        "Umbrella Stand": "42.60",
        "Waiting Bench": "418.00",
        "Brochure Rack": "97.30",
    },
}


def generate_regions(spark: SparkSession) -> DataFrame:
    """Generate the five regions of the demo shop."""
    return from_rows(spark, REGIONS, enumerate(REGION_NAMES, 1))


def generate_products(spark: SparkSession) -> DataFrame:
    """Generate the twenty products of the demo shop."""
    products = (
        (name, *categories, Decimal(price))
        for categories, prices in CATALOGUE.items()
        for name, price in prices.items()
    )
    return from_rows(
        spark,
        PRODUCTS,
        ((product_id, *row) for product_id, row in enumerate(products, 1)),
    )


def generate_customers(spark: SparkSession, n: int = 500, seed: int = 42) -> DataFrame:
    """Generate customers 1 to `n`, uniformly distributed across regions and segments."""
    rng = DeterministicRandom(seed, "id")
    return _generate_ids(spark, n).select(
        F.col("id").alias("customer_id"),
        F.format_string("Customer_%04d", "id").alias("customer_name"),
        F.format_string("cust%d@example.com", "id").alias("email"),
        rng.between("region", 1, len(REGION_NAMES)).alias("region_id"),
        rng.one_of("segment", SEGMENTS).alias("segment"),
    )


def generate_orders(
    spark: SparkSession,
    n: int = 3500,
    customers: int = 500,
    start_date: str = "2024-01-01",
    num_days: int = 730,
    seed: int = 42,
) -> DataFrame:
    """Generate completed orders 1 to `n`, uniformly distributed across customers and days.

    The result is empty if `customers` is 0.
    """
    rng = DeterministicRandom(seed, "id")
    order_date = F.date_add(
        F.lit(start_date).cast("date"), rng.below("day", num_days).cast("int")
    )
    ship_date = F.date_add(
        order_date, rng.between("shipping", 1, MAX_DAYS_TO_SHIP).cast("int")
    )
    return _generate_ids(spark, n if customers else 0).select(
        F.col("id").alias("order_id"),
        rng.between("customer", 1, customers).alias("customer_id"),
        order_date.alias("order_date"),
        ship_date.alias("ship_date"),
        F.lit("Completed").alias("status"),
    )


def generate_order_items(
    orders: DataFrame, products: DataFrame, seed: int = 42
) -> DataFrame:
    """Generate priced line items for `orders`, sampling distinct `products` for each order.

    Orders and products are first assigned row numbers by id, so their ids need not be contiguous.
    """
    prices_df = products.select("product_id", "unit_price")
    numbered_orders_df, numbered_products_df = run_concurrently(
        orders.sparkSession,
        lambda: with_row_numbers(orders.select("order_id"), "serial", "order_id"),
        lambda: materialize(with_row_numbers(prices_df, "position", "product_id")),
    )
    return _generate_lines(numbered_orders_df, numbered_products_df, seed)


def generate_tables(
    spark: SparkSession, customers: int = 500, orders: int = 3500, seed: int = 42
) -> SalesTables:
    """Generate a complete, consistent dataset with the given numbers of customers and orders."""
    orders_df = generate_orders(spark, orders, customers, seed=seed)
    products_df = generate_products(spark)
    # Generated ids are contiguous from 1, so they can be used as row numbers.
    numbered_orders_df = orders_df.withColumn("serial", F.col("order_id"))
    numbered_products_df = F.broadcast(
        products_df.withColumn("position", F.col("product_id"))
    )
    tables = {
        REGIONS: generate_regions(spark),
        CUSTOMERS: generate_customers(spark, customers, seed),
        PRODUCTS: products_df,
        ORDERS: orders_df,
        ITEMS: _generate_lines(numbered_orders_df, numbered_products_df, seed),
    }
    return SalesTables(lambda table: conform_table(tables[table], table))


def _generate_lines(orders: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Generate line items for orders with a 1-based `serial`, sampling products by `position`."""
    product_count = products.count()
    order_rng = DeterministicRandom(seed, "order_id")
    line_rng = DeterministicRandom(seed, "order_id", "line")
    product_indices = order_rng.distinct_below(
        "product", product_count, min(product_count, MAX_LINES_PER_ORDER)
    )
    line_count = order_rng.between("lines", 1, MAX_LINES_PER_ORDER)
    quantity = F.col("quantity")
    discount = F.col("discount")
    return (
        orders.withColumn(
            "picks",
            F.slice(F.array(*product_indices).cast("array<bigint>"), 1, line_count),
        )
        .select("order_id", "serial", F.posexplode_outer("picks").alias("line", "pick"))
        .join(products, F.col("position") == F.col("pick") + 1)
        .withColumns(
            {
                "item_id": (F.col("serial") - 1) * MAX_LINES_PER_ORDER
                + F.col("line")
                + 1,
                "quantity": line_rng.between("quantity", 1, MAX_QUANTITY),
                "discount": line_rng.one_of(
                    "discount", [*map(Decimal, DISCOUNTS)]
                ).cast(FRACTION),
            }
        )
        .withColumn("revenue", line_revenue(F.col("unit_price"), quantity, discount))
        .select(*ITEMS.columns)
    )


def _generate_ids(spark: SparkSession, n: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
    return spark.range(1, n + 1, numPartitions=num_partitions)
