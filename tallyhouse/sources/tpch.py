"""An adapter from the TPC-H schema to the sales schema.

Amounts are read as floats and cast to decimals before any arithmetic. Non-finite values and values
that overflow the target type become null, as does anything derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import to_global_row_numbers
from tallyhouse.schema import (
    CUSTOMERS,
    FRACTION,
    ITEMS,
    MONEY,
    ORDERS,
    PRODUCTS,
    REGIONS,
    LONG,
    SalesTables,
)
from tallyhouse.sources.formats import read_dataset
from tallyhouse.sources.tables import conform_table

# The columns that the adapter reads from each source table.
SOURCE_SCHEMAS = {
    "region": "r_regionkey BIGINT, r_name STRING",
    "nation": "n_nationkey BIGINT, n_regionkey BIGINT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey BIGINT, c_mktsegment STRING",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_retailprice DOUBLE",
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP_NTZ"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE,"
        " l_discount DOUBLE, l_shipdate TIMESTAMP_NTZ"
    ),
}


def from_tpch(
    spark: SparkSession, folder: str, assign_item_ids: bool = True
) -> SalesTables:
    """Read the TPC-H tables in `folder` and map them to the five sales tables.

    Source line items have no key, so `item_id` is a surrogate key: the row's position across files
    sorted by name. This needs only a row count per file, with no shuffle. No report uses the id;
    set `assign_item_ids` to false to leave it null and skip the count.
    """

    def read_source(name: str) -> DataFrame:
        return read_dataset(spark, folder, name, SOURCE_SCHEMAS[name])

    adapters = {
        REGIONS: lambda: read_source("region").toDF("region_id", "region_name"),
        CUSTOMERS: lambda: _to_customers(
            read_source("customer"), read_source("nation")
        ),
        PRODUCTS: lambda: _to_products(read_source("part")),
        ORDERS: lambda: _orders(read_source("orders"), read_source("lineitem")),
        ITEMS: lambda: _items(read_source("lineitem"), assign_item_ids),
    }
    return SalesTables(lambda table: conform_table(adapters[table](), table))


def _to_customers(customer_df: DataFrame, nation_df: DataFrame) -> DataFrame:
    return customer_df.join(
        nation_df, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    ).select(
        F.col("c_custkey").alias("customer_id"),
        F.col("c_name").alias("customer_name"),
        F.col("n_regionkey").alias("region_id"),
        F.col("c_mktsegment").alias("segment"),
    )


def _to_products(part_df: DataFrame) -> DataFrame:
    return part_df.select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.col("p_brand").alias("sub_category"),
        F.col("p_retailprice").try_cast(MONEY).alias("unit_price"),
    )


def _orders(orders_df: DataFrame, lineitem_df: DataFrame) -> DataFrame:
    """Map TPC-H orders, using the latest line item ship date, or null if there are no line items."""
    ship_dates_df = lineitem_df.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.max("l_shipdate").cast("date").alias("ship_date")
    )
    return orders_df.join(ship_dates_df, "o_orderkey", "left").select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        "ship_date",
        F.col("o_orderstatus").alias("status"),
    )


def _items(lineitem_df: DataFrame, assign_item_ids: bool) -> DataFrame:
    if assign_item_ids:
        position_cols = {
            "file": F.col("_metadata.file_path"),
            "item_id": F.col("_metadata.row_index"),
        }
        items_df = to_global_row_numbers(
            lineitem_df.withColumns(position_cols), "file", "item_id"
        )
    else:
        items_df = lineitem_df.withColumn("item_id", F.lit(None))
    discount = F.col("l_discount").try_cast(FRACTION)
    revenue = F.col("l_extendedprice").try_cast(MONEY) * (1 - discount)
    return items_df.select(
        "item_id",
        F.col("l_orderkey").alias("order_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").try_cast("decimal(19,0)").try_cast(LONG).alias("quantity"),
        discount.alias("discount"),
        revenue.try_cast(MONEY).alias("revenue"),
    )
