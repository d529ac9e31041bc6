"""Denormalized tables for BI tools. Unlike the reports, they keep rows with unmatched join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.rollups import parse_order_dates
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import to_amount
from tallyhouse.schema import SalesTables


def order_mart(tables: SalesTables) -> DataFrame:
    """Return one row per order with its line item totals, or zeros if it has no line items."""
    order_totals = tables.items.groupBy("order_id").agg(
        F.count("*").alias("line_items"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        parse_order_dates(tables.orders)
        .join(order_totals, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            month_label(F.col("order_date")).alias("month"),
            "days_to_ship",
            F.coalesce("line_items", F.lit(0)).alias("line_items"),
            F.coalesce("units", F.lit(0)).alias("units"),
            to_amount("revenue").alias("revenue"),
        )
    )


def line_mart(tables: SalesTables) -> DataFrame:
    """Return one row per line item, enriched with order, customer, region and product attributes.

    Orders are joined to customers first, and the wide product text columns are added late, to
    minimize both the number of line item shuffles and the width of the shuffled rows.
    """
    orders = parse_order_dates(tables.orders).join(
        tables.customers, "customer_id", "left"
    )
    return (
        tables.items.join(orders, "order_id", "left")
        .join(tables.products, "product_id", "left")
        .join(tables.regions, "region_id", "left")
        .select(
            "item_id",
            "order_id",
            "order_date",
            "customer_id",
            "segment",
            "region_id",
            "region_name",
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "quantity",
            "discount",
            "revenue",
            month_label(F.col("order_date")).alias("month"),
        )
    )
