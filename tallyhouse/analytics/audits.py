"""Revenue audits: pricing errors, referential integrity, unsettled orders and duplicate orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.fingerprints import multiset_fingerprint
from tallyhouse.functions.money import line_revenue, total
from tallyhouse.operators.groups import find_duplicate_keys
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables

LINE_CONTENT_COLUMNS = ("product_id", "quantity", "discount", "revenue")
UNSETTLED_STATUSES = ("cancelled", "returned", "pending")


def line_revenue_audit(tables: SalesTables) -> DataFrame:
    """Find line items whose revenue does not match list price, quantity and discount (0 if null)."""
    discount = F.coalesce("discount", F.lit(0).cast("decimal(5,4)"))
    expected = line_revenue(F.col("unit_price"), F.col("quantity"), discount)
    return (
        tables.items.join(tables.products, "product_id")
        .select("item_id", "product_id", "revenue", expected.alias("expected_revenue"))
        .filter(F.col("revenue") != F.col("expected_revenue"))
        .withColumn("difference", F.col("revenue") - F.col("expected_revenue"))
    )


def revenue_reconciliation(tables: SalesTables) -> DataFrame:
    """Reconcile report totals by grouping line items by first unmatched key and `has_product`.

    Line items are joined to orders, customers and regions in turn. Each join is preceded by an
    aggregation on its join key, so null and hot keys contribute only a few rows.
    """
    parent_joins = {
        "no_order": (tables.orders, "order_id"),
        "no_customer": (tables.customers, "customer_id"),
        "no_region": (tables.regions, "region_id"),
    }
    measures = (
        F.coalesce(F.sum("line_items"), F.lit(0)).alias("line_items"),
        total("total_revenue").alias("total_revenue"),
    )
    known_products = tables.products.select("product_id", F.lit(True).alias("found"))
    lines = tables.items.join(known_products, "product_id", "left").select(
        "order_id",
        F.lit("complete").alias("order_path"),
        F.isnotnull("found").alias("has_product"),
        F.lit(1).alias("line_items"),
        F.col("revenue").alias("total_revenue"),
    )
    for reason, (parent, join_key) in parent_joins.items():
        is_first_unmatched = (F.col("order_path") == "complete") & F.isnull("found")
        lines = (
            lines.groupBy(join_key, "order_path", "has_product")
            .agg(*measures)
            .join(parent.withColumn("found", F.lit(True)), join_key, "left")
            .withColumn(
                "order_path",
                F.when(is_first_unmatched, reason).otherwise(F.col("order_path")),
            )
        )

    group_keys = [
        F.struct(
            F.lit(path).alias("order_path"), F.lit(has_product).alias("has_product")
        )
        for path in ("complete", *parent_joins)
        for has_product in (True, False)
    ]
    all_groups = lines.sparkSession.tvf.inline(F.array(*group_keys))
    return (
        union_all([lines, all_groups])
        .groupBy("order_path", "has_product")
        .agg(*measures)
        .orderBy("order_path", "has_product")
    )


def net_revenue(tables: SalesTables) -> DataFrame:
    """Return monthly revenue before and after deducting cancelled, returned and pending orders.

    Reported revenue includes every status. Status matching ignores case and surrounding spaces.
    """
    status = F.lower(F.trim("status"))
    deductions = {f"{name}_revenue": status == name for name in UNSETTLED_STATUSES}
    return (
        rollups.aggregate_lines_by_order(tables.items)
        .join(rollups.parse_order_dates(tables.orders), "order_id")
        .groupBy(F.trunc("order_date", "month").alias("month_start"), "status")
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy(month_label(F.col("month_start")).alias("month"))
        .agg(
            total("revenue").alias("reported_revenue"),
            *(
                total(F.when(cond, F.col("revenue"))).alias(name)
                for name, cond in deductions.items()
            ),
        )
        .withColumn(
            "net_revenue", F.col("reported_revenue") - sum(map(F.col, deductions))
        )
        .orderBy("month")
    )


def duplicate_orders(tables: SalesTables) -> DataFrame:
    """Find orders with the same customer, raw date string and line items as a lower-id order.

    A line item fingerprint matches each order to one candidate original, avoiding an all-pairs
    comparison. Candidate pairs are then verified line by line.
    """
    headers = tables.orders.select("order_id", "customer_id", "order_date").dropna()
    fingerprints = tables.items.groupBy("order_id").agg(
        F.count("*").alias("line_items"),
        multiset_fingerprint(*LINE_CONTENT_COLUMNS).alias("fingerprint"),
    )
    orders = materialize(fingerprints.join(headers, "order_id"))
    match_keys = ["customer_id", "order_date", "line_items", "fingerprint"]
    candidates = materialize(
        orders.join(
            find_duplicate_keys(orders, match_keys, "order_id", "original_order_id"),
            match_keys,
        )
        .filter(F.col("order_id") > F.col("original_order_id"))
        .select("order_id", "original_order_id", "line_items")
    )
    return _confirm_duplicates(candidates, tables.items)


def _confirm_duplicates(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Return candidates with the same multiset of line items as their original, with revenue."""
    pair_ids = F.explode(F.array("order_id", "original_order_id"))
    order_ids = materialize(candidates.select(pair_ids.alias("order_id")).distinct())
    line_counts = materialize(
        items.groupBy("order_id", *LINE_CONTENT_COLUMNS)
        .count()
        .join(order_ids, "order_id", "left_semi")
        .select("order_id", F.struct(*LINE_CONTENT_COLUMNS, "count").alias("line"))
    )
    original_line_counts = line_counts.withColumnRenamed(
        "order_id", "original_order_id"
    )
    return (
        candidates.join(line_counts, "order_id")
        .join(original_line_counts, ["original_order_id", "line"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(
            total(F.col("line.revenue") * F.col("line.count")).alias("revenue"),
            F.sum("line.count").alias("matching_lines"),
        )
        .filter(F.col("matching_lines") == F.col("line_items"))
        .drop("matching_lines")
    )


def imported_revenue(
    orders: DataFrame, items: DataFrame, is_imported: Column
) -> DataFrame:
    """Return monthly revenue and order counts, plus the count and revenue of imported line items."""
    order_totals = items.groupBy("order_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count_if(is_imported).alias("imported_lines"),
        F.sum(F.when(is_imported, F.col("revenue"))).alias("imported_revenue"),
    )
    return (
        order_totals.join(rollups.parse_order_dates(orders).hint("merge"), "order_id")
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            total("revenue").alias("total_revenue"),
            F.count("*").alias("total_orders"),
            F.sum("imported_lines").alias("imported_lines"),
            total("imported_revenue").alias("imported_revenue"),
        )
        .orderBy("month")
    )
