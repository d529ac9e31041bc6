"""Least-squares regressions fitted from aggregates of the sales tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.shipping import shipped_orders
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables


def discount_response(tables: SalesTables) -> DataFrame:
    """Regress quantity on discount for each category, using line items with a positive quantity.

    Moments are computed per product and pooled around the category means. This avoids shuffling
    the line items and preserves precision for large quantities.
    """
    x = F.col("discount").cast("double")
    y = F.col("quantity").cast("double")
    n = F.col("lines")
    product_stats = materialize(
        tables.items.filter(F.isnotnull("discount") & (F.col("quantity") > 0))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.avg(x).alias("x"),
            F.avg(y).alias("y"),
            F.var_pop(x).alias("xx"),
            F.var_pop(y).alias("yy"),
            F.covar_pop(x, y).alias("xy"),
            *(F.min(name).alias(f"min_{name}") for name in ("discount", "quantity")),
            *(F.max(name).alias(f"max_{name}") for name in ("discount", "quantity")),
        )
        .join(tables.products.select("product_id", "category"), "product_id")
    )
    category_stats = materialize(
        product_stats.groupBy("category").agg(
            (F.sum(n * F.col("x")) / F.sum(n)).alias("mean_x"),
            (F.sum(n * F.col("y")) / F.sum(n)).alias("mean_y"),
            (F.min("min_discount") < F.max("max_discount")).alias("x_varies"),
            (F.min("min_quantity") < F.max("max_quantity")).alias("y_varies"),
        )
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    ss_xx = F.sum(n * (F.col("xx") + dx * dx))
    ss_yy = F.sum(n * (F.col("yy") + dy * dy))
    ss_xy = F.sum(n * (F.col("xy") + dx * dy))
    both_vary = F.col("x_varies") & F.col("y_varies")
    slope = F.when(both_vary, F.try_divide(ss_xy, ss_xx)).when(F.col("x_varies"), 0.0)
    return (
        product_stats.join(category_stats, "category")
        .groupBy(*category_stats.columns)
        .agg(
            F.sum(n).alias("line_items"),
            (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
            slope.alias("slope"),
            F.when(both_vary, F.try_divide(ss_xy * ss_xy, ss_xx * ss_yy)).alias(
                "r_squared"
            ),
        )
        .select("category", "line_items", "intercept", "slope", "r_squared")
    )


def shipping_days_model(tables: SalesTables) -> DataFrame:
    """Model expected shipping days as the sum of region, segment and weekday fixed effects.

    Orders are aggregated into one weighted cell per combination, so the fit never rescans them.
    Segments are free text and may have high cardinality, so their effects are absorbed by demeaning
    within each segment. That leaves one equation per region and weekday, regardless of data volume.
    """
    orders = F.col("total_orders")
    days = F.col("days")
    weekday = (F.weekday("order_date") + 1).cast("bigint").alias("order_weekday")
    segment_window = Window.partitionBy("segment")
    cells = materialize(
        shipped_orders(tables)
        .groupBy("region_id", "segment", weekday)
        .agg(F.count("*").alias("total_orders"), F.sum("days_to_ship").alias("days"))
        .withColumn("segment_orders", F.sum(orders).over(segment_window))
    )

    def segment_mean(total: Column) -> Column:
        return F.sum(total).over(segment_window) / F.col("segment_orders")

    levels = [
        F.format_string(f"{name}=%d", name) for name in ("region_id", "order_weekday")
    ]
    demeaned = cells.withColumn("excess", days - orders * segment_mean(days))
    coefficients = _solve(_normal_equations(demeaned, F.array(*levels)).collect())
    effects = F.create_map(
        *(F.lit(part) for pair in coefficients.items() for part in pair)
    )
    effect = sum(effects.cast("map<string, double>")[level] for level in levels)
    return cells.select(
        "region_id",
        "segment",
        "order_weekday",
        orders,
        (days / orders).alias("avg_days"),
        (effect + segment_mean(days - orders * effect)).alias("expected_days"),
    )


def _normal_equations(cells: DataFrame, levels: Column) -> DataFrame:
    """Sum the order count, absorbed segment term and demeaned days per pair of factor levels."""
    by_level = cells.withColumn("level", F.explode(levels))
    segment_levels = F.collect_list(F.struct("level", "orders")).over(
        Window.partitionBy("segment")
    )
    absorbed = F.col("orders") / F.col("segment_orders") * F.col("other_orders")
    absorbed_terms = (
        by_level.groupBy("segment", "segment_orders", "level")
        .agg(F.sum("total_orders").alias("orders"))
        .withColumn("fellows", segment_levels)
        .select("*", F.inline("fellows").alias("other", "other_orders"))
        .select("level", "other", absorbed.alias("absorbed"))
    )
    return (
        union_all([by_level.withColumn("other", F.explode(levels)), absorbed_terms])
        .groupBy("level", "other")
        .agg(*map(F.sum, ("total_orders", "absorbed", "excess")))
    )


def _solve(entries: list[Row]) -> dict[str, float]:
    levels = sorted({entry.level for entry in entries})
    index = {level: i for i, level in enumerate(levels)}
    matrix = np.zeros((len(levels), len(levels)))
    rhs, scale = np.zeros((2, len(levels)))
    for level, other, orders, absorbed, demeaned_days in entries:
        matrix[index[level], index[other]] = (orders or 0) - absorbed
        if level == other:
            rhs[index[level]], scale[index[level]] = demeaned_days, orders**0.5
    # Scale by order count so the eigenvalue cutoff does not treat a rare level as collinear.
    eigvals, eigvecs = np.linalg.eigh(matrix / np.outer(scale, scale))
    eigvals, eigvecs = eigvals[eigvals > 1e-12], eigvecs[:, eigvals > 1e-12]
    effects = eigvecs @ (eigvecs.T @ (rhs / scale) / eigvals) / scale
    return dict(zip(levels, effects.tolist()))
