"""The twelve standard sales reports, as lazy DataFrames.

Reports include all order statuses, returns and duplicate line items. String comparisons are exact,
and rows are grouped by id, so regions or products with the same name are not merged. Unpartitioned
windows run only on aggregated data: one row per month, region or category.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import month_label, quarter_label, year_label
from tallyhouse.functions.labels import discount_band
from tallyhouse.functions.money import percent, ratio, revenue_per_unit, total
from tallyhouse.operators.ranking import top_n_with_ties, with_rank
from tallyhouse.schema import SalesTables

Report = Callable[[SalesTables], DataFrame]


def monthly_revenue(tables: SalesTables) -> DataFrame:
    """Return revenue and orders per month. `avg_order_value` is mean revenue per *line item*."""
    return format_monthly_report(rollups.month_totals(tables))


def format_monthly_report(month_totals: DataFrame) -> DataFrame:
    """Format monthly totals as the monthly revenue report, with undated sales first."""
    return month_totals.select(
        month_label(F.col("month_start")).alias("month"),
        "total_revenue",
        "total_orders",
        ratio(F.col("total_revenue"), F.col("line_items"), 2).alias("avg_order_value"),
    ).orderBy("month")


def top_products(tables: SalesTables, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue, with units sold and unweighted mean discount."""
    return (
        rollups.product_totals(tables)
        .orderBy(F.desc("total_revenue"), "product_id")
        .limit(n)
        .select(
            "product_name",
            "category",
            "sub_category",
            "units_sold",
            "total_revenue",
            percent(F.col("discount_sum"), F.col("discount_count")).alias(
                "avg_discount_pct"
            ),
        )
    )


def regional_sales(tables: SalesTables) -> DataFrame:
    """Return orders, customers, revenue and revenue share per region, highest revenue first."""
    return (
        rollups.region_totals(tables)
        .withColumn("revenue_share_pct", revenue_share())
        .orderBy(F.desc("total_revenue"), "region_id")
        .select(
            "region_name",
            "total_orders",
            "unique_customers",
            "total_revenue",
            "revenue_share_pct",
        )
    )


def category_revenue(tables: SalesTables) -> DataFrame:
    """Return revenue, units and revenue share per product category, highest revenue first."""
    return (
        rollups.category_totals(tables)
        .withColumn("revenue_share_pct", revenue_share())
        .orderBy(F.desc("total_revenue"), "category")
    )


def segment_kpis(tables: SalesTables) -> DataFrame:
    """Return orders, customers, revenue and mean order value per segment, highest revenue first."""
    customer_totals = rollups.customer_totals(tables).join(
        tables.customers, "customer_id"
    )
    return (
        rollups.aggregate_by_buyer_group(customer_totals, "segment")
        .withColumn(
            "avg_order_value", ratio(F.col("total_revenue"), F.col("total_orders"), 2)
        )
        .orderBy(F.desc("total_revenue"), "segment")
    )


def mom_growth(tables: SalesTables) -> DataFrame:
    """Return month-over-month revenue growth, relative to the previous month with sales."""
    revenue = F.col("revenue")
    prev_revenue = F.col("prev_month_revenue")
    return (
        monthly_revenue(tables)
        .select("month", F.col("total_revenue").alias("revenue"))
        .withColumn("prev_month_revenue", F.lag(revenue).over(Window.orderBy("month")))
        .withColumn("mom_growth_pct", percent(revenue - prev_revenue, prev_revenue))
        .orderBy("month")
    )


def running_total(tables: SalesTables) -> DataFrame:
    """Return cumulative revenue by month, without resetting at year end."""
    window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        monthly_revenue(tables)
        .select("month", F.col("total_revenue").alias("monthly_revenue"))
        .withColumn("running_total", F.sum("monthly_revenue").over(window))
        .orderBy("month")
    )


def region_product_rank(tables: SalesTables) -> DataFrame:
    """Rank the products sold in each region by revenue."""
    # Spark overestimates this join's size and would broadcast the line items without the hint.
    order_regions = tables.orders.join(tables.customers, "customer_id").hint("merge")
    product_sales = (
        tables.items.join(order_regions, "order_id")
        .groupBy("region_id", "product_id")
        .agg(total("revenue").alias("total_revenue"))
        .join(tables.products, "product_id")
    )
    return (
        with_rank(product_sales, "total_revenue", "region_rank", within=["region_id"])
        .join(tables.regions, "region_id")
        .orderBy("region_name", "region_rank", "region_id", "product_id")
        .select(
            "region_name", "product_name", "category", "total_revenue", "region_rank"
        )
    )


def top_customers(tables: SalesTables, n: int = 10) -> DataFrame:
    """Return the top `n` customers by revenue, including ties, among those with a known region."""
    customers = rollups.get_customers_with_known_region(tables).drop("email")
    customer_totals = rollups.customer_totals(tables).join(customers, "customer_id")
    return (
        top_n_with_ties(customer_totals, "total_revenue", "revenue_rank", n)
        .join(tables.regions, "region_id")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "region_name",
            "total_revenue",
            "total_orders",
            "revenue_rank",
        )
        .orderBy("revenue_rank", "customer_id")
    )


def discount_impact(
    tables: SalesTables, edges: Sequence[float] = (0.10, 0.20)
) -> DataFrame:
    """Return line count, revenue and mean line-level revenue per unit for each discount band.

    Revenue per unit is computed to 8 decimal places. Line items with a zero or null quantity are
    excluded from the mean only.
    """
    quantity = F.col("quantity")
    unit_revenue = revenue_per_unit(F.col("revenue"), quantity)
    return (
        tables.items.groupBy(
            discount_band(F.col("discount"), edges).alias("discount_band")
        )
        .agg(
            F.count("*").alias("line_items"),
            total("revenue").alias("total_revenue"),
            ratio(F.sum(unit_revenue), F.count_if(quantity != 0), 2).alias(
                "avg_revenue_per_unit"
            ),
        )
        .orderBy(F.desc("total_revenue"), "discount_band")
    )


def quarterly_revenue(tables: SalesTables) -> DataFrame:
    """Return revenue and orders per calendar quarter.

    Undated sales sort first, labeled `Q4` with a null year.
    """
    month = F.col("month_start")
    return (
        rollups.month_totals(tables)
        .groupBy(year_label(month).alias("year"), quarter_label(month).alias("quarter"))
        .agg(
            total("total_revenue").alias("quarterly_revenue"),
            F.sum("total_orders").alias("total_orders"),
        )
        .orderBy("year", "quarter")
    )


def shipping_days_by_region(tables: SalesTables) -> DataFrame:
    """Return mean days from order to shipment per region, fastest first.

    The count covers all orders, with or without line items. The mean covers only those with valid
    order and ship dates.
    """
    return (
        rollups.parse_order_dates(tables.orders)
        .groupBy("customer_id")
        .agg(
            F.sum("days_to_ship").alias("days"),
            F.count("days_to_ship").alias("shipped"),
            F.count("*").alias("orders"),
        )
        .join(tables.customers, "customer_id")
        .groupBy("region_id")
        .agg(
            ratio(F.sum("days"), F.sum("shipped"), 2).alias("avg_days_to_ship"),
            F.sum("orders").alias("total_orders"),
        )
        .join(tables.regions, "region_id")
        .orderBy("avg_days_to_ship", "region_id")
        .select("region_name", "avg_days_to_ship", "total_orders")
    )


def revenue_share() -> Column:
    """Return each row's `total_revenue` as a percentage of an aggregated report's grand total."""
    return percent(
        F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy())
    )


REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        monthly_revenue,
        top_products,
        regional_sales,
        category_revenue,
        segment_kpis,
        mom_growth,
        running_total,
        region_product_rank,
        top_customers,
        discount_impact,
        quarterly_revenue,
        shipping_days_by_region,
    )
}

# Reports exported by default.
EXPORTED_REPORTS = (
    "monthly_revenue",
    "top_products",
    "regional_sales",
    "category_revenue",
    "segment_kpis",
    "mom_growth",
    "running_total",
    "top_customers",
)


def get_reports_by_name(names: Sequence[str] = EXPORTED_REPORTS) -> dict[str, Report]:
    """Look up report functions by name."""
    unknown_names = [name for name in names if name not in REPORTS]
    if unknown_names or not names:
        raise ValueError(
            f"Name some of the reports {', '.join(REPORTS)}, not {unknown_names}."
        )
    return {name: REPORTS[name] for name in names}


def build_reports(
    tables: SalesTables, names: Sequence[str] = EXPORTED_REPORTS
) -> dict[str, DataFrame]:
    """Build the named reports from the given tables."""
    return {name: report(tables) for name, report in get_reports_by_name(names).items()}
