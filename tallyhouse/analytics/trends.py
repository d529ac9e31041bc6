"""Revenue trends by region, segment, category and product.

Time-series windows run on aggregated data for one region, category or product, so their size
depends on the date range rather than on sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import (
    month_label,
    month_index,
    quarter_label,
    year_label,
)
from tallyhouse.functions.money import to_amount, quotient, total
from tallyhouse.operators.ranking import with_rank
from tallyhouse.operators.spreading import crowded_keys, look_up, tasks_for
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables


def revenue_cube(tables: SalesTables) -> DataFrame:
    """Build a cube of revenue, orders and customers by year, region, segment and category.

    `rolled_up` identifies the 16 grouping sets with a bitmask of the rolled-up dimensions:
    8 for year, 4 for region, 2 for segment and 1 for category.

    A plain cube with two distinct counts would expand every line item into 48 rows. Instead, flags
    make the counts additive: each order is flagged in only one of its categories, and each customer
    in only one of their categories and years. Subtotals count the flags, so the cube runs only on
    the finest-grain aggregates.

    The flags require sorts, so rows are repartitioned by order and by customer, with the partition
    count based on line item volume. Pre-aggregation reduces each order or customer to a few rows
    before sorting, regardless of its number of line items.
    """
    partitions = tasks_for(tables.items)
    dimensions = ("year", "region_id", "segment", "category")
    revenue = total("total_revenue").alias("total_revenue")
    headers = rollups.parse_order_dates(tables.orders).select(
        "order_id", "customer_id", year_label(F.col("order_date")).alias("year")
    )
    customer_flags = {
        "buyers_overall": _is_first_row("customer_id"),
        "buyers_in_year": _is_first_row("customer_id", "year"),
        "buyers_in_category": _is_first_row("customer_id", "category"),
        "buyers_in_cell": F.lit(True),
    }
    base_aggregates = (
        _aggregate_by_order_category(tables, partitions)
        .join(headers.repartition(partitions, "order_id").hint("merge"), "order_id")
        .withColumn("once", _is_first_row("order_id"))
        .groupBy("customer_id", "year", "category")
        .agg(
            revenue,
            F.count("*").alias("orders"),
            F.count_if("once").alias("orders_once"),
        )
        .repartition(partitions, "customer_id")
        .withColumns(customer_flags)
        .join(
            rollups.get_customers_with_known_region(tables).repartition(
                partitions, "customer_id"
            ),
            "customer_id",
        )
        .groupBy(*dimensions)
        .agg(
            revenue,
            *(F.sum(name).alias(name) for name in ("orders", "orders_once")),
            *(F.count_if(name).alias(name) for name in customer_flags),
        )
    )
    is_all_years, is_all_categories = (
        F.grouping(name) == 1 for name in ("year", "category")
    )
    order_count = F.when(is_all_categories, F.sum("orders_once")).otherwise(
        F.sum("orders")
    )
    customer_count = (
        F.when(is_all_years & is_all_categories, F.sum("buyers_overall"))
        .when(is_all_categories, F.sum("buyers_in_year"))
        .when(is_all_years, F.sum("buyers_in_category"))
        .otherwise(F.sum("buyers_in_cell"))
    )
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            revenue,
            order_count.alias("total_orders"),
            customer_count.alias("unique_customers"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "total_revenue",
            "total_orders",
            "unique_customers",
        )
    )


def _aggregate_by_order_category(tables: SalesTables, partitions: int) -> DataFrame:
    """Sum revenue by order and category, partitioned by order. Skewed orders are pre-aggregated."""
    keys = ("order_id", "category")
    items = look_up(tables.items, tables.products, "product_id", "item_id").select(
        *keys, "revenue"
    )
    hot_keys = F.broadcast(crowded_keys(tables.items, ["order_id"]))
    regular, skewed = (
        items.join(hot_keys, "order_id", how) for how in ("left_anti", "left_semi")
    )
    return (
        union_all(
            [regular, skewed.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))]
        )
        .repartition(partitions, "order_id")
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def _is_first_row(key: str, *group_cols: str) -> Column:
    """Flag exactly one row for each distinct combination of `key` and `group_cols`."""
    window = Window.partitionBy(key).orderBy(*group_cols, key)
    return F.row_number().over(window) == F.rank().over(window)


def category_yoy_growth(tables: SalesTables) -> DataFrame:
    """Return monthly revenue per category, with year-over-year growth and year-to-date revenue."""
    month = F.col("period_start")
    revenue = F.col("revenue")
    yoy_window = (
        Window.partitionBy("category")
        .orderBy(month_index(month))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("category", F.year(month)).orderBy(month)
    prior_revenue = F.max(revenue).over(yoy_window)
    return (
        rollups.product_period_totals(tables, "month")
        .groupBy("category", month)
        .agg(total(revenue).alias("revenue"))
        .select(
            "category",
            month_label(month).alias("month"),
            revenue,
            prior_revenue.alias("prior_year_revenue"),
            _growth_pct(revenue, prior_revenue).alias("yoy_growth_pct"),
            F.sum(revenue).over(ytd_window).alias("ytd_revenue"),
        )
    )


def product_monthly_trend(tables: SalesTables, periods: int = 3) -> DataFrame:
    """Return growth, running total and rolling average per product, over its months with sales."""
    revenue = F.col("revenue")
    window = Window.partitionBy("product_id").orderBy("period_start")
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = window.rowsBetween(1 - periods, Window.currentRow)
    return rollups.product_period_totals(tables, "month").select(
        "product_id",
        month_label(F.col("period_start")).alias("month"),
        revenue,
        _growth_pct(revenue, F.lag(revenue).over(window)).alias("growth_pct"),
        F.sum(revenue).over(cumulative).alias("running_total"),
        quotient(F.sum(revenue).over(rolling), F.count("*").over(rolling)).alias(
            "rolling_avg"
        ),
    )


def daily_region_revenue(tables: SalesTables) -> DataFrame:
    """Return gap-filled daily revenue and orders per region, with 7- and 28-day rolling revenue."""
    sales = materialize(rollups.region_day_totals(tables))
    # Repartition the regions first, since each one is exploded into a row per day.
    date_spine = (
        tables.regions.repartition(
            sales.sparkSession.sparkContext.defaultParallelism, "region_id"
        )
        .withColumn("first_day", sales.agg(F.min("order_date")).scalar())
        .withColumn("last_day", sales.agg(F.max("order_date")).scalar())
        .select(
            "region_id",
            F.explode(F.sequence("first_day", "last_day")).alias("order_date"),
        )
    )
    window = Window.partitionBy("region_id").orderBy("order_date")
    running_total = F.sum("revenue").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def rolling_revenue(days: int) -> Column:
        return (F.col("to_date") - F.lag("to_date", days, 0).over(window)).alias(
            f"revenue_{days}d"
        )

    return (
        date_spine.join(sales, ["region_id", "order_date"], "left")
        .withColumn("to_date", to_amount(running_total))
        .select(
            "region_id",
            "order_date",
            to_amount("revenue").alias("revenue"),
            F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
            *map(rolling_revenue, (7, 28)),
        )
    )


def unusual_sales_days(
    tables: SalesTables, weeks: int = 8, deviations: float = 4.0
) -> DataFrame:
    """Detect anomalies in each region's daily order count, such as promotions or outages.

    The baseline is the median for the same weekday over the previous `weeks` weeks. For independent
    (Poisson) orders, the standard deviation is about the square root of the baseline. A day is
    returned when it is more than `deviations` standard deviations from the baseline.
    """
    window = Window.partitionBy("region_id", F.weekday("order_date")).orderBy(
        "order_date"
    )
    prior_counts = F.array(
        *(F.lag("total_orders", n + 1).over(window) for n in range(weeks))
    )
    middle_values = (
        F.sort_array("earlier")[index] for index in ((weeks - 1) // 2, weeks // 2)
    )
    baseline = F.col("usual_orders")
    return (
        daily_region_revenue(tables)
        .select(
            "region_id",
            "order_date",
            "revenue",
            "total_orders",
            prior_counts.alias("earlier"),
        )
        .filter(F.col("earlier")[weeks - 1].isNotNull())
        .withColumn("usual_orders", sum(middle_values) / 2)
        .withColumn(
            "deviation", (F.col("total_orders") - baseline) / F.sqrt(baseline + 1)
        )
        .filter(F.abs("deviation") > deviations)
        .drop("earlier")
    )


def top_products_per_category_quarter(tables: SalesTables, n: int = 3) -> DataFrame:
    """Return the top `n` products per category and quarter, with ties and prior-quarter rank."""
    quarter_start = F.col("period_start")
    sales = materialize(rollups.product_period_totals(tables, "quarter").drop("units"))
    ranked = with_rank(
        sales, "revenue", "category_rank", within=["category", "period_start"]
    )
    window = Window.partitionBy("product_id").orderBy(quarter_start)
    is_consecutive = F.add_months(F.lag(quarter_start).over(window), 3) == quarter_start
    return ranked.select(
        F.concat_ws("-", year_label(quarter_start), quarter_label(quarter_start)).alias(
            "quarter"
        ),
        "category",
        "product_id",
        F.col("revenue").alias("total_revenue"),
        "category_rank",
        F.when(is_consecutive, F.lag("category_rank").over(window)).alias("prev_rank"),
    ).filter(F.col("category_rank") <= n)


def _growth_pct(value: Column, baseline: Column) -> Column:
    return quotient((value - baseline) * 100, baseline)
