"""Forecast daily revenue per region.

Revenue is volatile, but company-wide order volume is stable. A day's forecast is therefore the
product of current weekly order volume, the weekday's share of weekly orders, and the region's
revenue per company-wide order. All three are medians, so they are robust to promotions, closures
and bulk orders. The last two use the full history, with exponentially decaying weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.money import to_amount, quotient
from tallyhouse.runtime import materialize
from tallyhouse.schema import SalesTables

RECENT_WEEKS = 4
# The weighted median requires integer weights, so they are scaled by this factor before rounding.
WEIGHT_STEPS = 1024


def revenue_forecast(
    tables: SalesTables,
    horizon: int = 28,
    held_out: int = 28,
    half_life_days: float = 180,
    estimate: str = "median",
) -> DataFrame:
    """Return forecast and actual revenue over `horizon` days for every region with sales.

    The last `held_out` days of sales are excluded from training, and the forecast starts on the
    first of them. With no holdout period, it starts on the day after the last sale.

    The `median` estimate has the lowest daily error, but is 0 for a region with no sales on most
    days. The `mean` uses each region's long-run rate and is better suited to totals and budgets.
    """
    age = F.col("age")
    day_orders = F.col("day_orders")
    week_orders = F.col("week_orders")
    weekly_baseline = F.col("pace")
    revenue = F.col("revenue")
    region_window = Window.partitionBy("region_id")
    week_window = Window.partitionBy("region_id", F.floor(age / 7))
    weekday_window = Window.partitionBy("region_id", F.weekday("order_date"))
    decay = F.when(age >= 0, F.pow(0.5, age / half_life_days))

    def weighted_median(value: Column, order_volume: Column) -> Column:
        """Return the median weighted by recency and order volume, capping volume at the baseline."""
        weight = F.ceil(WEIGHT_STEPS * decay * F.least(order_volume, weekly_baseline))
        return F.percentile(value, 0.5, weight)

    revenue_rates = {
        "median": weighted_median(quotient(revenue, day_orders), 7 * day_orders).over(
            region_window
        ),
        "mean": quotient(
            F.sum(decay * revenue).over(region_window),
            F.sum(F.when(revenue.isNotNull(), decay * day_orders)).over(region_window),
        ),
    }
    if estimate not in revenue_rates:
        raise ValueError(
            f"Unknown estimate {estimate!r}; choose from {', '.join(revenue_rates)}."
        )
    weekday_share = weighted_median(
        quotient(day_orders, week_orders), week_orders
    ).over(weekday_window)
    forecast = weekly_baseline * weekday_share * revenue_rates[estimate]
    observed_orders = F.sum(F.when(age >= 0, F.col("orders")))
    return (
        _build_daily_region_series(tables, horizon, held_out)
        .withColumn("day_orders", observed_orders.over(Window.partitionBy(age)))
        .withColumn("week_orders", F.sum(day_orders).over(week_window))
        .withColumn(
            "pace",
            F.median(F.when(age < 7 * RECENT_WEEKS, week_orders)).over(region_window),
        )
        .withColumn("forecast_revenue", F.coalesce(forecast, F.lit(0.0)))
        .filter(age < 0)
        .select(
            "region_id",
            "order_date",
            to_amount("revenue").alias("actual_revenue"),
            "forecast_revenue",
        )
    )


def _build_daily_region_series(
    tables: SalesTables, horizon: int, held_out: int
) -> DataFrame:
    """Build a gap-filled daily series of `orders` and `revenue` for each region.

    It covers the recent weeks, the forecast horizon and all other weeks with sales. `age` counts
    days back from 0 on the last training day. Revenue is null before a region's first sale.
    """
    sales = materialize(rollups.region_day_totals(tables))
    has_started_trading = F.col("order_date") >= F.col("first_sale")
    latest_date = sales.agg(F.max("order_date")).scalar()
    week_index = F.floor((F.datediff("latest", "order_date") - held_out) / 7).cast(
        "int"
    )
    trading_weeks = (
        sales.withColumn("latest", latest_date).agg(F.collect_set(week_index)).scalar()
    )
    recent_weeks = F.sequence(F.lit(-horizon // 7), F.lit(RECENT_WEEKS - 1))
    return (
        sales.groupBy("region_id")
        .agg(F.min("order_date").alias("first_sale"))
        .withColumns(
            {"latest": latest_date, "weeks": F.array_union(trading_weeks, recent_weeks)}
        )
        .withColumn("week", F.explode("weeks"))
        .withColumn(
            "age", F.explode(F.sequence(7 * F.col("week"), 7 * F.col("week") + 6))
        )
        .filter(F.col("age") >= -horizon)
        .withColumn("order_date", F.date_sub("latest", F.col("age") + held_out))
        .join(sales, ["region_id", "order_date"], "left")
        .select(
            "region_id",
            "order_date",
            "age",
            F.coalesce("total_orders", F.lit(0)).alias("orders"),
            F.when(has_started_trading, to_amount("revenue")).alias("revenue"),
        )
    )
