"""Customer analytics: revenue concentration, retention and activity of known customers.

Orders may be heavily skewed towards one account. Per-customer windows therefore run only over
daily or monthly aggregates, and order-level calculations use `sequences`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import month_label, month_index
from tallyhouse.functions.money import to_amount, quotient, total
from tallyhouse.operators.ranking import rank_distinct_values, top_n_with_ties
from tallyhouse.operators.sequences import slice_by_sort_order, with_running_values
from tallyhouse.runtime import materialize
from tallyhouse.schema import SalesTables


def buyer_profiles(tables: SalesTables) -> DataFrame:
    """Return `recency_days`, `total_orders` and `total_revenue` for each known customer.

    Only dated orders with line items count. Recency is relative to the latest such order across
    all known customers.
    """
    totals = (
        rollups.dated_order_totals(tables)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("total_orders"),
            total("revenue").alias("total_revenue"),
        )
    )
    buyers = materialize(rollups.filter_known_customers(totals, tables))
    recency = F.datediff(buyers.agg(F.max("last_order")).scalar(), "last_order")
    return buyers.select(
        "customer_id",
        recency.cast("bigint").alias("recency_days"),
        "total_orders",
        "total_revenue",
    )


def customer_pareto(tables: SalesTables) -> DataFrame:
    """Rank buyers by revenue, with cumulative revenue and cumulative share at each rank."""
    totals = rollups.customer_totals(tables).select("customer_id", "total_revenue")
    buyers = materialize(rollups.filter_known_customers(totals, tables))
    grand_total = buyers.agg(F.sum("total_revenue")).scalar()
    return buyers.join(
        rank_distinct_values(buyers, "total_revenue"), "total_revenue"
    ).select(
        "customer_id",
        "total_revenue",
        F.col("rank").alias("revenue_rank"),
        to_amount("cumulative").alias("cumulative_revenue"),
        quotient(F.col("cumulative"), grand_total).alias("cumulative_share"),
    )


def customer_running_total(tables: SalesTables) -> DataFrame:
    """Number each customer's orders and add running revenue and days since the previous order."""
    orders = rollups.filter_known_customers(rollups.dated_order_totals(tables), tables)
    return with_running_values(
        slice_by_sort_order(
            orders.drop("line_items"), "customer_id", "order_date", "order_id"
        ),
        keys=["customer_id"],
        order=["order_date", "order_id"],
        sums={"order_number": F.lit(1), "running_total": F.col("revenue")},
        previous={"previous_date": F.col("order_date")},
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        to_amount("revenue").alias("order_revenue"),
        "order_number",
        to_amount("running_total").alias("running_total"),
        F.datediff("order_date", "previous_date")
        .cast("bigint")
        .alias("days_since_previous"),
    )


def top_customers_per_region_year(tables: SalesTables, n: int = 10) -> DataFrame:
    """Return the top `n` customers per region and year, including ties, with their revenue share."""
    group_cols = ["region_id", "year"]
    buyers = materialize(
        _aggregate_customer_periods(tables, "year")
        .join(rollups.get_customers_with_known_region(tables), "customer_id")
        .select(
            F.year("period_start").cast("bigint").alias("year"),
            "region_id",
            "customer_id",
            "total_revenue",
            "total_orders",
        )
    )
    share = quotient(F.col("total_revenue"), F.col("region_revenue"))
    return (
        top_n_with_ties(buyers, "total_revenue", "revenue_rank", n, within=group_cols)
        .join(
            buyers.groupBy(*group_cols).agg(
                F.sum("total_revenue").alias("region_revenue")
            ),
            group_cols,
        )
        .select(*buyers.columns, "revenue_rank", share.alias("region_share"))
    )


def customer_rfm(tables: SalesTables, num_buckets: int = 5) -> DataFrame:
    """Score buyers from 1 to `num_buckets` on recency, frequency and monetary value (RFM).

    Scores depend on the fraction of buyers who rank strictly lower, so ties get the same score.
    Only the bucket thresholds are collected to the driver.
    """
    buyers = buyer_profiles(tables)
    metrics = {
        "r_score": to_amount(-F.col("recency_days")),
        "f_score": to_amount("total_orders"),
        "m_score": F.col("total_revenue"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    bucket = 1 + F.call_function(
        "div", num_buckets * (F.col("rank") - 1), F.lit(buyers.count())
    )
    thresholds = (
        rank_distinct_values(metric_values, "merit", within=["score"], descending=False)
        .groupBy("score", bucket)
        .agg(F.min("merit"))
    )
    scores = dict.fromkeys(metrics, F.lit(1).cast("bigint"))
    for name, score, threshold in sorted(thresholds.collect()):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def cohort_retention(tables: SalesTables) -> DataFrame:
    """Return monthly retention and revenue for each cohort, defined by first purchase month."""
    month = F.col("period_start")
    cohort = F.col("cohort_start")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        rollups.filter_known_customers(
            _aggregate_customer_periods(tables, "month"), tables
        )
        .withColumn(
            "cohort_start", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            month_label(cohort).alias("cohort_month"),
            (month_index(month) - month_index(cohort))
            .cast("bigint")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            total("total_revenue").alias("revenue"),
        )
        # The whole cohort is active in its first month, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            quotient(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention"
            ),
            "revenue",
        )
    )


def new_vs_returning_revenue(tables: SalesTables) -> DataFrame:
    """Split monthly revenue by buyer type: `new`, `retained` from the prior month or `reactivated`."""
    month = F.col("period_start")
    prev_active_month = F.lag(month).over(
        Window.partitionBy("customer_id").orderBy(month)
    )
    buyer_type = (
        F.when(prev_active_month.isNull(), "new")
        .when(F.add_months(prev_active_month, 1) == month, "retained")
        .otherwise("reactivated")
    )
    return (
        rollups.filter_known_customers(
            _aggregate_customer_periods(tables, "month"), tables
        )
        .withColumn("buyer_type", buyer_type)
        .groupBy(month_label(month).alias("month"), "buyer_type")
        .agg(
            F.count("*").alias("unique_customers"),
            F.sum("total_orders").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
    )


def rolling_active_customers(
    tables: SalesTables, window_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Return the exact distinct buyer count in each trailing window, for every day.

    A customer enters the count on their first order or after a gap longer than the window, and
    exits when their latest order leaves the window. The count is cumulative entries minus exits.
    """
    day = F.col("order_date")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    order_days = (
        rollups.get_dated_orders(tables.orders).select("customer_id", day).distinct()
    )

    def count_long_gaps(gap_col: str, days: int) -> Column:
        return F.count_if(F.isnull(gap_col) | (F.col(gap_col) > days))

    daily_counts = materialize(
        rollups.filter_known_customers(order_days, tables)
        .withColumn("gap_before", F.datediff(day, F.lag(day).over(customer_window)))
        .withColumn("gap_after", F.datediff(F.lead(day).over(customer_window), day))
        .groupBy(day.alias("report_date"))
        .agg(
            *(
                count_long_gaps("gap_before", days).alias(f"entries_{days}")
                for days in window_days
            ),
            *(
                count_long_gaps("gap_after", days).alias(f"last_orders_{days}")
                for days in window_days
            ),
        )
    )
    calendar = daily_counts.agg(
        F.sequence(F.min("report_date"), F.max("report_date")).alias("days")
    )

    def cumulative_sum(column: str, lag_days: int) -> Column:
        window = Window.orderBy("report_date").rowsBetween(
            Window.unboundedPreceding, -lag_days
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    def count_active(days: int) -> Column:
        count = cumulative_sum(f"entries_{days}", 0) - cumulative_sum(
            f"last_orders_{days}", days
        )
        return count.alias(f"active_{days}d")

    return (
        calendar.select(F.explode("days").alias("report_date"))
        .join(daily_counts, "report_date", "left")
        .select("report_date", *map(count_active, window_days))
    )


def _aggregate_customer_periods(tables: SalesTables, period: str) -> DataFrame:
    """Aggregate the count and revenue of orders with line items by customer and month or year."""
    return (
        rollups.dated_order_totals(tables)
        .groupBy("customer_id", F.trunc("order_date", period).alias("period_start"))
        .agg(
            total("revenue").alias("total_revenue"), F.count("*").alias("total_orders")
        )
    )
