"""Approximate aggregations using bounded-size sketches and sampling."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.money import to_amount, ratio, total
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables

# A theta sketch keeps 2^13 hashes (64 KB), for a standard error of about 1.1%.
SKETCH_LG_NOM_ENTRIES = 13
MERGE_GROUPS = 256

QUANTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
TIE_BREAK_STEPS = 1000


def buyer_sketches(tables: SalesTables) -> DataFrame:
    """Return `line_items` and a mergeable sketch of distinct `buyers` per category and month.

    A theta sketch depends only on the set of ids, so duplicates and row order do not affect it.
    """
    month = month_label(F.col("order_date")).alias("month")
    headers = (
        rollups.parse_order_dates(tables.orders)
        .select("order_id", "customer_id", month)
        .dropna()
    )
    return (
        tables.items.join(tables.products, "product_id")
        .join(headers, "order_id")
        # Salt the grouping key to limit the number of partial sketches merged by each task.
        .groupBy("category", "month", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.count("*").alias("line_items"),
            F.theta_sketch_agg("customer_id", SKETCH_LG_NOM_ENTRIES).alias("buyers"),
        )
        .transform(_merge_sketches, "month")
    )


def approx_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category for each month, year and `all` by merging sketches."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return _merge_sketches(
        sketches.withColumn("period", F.explode(periods)), "period"
    ).select(
        "category",
        "period",
        "line_items",
        F.theta_sketch_estimate("buyers").alias("approx_customers"),
    )


def approx_order_value_quantiles(
    tables: SalesTables, accuracy: int = 5000
) -> DataFrame:
    """Estimate p50, p90 and p99 order value per segment and year, within 1 / `accuracy` in rank.

    Each quantile is an actual order value. The sketch stores doubles, which lose precision on very
    large amounts, so a second sketch breaks ties among orders that equal the estimate as doubles.
    If their exact amounts differ, this adds at most 1 / `TIE_BREAK_STEPS` to the rank error.
    """
    group_key = F.struct(
        "segment", F.year("order_date").cast("bigint").alias("year")
    ).alias("group")
    totals = rollups.dated_order_totals(tables).join(tables.customers, "customer_id")
    orders = materialize(totals.select(group_key, "revenue"))
    value = F.col("revenue").cast("double")
    percentiles = F.percentile_approx(value, list(QUANTILES.values()), accuracy).alias(
        "estimates"
    )
    group_estimates = materialize(orders.groupBy("group").agg(percentiles))
    tie_probs = F.expr(
        f"array({', '.join(f'{step / TIE_BREAK_STEPS}D' for step in range(TIE_BREAK_STEPS + 1))})"
    )

    def refine_quantile(estimate: Column, prob: float) -> Column:
        offset_cents = F.when(
            value == estimate, 100 * (F.col("revenue") - to_amount(estimate))
        )
        tie_offsets = F.percentile_approx(
            offset_cents.cast("bigint"), tie_probs, accuracy
        )
        tie_rank = (prob * F.count("*") - F.count_if(value < estimate)) / F.count(
            offset_cents
        )
        step = F.round(
            TIE_BREAK_STEPS * F.greatest(F.least(tie_rank, F.lit(1)), F.lit(0))
        ).cast("int")
        return to_amount(
            to_amount(F.max(estimate)) + tie_offsets[step] * F.lit(Decimal("0.01"))
        )

    return (
        orders.join(group_estimates, "group")
        .groupBy("group.segment", "group.year")
        .agg(
            F.count("*").alias("total_orders"),
            *(
                refine_quantile(F.col("estimates")[index], prob).alias(name)
                for index, (name, prob) in enumerate(QUANTILES.items())
            ),
        )
    )


def approx_best_sellers(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products with at least `min_share` of line items, and none below half that share.

    Frequent-item sketches are built in one pass and sized to keep the frequency error below
    `min_share` / 8. Only the sketches are shuffled, and they are merged in two stages.
    """
    max_items_tracked, k = (F.lit(math.ceil(factor / min_share)) for factor in (32, 2))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        items.filter(F.isnotnull("product_id"))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("lines").alias("lines"))
        .select("lines", F.inline(top_k))
        .filter(F.col("count") >= F.col("lines") * (0.75 * min_share))
        .select(F.col("item").alias("product_id"), F.col("count").alias("approx_lines"))
    )


def sample_orders(
    tables: SalesTables, fraction: float = 0.1, seed: int = 42
) -> SalesTables:
    """Sample each order with probability `fraction`, keeping all of its line items.

    For a given seed, sampling depends only on order id, so line items are filtered before the join.
    """
    is_sampled = DeterministicRandom(seed, "order_id").chance("sample", fraction)
    orders = tables.orders.filter(is_sampled)
    items = tables.items.filter(is_sampled).join(orders, "order_id", "left_semi")
    return SalesTables.of(
        sales_orders=orders, order_items=items.select(*tables.items.columns)
    )


def estimate_monthly_revenue(
    tables: SalesTables, sample: SalesTables, fraction: float
) -> DataFrame:
    """Extrapolate monthly revenue from a sample, with total and sampled order counts."""
    combined = union_all(
        [
            rollups.parse_order_dates(tables.orders).select(
                "order_date", F.lit(True).alias("stored")
            ),
            rollups.parse_order_dates(sample.orders).select(
                "order_date", F.lit(True).alias("drawn")
            ),
            rollups.order_totals(sample).select("order_date", "revenue"),
        ]
    )
    return combined.groupBy(month_label(F.col("order_date")).alias("month")).agg(
        F.count("stored").alias("total_orders"),
        F.count("drawn").alias("sampled_orders"),
        ratio(total("revenue"), F.lit(Decimal(str(fraction))), 2).alias(
            "estimated_revenue"
        ),
    )


def _merge_sketches(sketches: DataFrame, period: str) -> DataFrame:
    return sketches.groupBy("category", period).agg(
        F.sum("line_items").alias("line_items"),
        F.theta_union_agg("buyers", SKETCH_LG_NOM_ENTRIES).alias("buyers"),
    )
