"""Revenue impact of pricing and discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.money import to_amount, quotient, ratio, total
from tallyhouse.runtime import materialize
from tallyhouse.schema import SalesTables


def discount_cost(tables: SalesTables) -> DataFrame:
    """Return the cost of discounts and price overrides relative to list price, per sub-category."""
    return (
        tables.items.groupBy("product_id")
        .agg(
            F.count("*").alias("line_items"),
            F.count_if(F.col("discount") > 0).alias("discounted_lines"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .join(tables.products, "product_id")
        .groupBy("category", "sub_category")
        .agg(
            F.sum("line_items").alias("line_items"),
            F.sum("discounted_lines").alias("discounted_lines"),
            total(F.col("unit_price") * F.col("units")).alias("list_value"),
            total("revenue").alias("total_revenue"),
        )
        .withColumn("given_away", F.col("list_value") - F.col("total_revenue"))
        .withColumn(
            "given_away_pct", quotient(F.col("given_away") * 100, F.col("list_value"))
        )
    )


def price_volume_bridge(tables: SalesTables) -> DataFrame:
    """Decompose yearly revenue change per category into volume, price, new and lost effects.

    The volume effect is a product's change in units multiplied by its prior-year price. Products
    with units sold in only one of the two years are new or lost. The price effect is the residual.
    """
    revenue, units = F.col("revenue"), F.col("units")
    prior_revenue = F.col("prior_revenue")
    prior_units = F.col("prior_units")
    revenue_change = revenue - prior_revenue
    has_sales = units > 0
    has_prior_sales = prior_units > 0
    volume_effect = ratio((units - prior_units) * prior_revenue, prior_units, 2)
    effects = materialize(
        _with_prior_year_totals(rollups.product_period_totals(tables, "year"))
        .groupBy("category", "year")
        .agg(
            F.sum(revenue_change).alias("change"),
            F.sum(F.when(has_sales & has_prior_sales, volume_effect)).alias("volume"),
            F.sum(F.when(has_sales & ~has_prior_sales, revenue_change)).alias("new"),
            F.sum(F.when(~has_sales & has_prior_sales, revenue_change)).alias("lost"),
        )
    )
    # Exclude the first year, which has no baseline, and the last, which falls after all sales.
    category_years = (
        effects.select("category")
        .distinct()
        .withColumn("first", effects.agg(F.min("year")).scalar())
        .withColumn("last", effects.agg(F.max("year")).scalar())
        .withColumn("year", F.explode(F.sequence("first", "last")))
        .filter((F.col("year") > F.col("first")) & (F.col("year") < F.col("last")))
    )
    price_effect = (
        to_amount("change") - to_amount("volume") - to_amount("new") - to_amount("lost")
    )
    return category_years.join(effects, ["category", "year"], "left").select(
        "category",
        "year",
        to_amount("change").alias("revenue_change"),
        to_amount("volume").alias("volume_effect"),
        price_effect.alias("price_effect"),
        to_amount("new").alias("new_effect"),
        to_amount("lost").alias("lost_effect"),
    )


def _with_prior_year_totals(yearly_totals: DataFrame) -> DataFrame:
    """Pair each product's yearly totals with its prior-year totals, using 0 for a missing year."""

    def sum_at_offset(measure: str, years_ago: int) -> Column:
        return F.sum(
            F.when(F.col("years_ago") == years_ago, F.col(measure)).otherwise(0)
        )

    year = (F.year("period_start") + F.col("years_ago")).cast("bigint")
    return (
        yearly_totals.withColumn("years_ago", F.explode(F.lit([0, 1])))
        .groupBy("category", "product_id", year.alias("year"))
        .agg(
            sum_at_offset("revenue", 0).alias("revenue"),
            sum_at_offset("units", 0).alias("units"),
            sum_at_offset("revenue", 1).alias("prior_revenue"),
            sum_at_offset("units", 1).alias("prior_units"),
        )
    )
