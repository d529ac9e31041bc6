"""KPIs and datasets for the five dashboard panels, ready for any BI tool."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import reports, rollups
from tallyhouse.functions.labels import (
    dollars,
    percent_label,
    truncate_text,
    thousands_of_dollars,
)
from tallyhouse.functions.money import AMOUNT_TYPE, ratio, total
from tallyhouse.operators.ranking import top_n_rows
from tallyhouse.runtime import union_all
from tallyhouse.schema import SalesTables

# KPI card titles, from left to right.
CARD_LABELS = ("Total Revenue", "Total Orders", "Avg Order Value", "Top Region")


def headline_figures(tables: SalesTables) -> DataFrame:
    """Return one row of revenue, order and top-region KPIs, excluding line items with no order."""
    revenue = F.col("total_revenue")
    sort_key = F.when(F.isnotnull("region_name"), F.struct(-revenue, "region_id"))
    return rollups.region_id_totals(tables).agg(
        total(revenue).alias("total_revenue"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
        ratio(F.sum(revenue), F.sum("total_orders"), 2).alias("avg_order_value"),
        F.min_by("region_name", sort_key).alias("top_region"),
        F.min_by(revenue, sort_key).alias("top_region_revenue"),
    )


def kpi_summary(tables: SalesTables) -> DataFrame:
    """Return one row with revenue, order count, average order value, top region and top category."""
    top_category = rollups.category_totals(tables).agg(
        F.min_by("category", F.struct(-F.col("total_revenue"), "category")).alias(
            "top_category"
        )
    )
    kpis = union_all(
        [headline_figures(tables).drop("top_region_revenue"), top_category]
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def kpi_scorecards(tables: SalesTables) -> DataFrame:
    """Return the four KPI cards, formatted for display."""
    values = (
        dollars(F.col("total_revenue")),
        F.format_number("total_orders", 0),
        dollars(F.col("avg_order_value"), 2),
        F.col("top_region"),
    )
    return _build_kpi_cards(tables, label=map(F.lit, CARD_LABELS), value=values)


def revenue_trend(tables: SalesTables, periods: int = 3) -> DataFrame:
    """Return monthly revenue and its rolling average over the last `periods` months with sales."""
    window = Window.orderBy("month").rowsBetween(1 - periods, Window.currentRow)
    rolling_avg = ratio(
        F.sum("total_revenue").over(window), F.count("*").over(window), 2
    )
    return (
        reports.monthly_revenue(tables)
        .select("month", "total_revenue", rolling_avg.alias("rolling_avg"))
        .orderBy("month")
    )


def category_mix(tables: SalesTables) -> DataFrame:
    """Return each category's revenue share and display label, largest first."""
    share = F.col("revenue_share_pct")
    return reports.category_revenue(tables).select(
        "category",
        "total_revenue",
        share.alias("share_pct"),
        percent_label(share).alias("share_label"),
    )


def product_leaderboard(
    tables: SalesTables,
    n: int = 8,
    width: int = 28,
    series: Sequence[str] = ("Technology", "Furniture"),
) -> DataFrame:
    """Return the top `n` products by revenue, with names truncated to `width`.

    Categories not in `series` are assigned to the `Other` series.
    """
    category = F.col("category")
    return (
        top_n_rows(rollups.product_totals(tables), "total_revenue", "product_id", n)
        .select(
            "position",
            truncate_text(F.col("product_name"), width).alias("product_label"),
            category,
            F.when(category.isin(*series), category).otherwise("Other").alias("series"),
            "total_revenue",
            dollars(F.col("total_revenue")).alias("revenue_label"),
        )
        .orderBy("position")
    )


def region_leaderboard(tables: SalesTables) -> DataFrame:
    """Return regions by ascending revenue, the plotting order for a horizontal bar chart."""
    position = F.row_number().over(Window.orderBy("total_revenue", "region_id"))
    return (
        rollups.region_totals(tables)
        .select(
            position.cast("bigint").alias("position"),
            "region_name",
            "total_revenue",
            thousands_of_dollars(F.col("total_revenue")).alias("revenue_label"),
            percent_label(reports.revenue_share()).alias("share_label"),
        )
        .orderBy("position")
    )


PANELS: dict[str, reports.Report] = {
    panel.__name__: panel
    for panel in (
        kpi_scorecards,
        revenue_trend,
        category_mix,
        product_leaderboard,
        region_leaderboard,
    )
}


def plotted_items(tables: SalesTables, panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return all dashboard data in long format: `panel`, `position`, `label` and `amount`.

    KPI cards use their numeric values, and the last card is labelled with the top region's name.
    """

    def to_long_format(
        df: DataFrame, label_col: str, *sort_cols: Column | str
    ) -> DataFrame:
        return df.select(
            F.row_number()
            .over(Window.orderBy(*sort_cols))
            .cast("bigint")
            .alias("position"),
            F.col(label_col).alias("label"),
            F.col("total_revenue").alias("amount"),
        )

    kpi_cols = (
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "top_region_revenue",
    )
    category_order = (F.desc("total_revenue"), "category")
    panel_dfs = {
        "cards": _build_kpi_cards(
            tables,
            label=(*map(F.lit, CARD_LABELS[:-1]), F.col("top_region")),
            amount=(F.col(name).cast(AMOUNT_TYPE) for name in kpi_cols),
        ),
        "trend": to_long_format(panels["revenue_trend"], "month", "month"),
        "categories": to_long_format(
            panels["category_mix"], "category", *category_order
        ),
        "products": to_long_format(
            panels["product_leaderboard"], "product_label", "position"
        ),
        "regions": to_long_format(
            panels["region_leaderboard"], "region_name", "position"
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("panel"), "*") for name, df in panel_dfs.items()
    )


def _build_kpi_cards(tables: SalesTables, **columns: Iterable[Column]) -> DataFrame:
    """Build one row per KPI card. Each keyword defines a column, with one expression per card."""
    cards = F.arrays_zip(
        *(F.array(*values).alias(name) for name, values in columns.items())
    )
    return (
        headline_figures(tables)
        .select(F.posexplode(cards).alias("index", "card"))
        .select((F.col("index") + 1).cast("bigint").alias("position"), "card.*")
    )
