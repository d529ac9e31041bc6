"""Test reports and dashboard panels against hand-calculated results, including row order."""

from __future__ import annotations

import pytest

from tallyhouse import load_tables
from tallyhouse.analytics import dashboard, reports
from tallyhouse.catalog import JOBS
from tests import datasets
from tests.datasets import TINY_DATASET
from tests.support import collect_as_text

EXPECTED_REPORTS = {
    "monthly_revenue": [
        "2024-01, 1500.00, 2, 750.00",
        "2024-02, 310.41, 1, 155.21",
        "2024-04, 500.00, 1, 500.00",
        "2024-12, 800.00, 1, 800.00",
        "2025-02, 0.00, 1, 0.00",
        "2025-03, 433.99, 1, 217.00",
    ],
    "top_products": [
        "Laptop, Technology, Computers, 2, 1800.00, 10.0",
        "Chair, Furniture, Chairs, 7, 1650.00, 6.3",
        "Pens, Office Supplies, Pens, 14, 112.38, 35.0",
    ],
    "regional_sales": ["North, 3, 2, 2000.00, 72.9", "South, 3, 1, 744.40, 27.1"],
    "category_revenue": [
        "Technology, 1800.00, 2, 50.5",
        "Furniture, 1650.00, 7, 46.3",
        "Office Supplies, 112.38, 14, 3.2",
    ],
    "segment_kpis": [
        "Consumer, 4, 2, 1744.40, 436.10",
        "Corporate, 2, 1, 1000.00, 500.00",
        "None, 1, 1, 800.00, 800.00",
    ],
    "mom_growth": [
        "2024-01, 1500.00, None, None",
        "2024-02, 310.41, 1500.00, -79.3",
        "2024-04, 500.00, 310.41, 61.1",
        "2024-12, 800.00, 500.00, 60.0",
        "2025-02, 0.00, 800.00, -100.0",
        "2025-03, 433.99, 0.00, None",
    ],
    "running_total": [
        "2024-01, 1500.00, 1500.00",
        "2024-02, 310.41, 1810.41",
        "2024-04, 500.00, 2310.41",
        "2024-12, 800.00, 3110.41",
        "2025-02, 0.00, 3110.41",
        "2025-03, 433.99, 3544.40",
    ],
    "region_product_rank": [
        "North, Laptop, Technology, 1000.00, 1",
        "North, Chair, Furniture, 1000.00, 1",
        "South, Chair, Furniture, 650.00, 1",
        "South, Pens, Office Supplies, 94.40, 2",
    ],
    "top_customers": [
        "1, C1, Consumer, North, 1000.00, 1, 1",
        "2, C2, Corporate, North, 1000.00, 2, 1",
        "3, C3, Consumer, South, 744.40, 3, 3",
    ],
    "discount_impact": [
        "No Discount, 4, 2017.98, 377.25",
        "11–20%, 2, 1225.00, 506.25",
        "1–10%, 2, 310.41, 116.77",
        "20%+, 2, 8.99, 4.50",
    ],
    "quarterly_revenue": [
        "2024, Q1, 1810.41, 3",
        "2024, Q2, 500.00, 1",
        "2024, Q4, 800.00, 1",
        "2025, Q1, 433.99, 2",
    ],
    "shipping_days_by_region": ["South, 2.33, 3", "North, 4.00, 3", "East, 5.00, 1"],
    "kpi_summary": ["3544.40, 7, 506.34, North, Technology"],
    "kpi_scorecards": [
        "1, Total Revenue, $3,544",
        "2, Total Orders, 7",
        "3, Avg Order Value, $506.34",
        "4, Top Region, North",
    ],
    "revenue_trend": [
        "2024-01, 1500.00, 1500.00",
        "2024-02, 310.41, 905.21",
        "2024-04, 500.00, 770.14",
        "2024-12, 800.00, 536.80",
        "2025-02, 0.00, 433.33",
        "2025-03, 433.99, 411.33",
    ],
    "category_mix": [
        "Technology, 1800.00, 50.5, 50.5%",
        "Furniture, 1650.00, 46.3, 46.3%",
        "Office Supplies, 112.38, 3.2, 3.2%",
    ],
    "product_leaderboard": [
        "1, Laptop, Technology, Technology, 1800.00, $1,800",
        "2, Chair, Furniture, Furniture, 1650.00, $1,650",
        "3, Pens, Office Supplies, Other, 112.38, $112",
    ],
    "region_leaderboard": [
        "1, South, 744.40, $1K, 27.1%",
        "2, North, 2000.00, $2K, 72.9%",
    ],
}


@pytest.fixture
def tiny(spark, tiny_dir):
    return load_tables(spark, tiny_dir)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, tiny_dir, name):
    assert collect_as_text(JOBS[name](spark, tiny_dir)) == EXPECTED_REPORTS[name]


def test_top_customers_includes_ties_but_top_products_does_not(tiny):
    assert reports.top_customers(tiny, n=1).count() == 2
    assert reports.top_products(tiny, n=1).count() == 1


def test_discount_bands_use_custom_edges(tiny):
    bands = reports.discount_impact(tiny, edges=(0.05, 0.15, 0.5))
    assert collect_as_text(bands.select("discount_band", "line_items")) == [
        "No Discount, 4",
        "16–50%, 1",
        "6–15%, 2",
        "1–5%, 1",
        "50%+, 2",
    ]


@pytest.mark.parametrize("edges", [(), (0.2, 0.1), (0, 0.1), (0.125,)])
def test_invalid_band_edges_are_rejected(tiny, edges):
    with pytest.raises(ValueError, match="Band edges"):
        reports.discount_impact(tiny, edges)


def test_leaderboard_applies_size_width_and_series_options(tiny):
    leaderboard = dashboard.product_leaderboard(
        tiny, n=2, width=5, series=["Furniture"]
    )
    labels = leaderboard.select("product_label", "series")
    assert collect_as_text(labels) == ["Lapto…, Other", "Chair, Furniture"]


def test_undated_sales_sort_first_and_default_to_q4(spark, tmp_path):
    orders = [(1, 1, "2024-02-30", "", None), *TINY_DATASET["sales_orders"][1:]]
    tables = load_tables(
        spark, datasets.write(tmp_path, {**TINY_DATASET, "sales_orders": orders})
    )
    assert collect_as_text(reports.mom_growth(tables))[:2] == [
        "None, 1000.00, None, None",
        "2024-01, 500.00, 1000.00, -50.0",
    ]
    assert (
        collect_as_text(reports.quarterly_revenue(tables))[0] == "None, Q4, 1000.00, 1"
    )


def test_shares_are_null_when_total_revenue_is_zero(spark, tmp_path):
    items = [(1, 1, 1, 1, "0", "2500.50"), (2, 3, 2, -1, "0", "-2500.50")]
    tables = load_tables(
        spark, datasets.write(tmp_path, {**TINY_DATASET, "order_items": items})
    )
    assert collect_as_text(dashboard.region_leaderboard(tables)) == [
        "1, South, -2500.50, $-3K, None",
        "2, North, 2500.50, $3K, None",
    ]
    assert collect_as_text(dashboard.category_mix(tables).select("share_label")) == [
        "None",
        "None",
    ]


def test_build_reports_returns_requested_reports(tiny):
    assert list(reports.build_reports(tiny)) == list(reports.EXPORTED_REPORTS)
    bundle = reports.build_reports(tiny, ["quarterly_revenue"])
    assert (
        collect_as_text(bundle["quarterly_revenue"])
        == EXPECTED_REPORTS["quarterly_revenue"]
    )
    with pytest.raises(ValueError, match="weekly_revenue"):
        reports.build_reports(tiny, ["weekly_revenue"])
