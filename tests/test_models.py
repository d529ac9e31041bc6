"""Models outperform their naive baselines on held-out data and are deterministic."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import SalesTables, load_tables
from tallyhouse.analytics.rollups import get_dated_orders
from tallyhouse.models import forecast, loyalty, recommendations
from tallyhouse.plans import predictions
from tallyhouse.schema import ITEMS, ORDERS
from tests import datasets, scoring
from tests.datasets import TINY_DATASET
from tests.support import assert_same_rows, query_duckdb, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir", "tiny_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def replace_table(tables, target, df):
    return SalesTables(lambda table: df if table is target else tables[table])


def filter_orders_through(tables, cutoff):
    return replace_table(
        tables, ORDERS, tables.orders.where(F.col("order_date") <= str(cutoff))
    )


def perturb_lines_after(tables, cutoff):
    """Return the tables with revenue and product overwritten on line items ordered after `cutoff`."""
    order_flags = get_dated_orders(tables.orders).selectExpr(
        "order_id", f"order_date > '{cutoff}' AS later"
    )
    max_product_id = tables.products.agg(F.max("product_id")).first()[0]
    items = tables.items.join(order_flags, "order_id", "left").withColumns(
        {
            "revenue": F.expr("if(later, 12345, revenue)"),
            "product_id": F.expr(f"if(later, {max_product_id}, product_id)"),
        }
    )
    return replace_table(tables, ITEMS, items)


def test_forecast_covers_last_four_weeks_for_every_region(spark, folder):
    expected_sql = """
        WITH sold AS (FROM wide_lines WHERE has_region AND order_day IS NOT NULL)
        SELECT region_id, order_day, coalesce(sum(revenue), 0)
        FROM (SELECT region_id, latest - unnest(range(28))::INT AS order_day
              FROM (SELECT DISTINCT region_id, max(order_day) OVER () AS latest FROM sold))
        LEFT JOIN sold USING (region_id, order_day) GROUP BY ALL"""
    rows = rows_of(predictions.revenue_forecast(spark, folder))
    assert_same_rows([row[:3] for row in rows], query_duckdb(folder, expected_sql))
    assert np.isfinite([row[3] for row in rows]).all()


@pytest.mark.parametrize("held_out", [28, 150, 300, 1000])
def test_forecast_beats_trailing_mean_baseline_across_seasons(
    spark, sample_dir, held_out
):
    rows = rows_of(predictions.revenue_forecast(spark, sample_dir, held_out))
    assert scoring.forecast_error_vs_baseline(sample_dir, rows) < 0.95


def test_forecast_does_not_leak_held_out_data(spark, sample_dir):
    tables = load_tables(spark, sample_dir)
    expected = rows_of(forecast.revenue_forecast(tables).drop("actual_revenue"))
    perturbed = perturb_lines_after(
        tables, min(row[1] for row in expected) - timedelta(days=1)
    )
    assert_same_rows(
        rows_of(forecast.revenue_forecast(perturbed).drop("actual_revenue")), expected
    )


def test_forecast_captures_weekly_seasonality_despite_outlier(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(84)]
    # Customer 1 orders twice on Mondays, otherwise once. Customer 3's region starts on the last day.
    sales = [(1, day) for day in (*days, *days[::7], *[days[50]] * 300)] + [
        (3, days[-1])
    ]
    orders = [
        (order_id, buyer, str(day), "", None)
        for order_id, (buyer, day) in enumerate(sales)
    ]
    items = [(order_id, order_id, 1, 1, "0", "10") for order_id in range(len(sales))]
    folder = datasets.write(
        tmp_path, {**TINY_DATASET, "sales_orders": orders, "order_items": items}
    )
    expected = [(1, day, 10.0 if day.weekday() else 20.0) for day in days[-28:]]
    expected += [(2, day, 0.0) for day in days[-28:]]
    result = predictions.revenue_forecast(spark, folder).drop("actual_revenue")
    assert_same_rows(rows_of(result), expected)


def test_forecast_uses_full_sales_history(spark, tmp_path):
    # Customer 1 orders daily. Customer 3's region has not sold anything for three years.
    sales = [(1, date(2024, 1, 1) + timedelta(n)) for n in range(56)] + [
        (3, date(2021, 1, 1))
    ]
    orders = [
        (order_id, buyer, str(day), "", None)
        for order_id, (buyer, day) in enumerate(sales)
    ]
    items = [(order_id, order_id, 1, 1, "0", "10") for order_id in range(len(sales))]
    folder = datasets.write(
        tmp_path, {**TINY_DATASET, "sales_orders": orders, "order_items": items}
    )
    rows = rows_of(predictions.revenue_forecast(spark, folder, estimate="mean"))
    assert all(0 < value < 0.1 for region, _, _, value in rows if region == 2)


def test_mean_forecast_covers_small_regions_and_approximates_total(spark, sample_dir):
    result = predictions.revenue_forecast(spark, sample_dir, estimate="mean")
    totals = rows_of(
        result.groupBy("region_id").sum("actual_revenue", "forecast_revenue")
    )
    assert all(predicted > 0 for _, actual, predicted in totals if actual > 0)
    _, actual, predicted = np.array(totals, dtype=float).sum(axis=0)
    assert predicted == pytest.approx(actual, rel=0.25)


def test_clusters_cover_every_buyer(spark, folder):
    profiles_sql = """SELECT customer_id, (SELECT max(order_day) FROM purchases) - max(order_day),
                         count(*), sum(revenue) FROM purchases GROUP BY 1"""
    rows = rows_of(predictions.customer_clusters(spark, folder))
    assert_same_rows([row[:4] for row in rows], query_duckdb(folder, profiles_sql))
    assert {row[4] for row in rows} <= set(range(5))


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, sample_dir, settings
):
    rows = rows_of(predictions.customer_clusters(spark, sample_dir))
    nearest_fraction, unexplained_variance = scoring.cluster_quality(rows)
    assert (
        len({row[4] for row in rows}) == 5
        and nearest_fraction > 0.98
        and unexplained_variance < 0.4
    )
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(rows_of(predictions.customer_clusters(spark, sample_dir)), rows)


def test_repeat_purchase_model_scores_every_customer_seen_by_cutoff(spark, folder):
    expected_sql = """
        SELECT customer_id, min(age) FILTER (age >= 0) AS recency, min(age) < 0
        FROM (SELECT customer_id, max(order_day) OVER () - 90 - order_day AS age
              FROM wide_orders WHERE has_customer)
        GROUP BY 1 HAVING recency IS NOT NULL"""
    rows = rows_of(predictions.repeat_purchase_model(spark, folder))
    assert_same_rows([row[:3] for row in rows], query_duckdb(folder, expected_sql))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_repeat_purchase_model_beats_recency_baseline_without_leakage(
    spark, sample_dir
):
    tables = load_tables(spark, sample_dir)
    ids, recency, labels, probabilities = zip(
        *rows_of(loyalty.repeat_purchase_model(tables))
    )
    baseline_auc = scoring.roc_auc(labels, -np.array(recency))
    assert scoring.roc_auc(labels, probabilities) > baseline_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    [(latest,)] = query_duckdb(
        sample_dir, "SELECT max(order_day) FROM wide_orders WHERE has_customer"
    )
    is_masked = F.col("order_date").between(
        *(str(latest - timedelta(days=n)) for n in (89, 1))
    )
    masked_result = loyalty.repeat_purchase_model(
        replace_table(tables, ORDERS, tables.orders.where(~is_masked))
    )
    assert_same_rows(
        rows_of(masked_result.select("customer_id", "probability")),
        zip(ids, probabilities),
    )


@pytest.mark.parametrize(
    ("first_day", "last_day"),
    [
        ("2022-01-01", "2023-05-31"),
        ("2022-01-01", "2023-06-30"),
        ("2024-01-01", "2024-05-31"),
        ("2024-07-01", "2024-12-31"),
        ("2024-09-01", "2025-03-31"),
        ("2023-04-01", "2024-03-31"),
        ("2023-06-01", "2024-12-31"),
        ("2023-01-01", "2025-12-31"),
    ],
)
def test_repeat_purchase_model_is_robust_to_history_length(
    spark, large_dir, first_day, last_day
):
    tables = load_tables(spark, large_dir)
    orders = tables.orders.where(F.col("order_date").between(first_day, last_day))
    result = loyalty.repeat_purchase_model(replace_table(tables, ORDERS, orders))
    _, recency, labels, probabilities = zip(*rows_of(result))
    baseline_auc = scoring.roc_auc(labels, -np.array(recency))
    assert scoring.roc_auc(labels, probabilities) > baseline_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.08)


def test_every_buyer_has_lifetime_value_and_rank(spark, folder):
    buyers_sql = "SELECT DISTINCT customer_id FROM wide_orders WHERE has_customer AND month IS NOT NULL"
    clv = predictions.customer_lifetime_value(spark, folder).toArrow().to_pandas()
    assert_same_rows(zip(clv.customer_id), query_duckdb(folder, buyers_sql))
    assert clv.next_year_revenue.between(0, clv.lifetime_value).all()
    assert (
        clv.value_rank == clv.lifetime_value.rank(method="min", ascending=False)
    ).all()


@pytest.mark.parametrize(
    ("days_back", "error_share"), [(365, 0.8), (500, 0.9), (640, 0.9)]
)
def test_next_year_revenue_beats_prior_year_baseline(
    spark, large_dir, days_back, error_share
):
    [(cutoff,)] = query_duckdb(
        large_dir, f"SELECT max(order_day) - {days_back} FROM purchases"
    )
    clv = loyalty.customer_lifetime_value(
        filter_orders_through(load_tables(spark, large_dir), cutoff)
    )
    predicted_by_buyer = dict(rows_of(clv.select("customer_id", "next_year_revenue")))
    revenue_sql = f"""
        SELECT customer_id, sum(if(age BETWEEN 0 AND 364, revenue, 0)),
               sum(if(age BETWEEN -365 AND -1, revenue, 0))
        FROM (SELECT *, DATE '{cutoff}' - order_day AS age FROM purchases)
        GROUP BY 1 HAVING max(age) >= 0"""
    predicted, last_year, actual = np.array(
        [
            (predicted_by_buyer[buyer], *revenues)
            for buyer, *revenues in query_duckdb(large_dir, revenue_sql)
        ],
        dtype=float,
    ).T
    assert (
        np.abs(predicted - actual).sum()
        < error_share * np.abs(last_year - actual).sum()
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_recommends_five_unpurchased_products_per_buyer_when_available(spark, folder):
    split = scoring.PurchaseSplit(folder)
    recommended = scoring.group_by_customer(
        rows_of(predictions.product_recommendations(spark, folder))
    )
    assert set(recommended) <= set(split.before)
    for customer, purchased in split.before.items():
        eligible = set(split.candidates) - purchased
        assert (
            len(recommended[customer])
            == len(eligible & set(recommended[customer]))
            == min(len(eligible), 5)
        )


def test_recommendations_beat_popularity_baseline_without_leakage(spark, sample_dir):
    def get_recommendations(tables):
        return rows_of(
            recommendations.recommend(recommendations.training_purchases(tables))
        )

    tables = load_tables(spark, sample_dir)
    split = scoring.PurchaseSplit(sample_dir)
    rows = get_recommendations(tables)
    assert split.hits(scoring.group_by_customer(rows)) > 2 * split.hits(
        split.most_popular()
    )
    [(cutoff,)] = query_duckdb(sample_dir, "SELECT max(order_day) - 90 FROM purchases")
    assert_same_rows(get_recommendations(perturb_lines_after(tables, cutoff)), rows)


def assert_least_squares(result, folder):
    groups = query_duckdb(
        folder,
        """SELECT region_id, segment, isodow(order_day), count(*), avg(ship_days)
           FROM wide_orders WHERE has_region AND ship_days IS NOT NULL GROUP BY ALL""",
    )
    fitted = []
    if groups:
        levels = pd.DataFrame([map(repr, group[:3]) for group in groups])
        design = pd.get_dummies(levels).to_numpy(float)
        sqrt_weights = np.sqrt([group[3] for group in groups])
        means = [group[4] for group in groups]
        fitted = (
            design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], means * sqrt_weights)[0]
        )
    assert_same_rows(
        rows_of(result), [(*group, days) for group, days in zip(groups, fitted)]
    )


def test_shipping_days_model_matches_least_squares_fit(spark, folder):
    assert_least_squares(predictions.shipping_days_model(spark, folder), folder)


def test_shipping_days_model_handles_high_cardinality_segments(spark, tmp_path):
    rng = Random(0)
    customers = [
        (n, "C", None, rng.randint(1, 3), f"segment {n % 500}") for n in range(1000)
    ]
    orders = [
        (
            n,
            n % 1000,
            f"2024-01-0{rng.randint(1, 7)}",
            f"2024-01-1{rng.randint(0, 9)}",
            None,
        )
        for n in range(2000)
    ]
    folder = datasets.write(
        tmp_path, {**TINY_DATASET, "customers": customers, "sales_orders": orders}
    )
    assert_least_squares(predictions.shipping_days_model(spark, folder), folder)
