"""Model evaluation metrics and baselines, computed from the input tables without Spark."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd

from tests.support import query_duckdb


def forecast_error_vs_baseline(folder: str, forecasts: list[tuple]) -> float:
    """Return the absolute error relative to a baseline of each region's trailing 28-day mean."""
    first_day = min(day for _, day, _, _ in forecasts)
    means = dict(
        query_duckdb(
            folder,
            f"""SELECT region_id, sum(revenue) / 28 FROM wide_lines
                WHERE has_region AND DATE '{first_day}' - order_day BETWEEN 1 AND 28 GROUP BY 1""",
        )
    )
    model_error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in forecasts
    )
    baseline_error = sum(
        abs(float(actual) - means.get(region, 0)) for region, _, actual, _ in forecasts
    )
    return model_error / baseline_error


def roc_auc(labels, scores) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative. Ties count half."""
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)


def cluster_quality(profiles: list[tuple]) -> tuple[float, float]:
    """Return the fractions of buyers assigned to their nearest centroid and of unexplained variance."""
    logs = np.log1p(
        np.maximum(np.array([row[1:4] for row in profiles], dtype=float), 0)
    )
    points = (logs - logs.mean(axis=0)) / np.where(
        logs.std(axis=0) > 1e-12, logs.std(axis=0), 1
    )
    _, clusters = np.unique([row[4] for row in profiles], return_inverse=True)
    centroids = np.array(
        [points[clusters == n].mean(axis=0) for n in range(clusters.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), clusters]
    return (distances.argmin(axis=1) == clusters).mean(), assigned_distances.sum() / (
        points**2
    ).sum()


class PurchaseSplit:
    """Train/test split of customer purchases (last 90 days held out), with a popularity baseline."""

    def __init__(self, folder: str):
        self.before = defaultdict(set)
        self.after = defaultdict(set)
        purchases_sql = """
            SELECT DISTINCT customer_id, product_id, order_day > max(order_day) OVER () - 90
            FROM wide_lines WHERE has_product AND has_customer AND order_day IS NOT NULL"""
        for customer, product, held_out in query_duckdb(folder, purchases_sql):
            (self.after if held_out else self.before)[customer].add(product)
        buyer_counts = Counter(
            product for products in self.before.values() for product in products
        )
        self.candidates = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )[10:]

    def most_popular(self) -> dict[int, list[int]]:
        return {
            customer: list(
                islice((p for p in self.candidates if p not in purchased), 5)
            )
            for customer, purchased in self.before.items()
        }

    def hits(self, recommended: dict[int, list[int]]) -> int:
        return sum(
            len(self.after[buyer].intersection(products))
            for buyer, products in recommended.items()
        )


def group_by_customer(recommendations: list[tuple]) -> dict[int, list[int]]:
    products_by_customer = defaultdict(list)
    for customer, position, product in sorted(recommendations):
        products_by_customer[customer].append(product)
        assert position == len(products_by_customer[customer])
    return products_by_customer


def exact_page_rank(
    baskets: list[set[int]], damping: float = 0.85
) -> dict[int, tuple[int, float]]:
    """Return each product's degree and PageRank score, using the dense co-purchase matrix."""
    products = sorted(
        {product for basket in baskets if len(basket) > 1 for product in basket}
    )
    index = {product: i for i, product in enumerate(products)}
    adjacency = np.zeros((len(products), len(products)))
    for basket in baskets:
        basket_indices = [index[product] for product in basket if product in index]
        adjacency[np.ix_(basket_indices, basket_indices)] += 1
    np.fill_diagonal(adjacency, 0)
    system = np.eye(len(products)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        system, np.full(len(products), (1 - damping) / len(products))
    )
    return dict(
        zip(products, zip((adjacency > 0).sum(axis=0).tolist(), scores.tolist()))
    )
