"""Repeat purchase propensity and customer lifetime value models.

Both models start from a baseline that assumes each customer orders at a constant rate until they
churn, which is not observed. A correction is fitted on point-in-time *snapshots*: customer features
as of past dates, paired with later outcomes. The less history there is, the smaller the correction.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.draws import DeterministicRandom
from tallyhouse.functions.money import to_amount, quotient, total
from tallyhouse.operators.ranking import with_rank
from tallyhouse.runtime import materialize
from tallyhouse.schema import SalesTables

DAYS_PER_MONTH = 30
DAYS_PER_QUARTER = 90
DAYS_PER_YEAR = 365

# Priors for a customer before their own orders are observed: the number of days with an order per
# month, and the mean lifetime in days.
PRIOR_ORDER_DAYS = 0.7
PRIOR_LIFETIME = 500
# Precision of the zero-mean prior on the correction coefficients (L2 regularization strength).
PRIOR_PRECISION = 100
# A customer's mean order value is shrunk toward the global mean with this many pseudo-orders.
PRIOR_ORDERS = 2
# In pooled rates, an account with this many orders has half the per-order weight of a small one.
LARGE_ACCOUNT_ORDERS = 100


def repeat_purchase_model(
    tables: SalesTables, horizon: int = 90, held_out: int = 90
) -> DataFrame:
    """Predict each customer's `probability` of ordering within `horizon` days after a cutoff.

    The cutoff is `held_out` days before the latest order, and `bought_again` is the actual outcome.
    No data after the cutoff leaks into the model.
    """
    daily_orders = _aggregate_daily_orders(
        tables, tables.orders.withColumn("revenue", F.lit(0)), held_out
    )
    return _build_snapshots(daily_orders, F.lit([0]), F.lit(horizon)).select(
        "customer_id",
        "recency_days",
        (F.col("later_orders") > 0).alias("bought_again"),
        _estimate_order_probability(
            daily_orders.filter(F.col("age") >= 0), horizon
        ).alias("probability"),
    )


def customer_lifetime_value(
    tables: SalesTables, years: int = 5, discount_rate: float = 0.10
) -> DataFrame:
    """Estimate each buyer's revenue next year and over `years`, and rank buyers by lifetime value.

    Next year's revenue is the product of the probability of staying active, the recent order rate
    and the mean order value. The past year is used to estimate how much of that rate active
    customers retain, and the year-over-year decay. Later years are discounted to present value.
    """
    priced_orders = tables.orders.join(
        rollups.aggregate_lines_by_order(tables.items), "order_id", "left"
    )
    daily_orders = _aggregate_daily_orders(tables, priced_orders, held_out=0)
    snapshots = materialize(
        _build_snapshots(daily_orders, F.lit([0, DAYS_PER_YEAR]), F.lit(DAYS_PER_YEAR))
    )
    current, year_ago = (
        snapshots.filter(F.col("days_back") == lag) for lag in (0, DAYS_PER_YEAR)
    )
    order_rate = F.col("yearly_pace")
    later_orders = F.col("later_orders")
    active_retention, retention = year_ago.agg(
        _retention_rate(
            later_orders, F.when(later_orders > 0, order_rate).otherwise(0)
        ),
        _retention_rate(later_orders, order_rate),
    ).first()
    lifetime_multiplier = sum(
        (retention / (1 + discount_rate)) ** year for year in range(years)
    )

    prior_revenue = (
        PRIOR_ORDERS * current.agg(quotient(F.sum("revenue"), F.sum("orders"))).scalar()
    )
    order_value = F.greatest(F.col("revenue") + prior_revenue, F.lit(0)) / (
        F.col("orders") + PRIOR_ORDERS
    )
    expected_orders = F.col("chance_active") * order_rate * active_retention
    customer_values = materialize(
        current.withColumn(
            "chance_active", _estimate_order_probability(daily_orders, DAYS_PER_YEAR)
        ).select(
            "customer_id",
            F.col("revenue").alias("past_revenue"),
            "chance_active",
            expected_orders.alias("expected_orders"),
            to_amount(order_value).alias("expected_order_value"),
            to_amount(expected_orders * order_value).alias("next_year_revenue"),
            to_amount(expected_orders * order_value * lifetime_multiplier).alias(
                "lifetime_value"
            ),
        )
    )
    return with_rank(customer_values, "lifetime_value", "value_rank").select(
        *customer_values.columns, "value_rank"
    )


def _aggregate_daily_orders(
    tables: SalesTables, orders: DataFrame, held_out: int
) -> DataFrame:
    """Aggregate order count (`placed`) and revenue (`spent`) per known customer and day.

    `age` is the number of days before the cutoff.
    """
    daily_orders = (
        rollups.get_dated_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("placed"), F.sum("revenue").alias("spent"))
    )
    daily_orders = materialize(rollups.filter_known_customers(daily_orders, tables))
    latest_date = daily_orders.agg(F.max("order_date")).scalar()
    return daily_orders.withColumn(
        "age", F.datediff(latest_date, "order_date") - held_out
    )


def _build_snapshots(
    daily_orders: DataFrame, days_back: Column, exposure: Column
) -> DataFrame:
    """Build a snapshot of existing buyers as of each of `days_back` days before the cutoff.

    `later_orders` counts their orders in the following `exposure` days. All other columns use only
    data available on the snapshot date. `yearly_pace` is the annual order rate, exponentially
    weighted with a half-life of one year.
    """
    age = F.col("age") - F.col("days_back")
    order_count = F.col("placed")
    is_observed = age >= 0
    decayed_orders = F.sum(
        F.when(is_observed, order_count * 0.5 ** (age / DAYS_PER_YEAR))
    )
    decayed_days = (
        DAYS_PER_YEAR / math.log(2) * (1 - 0.5 ** (F.max(age) / DAYS_PER_YEAR))
    )
    return (
        daily_orders.withColumn("days_back", F.explode(days_back))
        .withColumn("exposure", exposure)
        .groupBy("customer_id", "days_back", "exposure")
        .agg(
            F.min(F.when(is_observed, age)).cast("bigint").alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.count_if(is_observed).alias("order_days"),
            F.sum(F.when(is_observed, order_count)).alias("orders"),
            total(F.when(is_observed, F.col("spent"))).alias("revenue"),
            F.try_divide(
                DAYS_PER_YEAR * decayed_orders, decayed_days + DAYS_PER_QUARTER
            ).alias("yearly_pace"),
            F.sum(order_count * age.between(-F.col("exposure"), -1).cast("int")).alias(
                "later_orders"
            ),
        )
        .filter(F.col("order_days") > 0)
    )


def _estimate_order_probability(daily_orders: DataFrame, horizon: int) -> Column:
    """Fit a logistic correction on past snapshots and return the corrected probability as a column.

    Each customer is sampled at a random lag before the cutoff and at every doubling of that lag,
    which covers the full history while favouring recent dates. Examples whose outcome window is
    censored by the cutoff are down-weighted.
    """
    min_lag = DeterministicRandom(0, "customer_id").between(
        "lesson", horizon // 4 + 1, horizon // 2 + 1
    )
    doublings = F.log2((F.col("age") + horizon) / min_lag).cast("int")
    days_back = F.transform(
        F.sequence(F.lit(0), doublings), lambda exponent: min_lag * 2**exponent
    )
    snapshots = _build_snapshots(
        daily_orders, days_back, F.least("days_back", F.lit(horizon))
    )

    baseline = _baseline_log_odds()
    features = [
        F.lit(1.0),
        baseline,
        F.log1p(F.col("recency_days") / DAYS_PER_MONTH),
        1 / F.col("order_days"),
        DAYS_PER_QUARTER / (F.col("tenure_days") + DAYS_PER_QUARTER),
    ]
    examples = snapshots.select(
        baseline.alias("offset"),
        F.array(*features).alias("features"),
        (F.col("later_orders") > 0).cast("double").alias("outcome"),
        (F.col("exposure") / horizon).alias("weight"),
    )
    coefficients = _fit_regularized_logistic(materialize(examples), len(features))
    return _sigmoid(sum(map(Column.__mul__, features, coefficients), baseline))


def _baseline_log_odds() -> Column:
    """Return the log-odds of an order within `exposure` days, from order rate and recency alone.

    The longer a customer is inactive relative to their order rate, the more likely they are to have
    churned. Probabilities are smoothed away from 0 and 1 so that no account can dominate the fit.
    """
    recency = F.col("recency_days")
    exposure = F.col("exposure")
    frequency = F.col("order_days") - 1 + PRIOR_ORDER_DAYS
    observed_days = F.col("tenure_days") + DAYS_PER_MONTH
    cumulative_hazard = (
        frequency * F.log(observed_days / (observed_days - recency))
        + recency / PRIOR_LIFETIME
    )
    churn_odds = (
        (observed_days - recency)
        / frequency
        / PRIOR_LIFETIME
        * F.expm1(cumulative_hazard)
    )
    p_order_if_active = 1 - (observed_days / (observed_days + exposure)) ** frequency
    expected_wait = exposure / (2 + exposure * frequency / observed_days)
    p_order = (
        p_order_if_active * F.exp(-expected_wait / PRIOR_LIFETIME) / (1 + churn_odds)
    )
    return F.log((p_order + 1e-3) / (1 - p_order + 1e-3))


def _fit_regularized_logistic(
    examples: DataFrame, num_features: int, max_iter: int = 100
) -> list[float]:
    """Fit L2-regularized logistic regression coefficients for `features` with a fixed `offset`.

    Uses Newton's method, with one aggregation per iteration. The coefficients are rounded because
    their last digits depend on partitioning.
    """
    features = [F.col("features")[index] for index in range(num_features)]
    weight = F.col("weight")
    prob = F.col("chance")
    coefficients = np.zeros(num_features)
    gradient_aggs = [
        F.sum(weight * (F.col("outcome") - prob) * feature) for feature in features
    ]
    hessian_aggs = [
        F.sum(weight * prob * (1 - prob) * a * b)
        for a, b in product(features, features)
    ]
    for _ in range(max_iter):
        log_odds = sum(
            map(Column.__mul__, features, coefficients.tolist()), F.col("offset")
        )
        sums = (
            examples.withColumn("chance", _sigmoid(log_odds))
            .agg(*gradient_aggs, *hessian_aggs)
            .first()
        )
        gradient, hessian = np.split(
            np.array([value or 0.0 for value in sums]), [num_features]
        )
        step = np.linalg.solve(
            hessian.reshape(num_features, num_features)
            + PRIOR_PRECISION * np.eye(num_features),
            gradient - PRIOR_PRECISION * coefficients,
        )
        coefficients += step / math.hypot(1, *step)
        if np.abs(step).max() < 0.01:
            return coefficients.round(5).tolist()
    raise ArithmeticError(f"The fit did not settle in {max_iter} steps.")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _retention_rate(actual: Column, expected: Column) -> Column:
    """Aggregate the ratio of actual to expected orders, capped at 1.

    Large accounts are down-weighted so that none dominates the result.
    """
    weight = 1 / (LARGE_ACCOUNT_ORDERS + actual + expected)
    return F.least(
        quotient(F.sum(weight * actual), F.sum(weight * expected)), F.lit(1.0)
    )
