"""Conjugate gradient solver for large symmetric linear systems stored in DataFrames.

Uses the Chronopoulos and Gear (1989) variant with a Jacobi (diagonal) preconditioner. An iteration
costs one matrix-vector product and one aggregation of three scalars. Vectors are never collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import IterationCheckpoint, union_all


def solve_symmetric(
    equations: DataFrame,
    off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 500,
) -> DataFrame:
    """Solve a positive semi-definite system until every residual is within `tolerance`.

    `equations` has one row per unknown: `id`, `diagonal` and `target`. `off_diagonal` multiplies a
    vector (`id`, `value`) by the off-diagonal part of the matrix, and may return several terms per
    id. The result has `id`, `diagonal` and `solution`.
    """
    residual = F.col("residual")
    preconditioned = residual / F.col("diagonal")
    matvec = residual + F.coalesce("value", F.lit(0.0))
    state = equations.select(
        "id",
        "diagonal",
        F.col("target").cast("double").alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("solution", "direction", "direction_image")
        ),
    )
    previous_gamma = alpha = float("inf")
    checkpoint = IterationCheckpoint()
    for _ in range(max_steps):
        terms = union_all(
            [state, off_diagonal(state.select("id", preconditioned.alias("value")))]
        )
        sums = (F.sum(name).alias(name) for name in terms.columns if name != "id")
        state = checkpoint.store(terms.groupBy("id").agg(*sums))
        max_residual, gamma, delta = state.agg(
            F.max(F.abs(residual)),
            F.sum(preconditioned * residual),
            F.sum(preconditioned * matvec),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select("id", "diagonal", "solution")

        beta = gamma / previous_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        previous_gamma = gamma
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.select(
            "id",
            "diagonal",
            (residual - alpha * direction_matvec).alias("residual"),
            (F.col("solution") + alpha * direction).alias("solution"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
    raise ArithmeticError(f"No solution within {tolerance} after {max_steps} steps.")
