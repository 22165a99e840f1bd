"""Ridge regression with one effect per row and per column of a sparse matrix.

There can be millions of effects, so they stay in DataFrames and only a few aggregates are collected
per iteration. Given the row effects, each column effect has a closed form. Substituting it leaves a
linear system in the row effects, which is solved with the preconditioned conjugate gradient method.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from taktline.execution import skew_safe_join, materialize


def _with_column_effects(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``value`` to each pair: the regularized mean of ``values`` for its ``column_key``."""
    column_effects = values.groupBy("column_key").agg(
        expr("sum(value) / (count(*) + 1) AS value")
    )
    return skew_safe_join(pairs, column_effects, "column_key")


def _with_matvec_product(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
    pair_directions = pairs.join(
        state.selectExpr("row_key", "direction AS value"), "row_key"
    )
    cross_terms = (
        _with_column_effects(pairs, pair_directions)
        .groupBy("row_key")
        .agg(F.sum("value").alias("echo"))
    )
    return state.join(cross_terms, "row_key").selectExpr(
        *state.columns, "weight * direction - echo AS product"
    )


def _solve_row_effects(pairs: DataFrame, max_error: float, max_steps: int) -> DataFrame:
    state = materialize(
        _with_column_effects(pairs, pairs.withColumnRenamed("y", "value"))
        .groupBy("row_key")
        .agg(expr("count(*) + 1 AS weight"), expr("sum(y - value) AS residual"))
        .selectExpr("*", "0D AS effect", "residual / weight AS direction")
    )
    convergence_exprs = (
        "nvl(max(abs(residual)), 0D)",
        "sum(residual * residual / weight)",
    )
    max_residual, norm_sq = state.selectExpr(*convergence_exprs).first()
    for _ in range(max_steps):
        if max_residual <= max_error:
            return state
        state = materialize(_with_matvec_product(pairs, state))
        step_size = norm_sq / state.selectExpr("sum(direction * product)").first()[0]
        state = state.selectExpr(
            "row_key",
            "weight",
            f"residual - {step_size}D * product AS residual",
            f"effect + {step_size}D * direction AS effect",
            "direction",
        )
        prev_norm_sq = norm_sq
        max_residual, norm_sq = state.selectExpr(*convergence_exprs).first()
        state = state.withColumn(
            "direction",
            expr(f"residual / weight + {norm_sq / prev_norm_sq}D * direction"),
        )
    raise RuntimeError(
        f"The effects did not converge in {max_steps} steps; they may be off by {max_residual}."
    )


def fit_two_way_effects(
    pairs: DataFrame, max_error: float, max_steps: int = 1000
) -> DataFrame:
    """Minimize the sum of squares of ``y - row effect - column effect`` plus an L2 penalty on all effects.

    ``pairs`` has one row per ``row_key`` and ``column_key``. It is read in every iteration, so it should
    be materialized. Returns ``is_row``, ``key``, ``n_pairs`` and ``effect``.

    The normal equations are diagonally dominant by a margin of 1, so the largest residual bounds every
    effect's distance from the optimum. ``max_error`` is therefore a guaranteed error bound.
    """
    row_effects = _solve_row_effects(pairs, max_error, max_steps)
    column_effects = (
        pairs.join(row_effects.select("row_key", "effect"), "row_key")
        .groupBy("column_key")
        .agg(
            count("*").alias("n_pairs"),
            expr("sum(y - effect) / (count(*) + 1) AS effect"),
        )
    )
    return row_effects.selectExpr(
        "true AS is_row", "row_key AS key", "weight - 1 AS n_pairs", "effect"
    ).union(column_effects.selectExpr("false", "column_key", "n_pairs", "effect"))
