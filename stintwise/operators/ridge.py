"""Weighted ridge regression on named, signed (+1/-1) indicator features."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from stintwise.functions.aggregates import sum_columns
from stintwise.operators.stacking import union_by_name
from stintwise.sources.scratch import Workspace, checkpointed

TOLERANCE = 1e-3
MAX_ITERATIONS = 10_000


class _SolverState(NamedTuple):
    """Conjugate gradient vectors (one row per feature) and inner products for the next update."""

    vectors: DataFrame
    squared_residual: float
    alignment: float
    curvature: float


def fit_ridge(
    observations: DataFrame, penalty: float, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit a ridge regression without an intercept, returning a ``coefficient`` per ``feature``.

    An observation has a ``weight``, a ``target`` and two arrays of features. Its prediction is the
    sum of the coefficients of ``plus`` less those of ``minus``. The coefficients minimise the
    weighted squared error plus ``penalty`` times their sum of squares.

    One pass aggregates the observations into the normal equations, with a row for each pair of
    co-occurring features. These are solved by preconditioned conjugate gradient, with one join per
    iteration and all vectors stored in a DataFrame. No eigenvalue is below the penalty, so once the
    residual norm is at most ``penalty * tolerance``, every coefficient is guaranteed to be within
    ``tolerance`` of the exact solution.
    """
    with Workspace(observations.sparkSession) as workspace:
        equations = workspace.keep(_build_normal_equations(observations))
        initial = equations.where("feature = other").select(
            "feature",
            (col("entry") + penalty).alias("diagonal"),
            col("moment").alias("residual"),
            *(lit(0.0).alias(name) for name in ("coefficient", "direction", "image")),
        )
        if initial.isEmpty():
            return initial.select("feature", "coefficient").limit(0)
        state, prev_state, step_size = (
            _multiply(initial, equations, penalty, workspace),
            None,
            1.0,
        )
        for _ in range(MAX_ITERATIONS):
            if math.sqrt(state.squared_residual) <= penalty * tolerance:
                return checkpointed(state.vectors.select("feature", "coefficient"))
            beta = state.alignment / prev_state.alignment if prev_state else 0.0
            step_size = state.alignment / (
                state.curvature - beta * state.alignment / step_size
            )
            direction = col("residual") / col("diagonal") + beta * col("direction")
            direction_product = col("product") + beta * col("image")
            updated = state.vectors.select(
                "feature",
                "diagonal",
                (col("residual") - step_size * direction_product).alias("residual"),
                (col("coefficient") + step_size * direction).alias("coefficient"),
                direction.alias("direction"),
                direction_product.alias("image"),
            )
            state, prev_state = _multiply(updated, equations, penalty, workspace), state
    raise RuntimeError(f"The fit did not settle within {MAX_ITERATIONS} iterations.")


def _build_normal_equations(observations: DataFrame) -> DataFrame:
    """Return the Gram matrix ``entry`` for each ``feature`` and ``other`` pair.

    On diagonal rows, ``moment`` holds the right-hand side of the normal equations.
    """
    signed_features = expr(
        "transform(plus, name -> struct(name, 1)) || transform(minus, name -> struct(name, -1))"
    )
    return (
        observations.groupBy("plus", "minus")
        .agg(
            *sum_columns("weight"), F.sum(col("weight") * col("target")).alias("moment")
        )
        .select("weight", "moment", signed_features.alias("terms"))
        .select("*", inline("terms").alias("feature", "sign"))
        .select("*", inline("terms").alias("other", "other_sign"))
        .groupBy("feature", "other")
        .agg(
            expr("sum(sign * other_sign * weight)").alias("entry"),
            expr("sum(sign * moment)").alias("moment"),
        )
    )


def _multiply(
    vectors: DataFrame, equations: DataFrame, penalty: float, workspace: Workspace
) -> _SolverState:
    """Add the ``product`` of the matrix and the preconditioned residual, in a single Spark job."""
    preconditioned = col("residual") / col("diagonal")
    terms = equations.join(
        vectors.withColumnRenamed("feature", "other"), "other"
    ).select("feature", (col("entry") * preconditioned).alias("product"))
    inner_products = Observation()
    multiplied = (
        union_by_name(vectors.withColumn("product", penalty * preconditioned), terms)
        .groupBy("feature")
        .agg(*sum_columns(*vectors.columns[1:], "product"))
        .observe(
            inner_products,
            F.sum(col("residual") ** 2).alias("squared_residual"),
            F.sum(col("residual") * preconditioned).alias("alignment"),
            F.sum(col("product") * preconditioned).alias("curvature"),
        )
    )
    materialized = workspace.keep(multiplied)
    return _SolverState(materialized, **inner_products.get)
