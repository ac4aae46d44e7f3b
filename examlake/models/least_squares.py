"""Ordinary least squares with numeric and categorical predictors.

One-hot encoding every level makes the predictors collinear, so MLlib falls back to an approximate
solver. This module aggregates the normal equations in one pass and solves them to full precision
with the conjugate gradient method, keeping them in a distributed table regardless of cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from examlake.models import ConvergenceError
from examlake.operators.joins import join_lookup
from examlake.workspace import checkpoint_with_metrics, scratch_table

CONSTANT = "(constant)"
_RELATIVE_RESIDUAL = 1e-12


def fit_least_squares(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return a fitted ``coefficient`` per ``predictor`` and, if categorical, per ``level`` (including null)."""

    def build_entry(predictor: str, level, value):
        term = struct(
            lit(predictor).alias("predictor"), level.cast("string").alias("level")
        )
        return struct(term.alias("term"), value.cast("double").alias("x"))

    design_row = array(
        build_entry(CONSTANT, lit(None), lit(1)),
        *(build_entry(name, lit(None), col(name)) for name in numeric_cols),
        *(build_entry(name, col(name), lit(1)) for name in categorical_cols),
    )
    equations = checkpoint_with_metrics(
        df.groupBy(*numeric_cols, *categorical_cols)
        .agg(count("*").alias("n"), F.sum(target_col).alias("y"))
        .select("n", "y", design_row.alias("design"))
        .select("n", "y", "design", inline("design"))
        .select("n", "y", "term", "x", explode("design").alias("partner"))
        .groupBy("term", col("partner.term").alias("other"))
        .agg(
            F.sum(col("n") * col("x") * col("partner.x")).alias("product"),
            F.sum(col("x") * col("y")).alias("moment"),
        ),
        scratch_table,
        n_terms=count_if(col("term") == col("other")),
    )
    return _solve_conjugate_gradient(
        equations.frame, max_steps=2 * equations.metrics["n_terms"] + 10
    )


def _solve_conjugate_gradient(equations: DataFrame, max_steps: int) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradient, with one row per term.

    Uses the Chronopoulos and Gear (1989) variant, so each iteration checkpoints one table and computes
    its inner products in the same pass.
    """
    terms = equations.where("term = other AND product > 0").selectExpr(
        "term",
        "product AS diagonal",
        "moment AS residual",
        "0D AS coefficient",
        "0D AS heading",
        "0D AS effect",
    )
    state = checkpoint_with_metrics(terms, scratch_table)
    threshold = None
    prev_norm_sq = float("inf")
    curvature = 0.0
    for _ in range(max_steps):
        preconditioned = state.frame.selectExpr("*", "residual / diagonal AS pull")
        matvec = (
            join_lookup(
                equations,
                state.derive(preconditioned.selectExpr("term AS other", "pull")),
                ["other"],
            )
            .groupBy("term")
            .agg(expr("sum(product * pull) AS push"))
        )
        inner_products = {
            "size": expr("sum(residual * pull)"),
            "bend": expr("sum(push * pull)"),
        }
        state = checkpoint_with_metrics(
            preconditioned.join(matvec, "term"), scratch_table, **inner_products
        )
        residual_norm_sq = state.metrics["size"] or 0.0
        threshold = threshold or residual_norm_sq * _RELATIVE_RESIDUAL**2
        if residual_norm_sq <= threshold:
            return state.frame.select("term.*", "coefficient")
        beta = residual_norm_sq / prev_norm_sq
        prev_norm_sq = residual_norm_sq
        curvature = state.metrics["bend"] - beta**2 * curvature
        direction_df = state.frame.withColumns(
            {
                "heading": col("pull") + beta * col("heading"),
                "effect": col("push") + beta * col("effect"),
            }
        )
        updates = {
            "coefficient": col("coefficient")
            + residual_norm_sq / curvature * col("heading"),
            "residual": col("residual") - residual_norm_sq / curvature * col("effect"),
        }
        state = state.derive(direction_df.withColumns(updates).drop("pull", "push"))
    raise ConvergenceError(
        f"The normal equations were not solved in {max_steps} steps."
    )


def predict(
    df: DataFrame,
    coefficients: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Append the predicted value. Levels not seen during fitting contribute zero."""
    checkpointed = checkpoint_with_metrics(coefficients)
    numeric_terms = checkpointed.frame.where(
        col("predictor").isin(CONSTANT, *numeric_cols)
    )
    slopes = dict(numeric_terms.select("predictor", "coefficient").collect())
    prediction = sum(
        (slopes.get(name, 0.0) * col(name) for name in numeric_cols),
        lit(slopes.get(CONSTANT, 0.0)),
    )
    joined_df = df
    for name in categorical_cols:
        levels = checkpointed.frame.where(col("predictor") == name).select(
            col("level").alias("_level"), col("coefficient").alias(f"_{name}")
        )
        joined_df = joined_df.withColumn("_level", col(name).cast("string"))
        joined_df = join_lookup(joined_df, checkpointed.derive(levels), ["_level"])
        prediction += coalesce(f"_{name}", lit(0.0))
    return joined_df.select(*df.columns, prediction.alias(output_col))
