"""Raking (iterative proportional fitting): weighting respondents to match population margins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from examlake.operators.joins import join_lookup
from examlake.workspace import Measured, checkpoint_with_metrics, scratch_table


def rake(
    df: DataFrame,
    group_col: str,
    margins: Sequence[str],
    is_respondent: Column,
    sweeps: int,
) -> DataFrame:
    """Return ``n_respondents`` and their ``weight`` for each combination of ``margins`` with respondents.

    A sweep rescales the weights to match the row totals of each margin in turn, separately for each
    value of ``group_col``. A weight is the product of one factor per margin, so the input is read once,
    its contingency table is materialized once, and each step writes only one margin's factors.
    """
    counts = [
        count("*").alias("_n_rows"),
        count_if(is_respondent).alias("n_respondents"),
    ]
    cells = scratch_table(df.groupBy(group_col, *margins).agg(*counts))
    factor = try_divide(F.sum("_n_rows"), F.sum(col("weight") * col("n_respondents")))
    factors = {}
    for margin in [] if cells.isEmpty() else list(margins) * sweeps:
        factors.pop(margin, None)
        grouped = _apply_raking_factors(cells, group_col, factors).groupBy(
            group_col, margin
        )
        factors[margin] = checkpoint_with_metrics(
            grouped.agg(factor.alias("_factor")), scratch_table
        )
    return _apply_raking_factors(
        cells.where("n_respondents > 0"), group_col, factors
    ).drop("_n_rows")


def _apply_raking_factors(
    cells: DataFrame, group_col: str, factors: Mapping[str, Measured]
) -> DataFrame:
    cells = cells.withColumn("weight", lit(1.0))
    for margin, margin_factors in factors.items():
        joined = join_lookup(cells, margin_factors, [group_col, margin])
        cells = joined.selectExpr(
            "* EXCEPT (weight, _factor)", "weight * _factor AS weight"
        )
    return cells
