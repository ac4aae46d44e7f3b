"""Counts, means and mean centring. Both null and NaN are treated as missing."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, stddev_samp, when

from examlake.functions.numbers import nan_to_null
from examlake.operators.joins import join_lookup
from examlake.operators.rows import extend


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("n_rows"))


def _mean_columns(column: str) -> list[Column]:
    value = nan_to_null(col(column))
    return [
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        avg(value).alias("mean"),
    ]


def mean(df: DataFrame, column: str) -> DataFrame:
    """Return exactly one row with ``n_rows``, ``n_values`` and ``mean`` (null if there are no values)."""
    return df.agg(*_mean_columns(column))


def segment_mean(
    df: DataFrame, group_col: str, column: str, segments: Sequence[Any] | None = None
) -> DataFrame:
    """Compute :func:`mean` per ``group_col`` value, optionally only for ``segments``, which may include None."""
    if segments is not None:
        in_segments = col(group_col).isin(
            [segment for segment in segments if segment is not None]
        )
        df = df.where(
            in_segments | col(group_col).isNull() if None in segments else in_segments
        )
    return df.groupBy(group_col).agg(*_mean_columns(column))


def mean_with_total(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Compute per-segment and overall means in one pass; ``scope`` is the grouping column's name or ``all``."""
    scope = when(grouping(group_col) == 1, "all").otherwise(group_col).alias("scope")
    means = df.rollup(group_col).agg(scope, *_mean_columns(column))
    return means.select("scope", group_col, "n_rows", "n_values", "mean")


def center(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Append ``column`` minus its global mean.

    The mean is a scalar subquery, so rows are not shuffled; an unpartitioned window would move them
    all to one partition. The input is scanned twice, so materialise it first if it is expensive to compute.
    """
    value = nan_to_null(col(column))
    return extend(df, {output_col: value - df.select(avg(value)).scalar()})


def with_group_moments(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Append the ``group_mean`` and ``group_deviation`` of ``column``, grouped by ``keys``.

    ``group_deviation`` is the sample standard deviation, or null if all values are equal. Groups are
    aggregated first and joined back, so no group has to fit in a single task.
    """
    value = nan_to_null(col(column))
    moments = df.groupBy(*keys).agg(
        avg(value).alias("group_mean"),
        when(has_multiple_values(value), stddev_samp(value)).alias("group_deviation"),
    )
    return join_lookup(df, moments, keys)


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate expression that checks for more than one distinct value.

    Compares min and max because floating-point error can give constant values a nonzero variance.
    """
    return F.min(value) < F.max(value)
