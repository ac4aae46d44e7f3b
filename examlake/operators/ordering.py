"""Exact ranks, quantiles and running totals for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lead,
    lit,
    spark_partition_id,
    when,
)

from examlake.operators.joins import join_lookup, join_null_safe
from examlake.workspace import checkpoint


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, weight: Column | str
) -> DataFrame:
    """Compute running totals by ascending ``order_col``, which must be non-null and unique within each group.

    Appends ``before`` (the weight of the preceding rows), ``total`` (the weight of the group) and
    ``following`` (the next ``order_col`` value). A plain window would sort a whole group in one task.
    Instead, the data is split into equal-sized range partitions that are processed independently, and
    groups that span partition boundaries are corrected afterwards.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    partial_totals = partitioned.groupBy(*partition_keys).agg(
        F.sum(weight).alias("_weight"), F.min(order_col).alias("_first")
    )
    cross_partition_cols = _running_total_columns(keys, "_range", "_weight", "_first")
    # Only a partition's first and last groups can span a boundary, so this has at most two rows per partition.
    corrections = (
        partial_totals.select(
            *partition_keys,
            *(value.alias(f"_{name}") for name, value in cross_partition_cols.items()),
            count("*").over(Window.partitionBy(*keys)).alias("_n_pieces"),
        )
        .where(col("_n_pieces") > 1)
        .drop("_n_pieces")
    )
    windowed = partitioned.withColumns(
        _running_total_columns(partition_keys, order_col, weight, order_col)
    )
    return join_null_safe(
        windowed, broadcast(corrections), partition_keys, "left"
    ).select(
        *df.columns,
        (col("before") + coalesce("_before", lit(0))).alias("before"),
        coalesce("_total", "total").alias("total"),
        coalesce("following", "_following").alias("following"),
    )


def _running_total_columns(
    keys: Sequence[str], order_col: str, weight: Column | str, lead_col: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": coalesce(F.sum(weight).over(preceding_window), lit(0)),
        "total": F.sum(weight).over(full_window),
        "following": lead(lead_col).over(window),
    }


def _cumulative_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    counts = df.where(col(column).isNotNull()).groupBy(*keys, column).count()
    return running_totals(counts, keys, column, "count")


def with_ranks(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Append ``rank`` (1 for the highest value) and ``percentile`` (percentage of values at or below).

    Only the distinct values are ordered; the rows themselves are never sorted.
    """
    cumulative_count = col("before") + col("count")
    ranks = _cumulative_histogram(df, keys, column).select(
        *keys,
        column,
        (col("total") - cumulative_count + 1).alias("rank"),
        (100.0 * cumulative_count / col("total")).alias("percentile"),
    )
    return join_lookup(df, ranks, [*keys, column])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and a linearly interpolated quantile for each entry of ``probabilities``, per group.

    Avoids Spark's exact ``percentile``, which holds all distinct values of a group in one task's memory.
    """

    def get_value_at(position: Column) -> Column:
        contains_position = position.between(
            col("before"), col("before") + col("count") - 1
        )
        return F.max(when(contains_position, col(column)))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("total") - 1) * float(probability)
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position % 1)

    return (
        _cumulative_histogram(df, keys, column)
        .groupBy(*keys)
        .agg(
            F.max("total").alias("n_values"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
