"""Deterministic sampling and resampling. Results depend on the data and seed, not on row order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    percentile,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from examlake.operators.joins import join_lookup, join_null_safe
from examlake.workspace import checkpoint

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unit: str, one_in: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``ceil(size / one_in)`` distinct units from each stratum.

    Returns the strata columns, ``unit``, ``stratum_size`` and the sampling ``weight``. The units
    with the lowest seeded hashes are selected. Bucketing by the hash's leading bits identifies the
    cutoff bucket where the quota is reached, which avoids sorting an entire stratum.
    """
    units = (
        checkpoint(df.select(*strata, unit).distinct())
        .withColumn("_ticket", xxhash64(lit(seed), *strata, unit))
        .withColumn("_bucket", shiftright("_ticket", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    cutoffs = (
        units.groupBy(*strata, "_bucket")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("_quota", ceil(col("stratum_size") / one_in))
        .withColumn("_open", col("_quota") - preceding_count)
        .where(col("_open").between(1, col("count")))
        .select(
            *strata, "stratum_size", "_quota", "_open", col("_bucket").alias("_last")
        )
    )
    rank = row_number().over(
        Window.partitionBy(*strata, "_bucket").orderBy("_ticket", unit)
    )
    return (
        join_lookup(units, cutoffs, strata, "inner")
        .where(col("_bucket") <= col("_last"))
        .withColumn("_place", rank)
        .where((col("_bucket") < col("_last")) | (col("_place") <= col("_open")))
        .withColumn("weight", col("stratum_size") / col("_quota"))
        .select(*strata, unit, "stratum_size", "weight")
    )


def bootstrap_mean(
    df: DataFrame,
    by: str,
    column: str,
    seed: int,
    n_resamples: int = 500,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's ``n_values``, ``mean`` and confidence interval (``ci_low``, ``ci_high``).

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so rows can be
    processed independently. A value that occurs k times gets a single Poisson(k) weight, so the cost
    scales with the number of distinct values rather than the number of rows.
    """
    value_counts = checkpoint(
        df.where(col(column).isNotNull()).groupBy(by, column).count()
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch[by].dictionary_encode(null_encoding="encode")
            sums, sizes = np.zeros((2, len(groups.dictionary), n_resamples))
            arrays = (batch[name].to_numpy() for name in (column, "count", "_seed"))
            for group_idx, value, count, value_seed in zip(
                groups.indices.to_numpy(), *arrays
            ):
                weights = np.random.default_rng(value_seed).poisson(count, n_resamples)
                sums[group_idx] += value * weights
                sizes[group_idx] += weights
            yield pa.record_batch(
                {
                    by: groups.dictionary.take(
                        np.repeat(np.arange(len(sums)), n_resamples)
                    ),
                    "_resample": np.tile(np.arange(n_resamples), len(sums)),
                    "_sum": sums.ravel(),
                    "_size": sizes.ravel(),
                }
            )

    value_seed = shiftrightunsigned(xxhash64(lit(seed), by, column), 1)
    schema = f"{by} {dict(df.dtypes)[by]}, _resample bigint, _sum double, _size double"
    tail_probability = (1 - confidence) / 2
    intervals = (
        value_counts.withColumn("_seed", value_seed)
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_seed")
        .sortWithinPartitions(by, column)
        .mapInArrow(resample, schema)
        .groupBy(by, "_resample")
        .agg(try_divide(F.sum("_sum"), F.sum("_size")).alias("_mean"))
        .groupBy(by)
        .agg(
            percentile("_mean", tail_probability).alias("ci_low"),
            percentile("_mean", 1 - tail_probability).alias("ci_high"),
        )
    )
    point_estimates = value_counts.groupBy(by).agg(
        F.sum("count").alias("n_values"),
        (F.sum(col(column) * col("count")) / F.sum("count")).alias("mean"),
    )
    return join_null_safe(point_estimates, intervals, [by], "left")
