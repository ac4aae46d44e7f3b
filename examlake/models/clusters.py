"""k-means with deterministic initialisation, so that reruns produce the same clusters.

MLlib's k-means does not accept initial centres, and its random initialisation can give a worse
result than simply bucketing rows by quantiles of their feature sum. This implementation starts from
those buckets, and each iteration (a single aggregation) can only improve on them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, expr, lit, struct

from examlake.models import ConvergenceError

Centre = tuple[float, ...]


def _find_nearest_centre(columns: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the nearest centre's squared ``distance`` and index (``place``); ties go to the lowest index."""

    def build_candidate_sql(index: int, centre: Centre) -> str:
        squared_diffs = (
            f"power({column} - {value!r}D, 2)" for column, value in zip(columns, centre)
        )
        return f"struct({' + '.join(squared_diffs)}, {index})"

    candidates = array(
        *(
            expr(build_candidate_sql(index, centre))
            for index, centre in enumerate(centres)
        )
    )
    return array_min(candidates.cast("array<struct<distance: double, place: int>>"))


def nearest_centre_index(columns: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the zero-based index of the nearest centre."""
    return _find_nearest_centre(columns, centres)["place"]


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    n_clusters: int,
    min_stable_fraction: float = 0.98,
    max_steps: int = 500,
) -> list[Centre]:
    """Fit k-means and return the centres sorted by the sum of their coordinates.

    Returns fewer than ``n_clusters`` centres only if there are too few distinct points. The result is
    the first set of centres for which at least ``min_stable_fraction`` of the rows are nearest to their
    own cluster's mean. Raises ``ConvergenceError`` if that takes more than ``max_steps`` iterations.
    ``points`` is scanned once per iteration and should be materialised.
    """
    feature_sum = expr(" + ".join(columns))
    probabilities = [bucket / n_clusters for bucket in range(1, n_clusters)]
    splits = points.select(feature_sum.alias("total")).approxQuantile(
        "total", probabilities, 0.0005
    )
    bucket = sum(((feature_sum > split).cast("int") for split in splits), lit(0)).alias(
        "_band"
    )
    bucket_means = points.groupBy(bucket).avg(*columns).collect()
    prev_centres = []
    centres = [tuple(means) for _, *means in sorted(bucket_means)]
    if not centres:
        return []
    for _ in range(max_steps):
        centres = _reseed_empty_clusters(points, columns, centres, n_clusters)
        means, stable_fraction = _run_kmeans_step(
            points, columns, centres, prev_centres or centres
        )
        if (
            len(prev_centres) == len(centres) == len(means)
            and stable_fraction >= min_stable_fraction
        ):
            return sorted(prev_centres, key=sum)
        prev_centres = centres if len(means) == len(centres) else []
        centres = means
    raise ConvergenceError(f"The clusters had not settled after {max_steps} steps.")


def _run_kmeans_step(
    points: DataFrame,
    columns: Sequence[str],
    centres: list[Centre],
    prev_centres: list[Centre],
) -> tuple[list[Centre], float]:
    """Return the cluster means and the fraction of rows with the same assignment under ``prev_centres``.

    Uses ``mapInArrow`` because inlining the centres in an expression would trigger code generation
    on every iteration.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns], float)
            labels, prev_labels = (
                np.argmin(
                    [
                        ((values - centre[:, None]) ** 2).sum(axis=0)
                        for centre in centre_set
                    ],
                    axis=0,
                )
                for centre_set in (np.array(centres), np.array(prev_centres))
            )
            weights = [np.ones(len(labels)), labels == prev_labels, *values]
            sums = [np.bincount(labels, weight, len(centres)) for weight in weights]
            names = ["_cluster", "_size", "_unmoved", *columns]
            yield pa.record_batch([np.arange(len(centres)), *sums], names)

    sum_cols = ["_size", "_unmoved", *columns]
    schema = ", ".join(["_cluster bigint", *(f"{name} double" for name in sum_cols)])
    partial_sums = (
        points.select(*columns)
        .mapInArrow(compute_partial_sums, schema)
        .where("_size > 0")
    )
    totals = np.array(sorted(partial_sums.groupBy("_cluster").sum(*sum_cols).collect()))
    sizes = totals[:, 1]
    stable_counts = totals[:, 2]
    sums = totals[:, 3:]
    return (
        list(map(tuple, (sums / sizes[:, None]).tolist())),
        stable_counts.sum() / sizes.sum(),
    )


def _reseed_empty_clusters(
    points: DataFrame, columns: Sequence[str], centres: list[Centre], n_clusters: int
) -> list[Centre]:
    """Reseed each empty cluster with the point farthest from its nearest centre."""
    while len(centres) < n_clusters:
        distance = _find_nearest_centre(columns, centres)["distance"]
        max_distance, *point = points.agg(F.max(struct(distance, *columns))).first()[0]
        if max_distance < 1e-12:
            break
        centres = [*centres, tuple(point)]
    return centres
