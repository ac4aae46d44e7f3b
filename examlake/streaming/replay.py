"""Backfilling a streaming job from stored history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from examlake.streaming.sources import build_rate_limited_reader


def replay(
    history: DataFrame,
    arrival_order: Column,
    landing_dir: str,
    start: Callable[[DataFrame], StreamingQuery],
    n_deliveries: int = 2,
    max_bytes: int | None = None,
) -> None:
    """Replay ``history`` through a job in similarly sized deliveries, ordered by the numeric ``arrival_order``.

    ``start`` is called once per delivery and its query must terminate once it has caught up, so the
    job resumes from its checkpoint like a scheduled run. Tied rows stay in the same delivery.
    ``max_bytes`` splits a delivery into micro-batches of that size, in no guaranteed order. All
    deliveries are written in a single pass to ``landing_dir``, which must not exist yet.
    """
    probabilities = [i / n_deliveries for i in range(1, n_deliveries)]
    bounds = history.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    delivery = sum(
        (when(arrival_order > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    if bounds:
        history.withColumn("_delivery", delivery).write.partitionBy(
            "_delivery"
        ).parquet(landing_dir)
    else:
        # This writes a file even for empty input, so the job runs once and creates its outputs.
        history.write.parquet(f"{landing_dir}/_delivery=0")
    for delivery_id in range(len(bounds) + 1):
        delivered_ids = ",".join(map(str, range(delivery_id + 1)))
        reader = build_rate_limited_reader(history.sparkSession, max_bytes).schema(
            history.schema
        )
        start(
            reader.parquet(f"{landing_dir}/_delivery={{{delivered_ids}}}")
        ).awaitTermination()
