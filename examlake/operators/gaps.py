"""Detect gaps in a time series without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    floor,
    get,
    inline,
    struct,
    transform,
)

from examlake.functions.clock import epoch_seconds, seconds_between
from examlake.workspace import checkpoint

_SLOTS_PER_BLOCK = 16_384


def find_gaps(df: DataFrame, timestamp_col: str, threshold_seconds: int) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_seconds`` for gaps longer than ``threshold_seconds``.

    Timestamps are bucketed into slots as long as the threshold. No such gap fits inside a slot, so only
    each slot's first and last timestamps matter. Slots are compared within fixed-size blocks, then across
    block boundaries. The size of both steps is bounded by the time range, regardless of the row count.
    """
    timestamp = col(timestamp_col)
    slots = (
        df.where(timestamp.isNotNull())
        .groupBy(floor(epoch_seconds(timestamp) / threshold_seconds).alias("slot"))
        .agg(F.min(timestamp).alias("first"), F.max(timestamp).alias("last"))
    )
    sorted_spans = array_sort(collect_list(struct("first", "last"))).alias("spans")
    blocks = checkpoint(
        slots.groupBy(floor(col("slot") / _SLOTS_PER_BLOCK)).agg(
            sorted_spans, F.min("first").alias("first"), F.max("last").alias("last")
        )
    )
    candidate_gaps = transform(
        "spans",
        lambda span, i: struct(
            span["last"].alias("gap_start"),
            get("spans", i + 1)["first"].alias("gap_end"),
        ),
    )
    gap_seconds = seconds_between(col("gap_start"), col("gap_end"))
    return (
        blocks.select("spans")
        .union(blocks.agg(sorted_spans))
        .select(inline(candidate_gaps))
        .where(gap_seconds > threshold_seconds)
        .withColumn("gap_seconds", gap_seconds.cast("double"))
    )
