"""Sliding-window distinct counts that stay exact for arbitrarily late events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    lit,
    sequence,
)

from examlake.functions.clock import HOUR_MS
from examlake.operators.joins import join_lookup
from examlake.streaming.day_log import DayPartitionedLog
from examlake.streaming.periods import to_epoch_day
from examlake.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class WindowCounts:
    """Counts distinct ``event_id`` values per ``label`` in sliding windows of ``hours``, starting on every hour.

    Each occurrence of a label is stored once, under its ``hour_ms``, rather than once per window. A
    batch recomputes only the affected windows and labels.
    """

    spark: SparkSession
    path: str
    hours: int = 1

    @property
    def _uses(self) -> DayPartitionedLog:
        schema = "event_id bigint, label string, hour_ms bigint"
        return DayPartitionedLog(
            self.spark, f"{self.path}/uses", schema, "hour_ms", "hour_ms"
        )

    @property
    def _counts(self) -> DayPartitionedLog:
        schema = "start_ms bigint, label string, n_events bigint"
        return DayPartitionedLog(
            self.spark, f"{self.path}/counts", schema, "start_ms", "start_ms"
        )

    def read(self) -> DataFrame:
        """Return ``n_events`` per ``start_ms`` and ``label``. Counts never decrease, so the maximum is the latest."""
        return (
            self._counts.read()
            .groupBy("start_ms", "label")
            .agg(F.max("n_events").alias("n_events"))
        )

    def add(self, events: DataFrame) -> None:
        """Process a batch of labeled events idempotently."""
        batch = checkpoint_with_metrics(
            events.distinct(), days=collect_set(to_epoch_day("hour_ms"))
        )
        if not batch.n_rows:
            return
        self._uses.append(batch.frame)
        keys = ["start_ms", "label"]
        affected_keys_df = self._in_windows(batch.frame).select(keys).distinct()
        candidates_df = self._in_windows(
            self._uses.read_near(batch.metrics["days"], (self.hours - 1) * HOUR_MS)
        )
        grouped = join_lookup(
            candidates_df, affected_keys_df, keys, "left_semi"
        ).groupBy(keys)
        self._counts.append(grouped.agg(count_distinct("event_id").alias("n_events")))

    def _in_windows(self, events: DataFrame) -> DataFrame:
        window_starts = sequence(
            col("hour_ms") - (self.hours - 1) * HOUR_MS, "hour_ms", lit(HOUR_MS)
        )
        return events.withColumn("start_ms", explode(window_starts))
