"""Incremental sessionization that stays exact for arbitrarily late events.

Spark's ``session_window`` either drops events behind a watermark or emits all sessions in every
batch, and it processes each key in a single task. Instead, events and sessions are stored in day
partitions, and each batch recomputes only the affected sessions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
)

from examlake.operators.joins import join_lookup
from examlake.streaming.day_log import DayPartitionedLog
from examlake.streaming.periods import to_epoch_day
from examlake.workspace import Measured, checkpoint_with_metrics


@dataclass(frozen=True)
class SessionTable:
    """Sessionizes events (``event_id``, ``at_ms``) by ``key``; inactivity longer than ``gap_ms`` ends a session.

    Time is divided into buckets (``slot``) of ``gap_ms``. A key's events in one bucket always share
    a session, so even a hot key needs only one row per bucket to be sorted.
    """

    spark: SparkSession
    path: str
    gap_ms: int

    @property
    def _events(self) -> DayPartitionedLog:
        schema = "key bigint, event_id bigint, at_ms bigint"
        return DayPartitionedLog(self.spark, f"{self.path}/events", schema)

    @property
    def _sessions(self) -> DayPartitionedLog:
        schema = "key bigint, start_ms bigint, end_ms bigint, n_events bigint"
        return DayPartitionedLog(
            self.spark, f"{self.path}/sessions", schema, "start_ms", "end_ms"
        )

    def read(self) -> DataFrame:
        """Return current sessions as ``key``, ``start_ms``, ``end_ms`` and ``n_events`` (distinct event ids)."""
        return _drop_superseded_sessions(self._sessions.read())

    def add(self, events: DataFrame) -> None:
        """Process a batch of events idempotently."""
        batch = checkpoint_with_metrics(events, days=collect_set(to_epoch_day("at_ms")))
        if batch.n_rows:
            self._events.append(batch.frame)
            self._sessions.append(self._count_events(self._changed_sessions(batch)))

    def _changed_sessions(self, batch: Measured) -> DataFrame:
        """Return the new bounds of every session that the batch starts, extends or merges."""
        intervals_df = batch.frame.groupBy("key", self._slot("at_ms")).agg(
            F.min("at_ms").alias("start_ms"),
            F.max("at_ms").alias("end_ms"),
            lit(True).alias("is_new"),
        )
        stored_sessions_df = self._sessions.read_near(
            batch.metrics["days"], self.gap_ms
        )
        batch_keys = batch.derive(batch.frame.select("key").distinct())
        candidates_df = join_lookup(
            stored_sessions_df, batch_keys, ["key"], "left_semi"
        )
        return self._fuse(
            intervals_df.unionByName(candidates_df, allowMissingColumns=True)
        )

    def _count_events(self, sessions: DataFrame) -> DataFrame:
        """Count distinct events per session, joining on key and time bucket, which identify at most one session."""
        buckets = explode(sequence(self._slot("start_ms"), self._slot("end_ms")))
        session_buckets = checkpoint_with_metrics(
            sessions.withColumn("slot", buckets).withColumn(
                "slot_ms", col("slot") * self.gap_ms
            ),
            days=collect_set(to_epoch_day("slot_ms")),
        )
        events_df = self._events.read_near(session_buckets.metrics["days"], self.gap_ms)
        bucketed_df = events_df.withColumn("slot", self._slot("at_ms"))
        return (
            join_lookup(bucketed_df, session_buckets, ["key", "slot"], "inner")
            .groupBy("key", "start_ms", "end_ms")
            .agg(count_distinct("event_id").alias("n_events"))
        )

    def _slot(self, column: str) -> Column:
        return floor(col(column) / self.gap_ms)

    def _fuse(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals at most ``gap_ms`` apart, keeping only sessions that contain a new interval."""
        window = Window.partitionBy("key").orderBy("start_ms", "end_ms")
        prev_max_end = F.max("end_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn("opens", col("start_ms") - prev_max_end > self.gap_ms)
            .withColumn("session_no", count_if("opens").over(window))
            .groupBy("key", "session_no")
            .agg(
                F.min("start_ms").alias("start_ms"),
                F.max("end_ms").alias("end_ms"),
                bool_or("is_new").alias("is_new"),
            )
            .where("is_new")
            .select("key", "start_ms", "end_ms")
        )


def _drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Keep each session's latest version. Sessions only grow, so a stale version is contained in its replacement."""
    window = Window.partitionBy("key").orderBy(
        "start_ms", desc("end_ms"), desc("n_events")
    )
    prev_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("reach", prev_max_end)
        .where("reach IS NULL OR end_ms > reach")
        .drop("reach")
    )
