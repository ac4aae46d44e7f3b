"""Incremental join of replies to their parent events, regardless of arrival order.

Without a watermark, Spark's stream-stream join would keep both sides in executor state indefinitely
and send all replies to an event to a single task. Instead, events are stored in day partitions, and
each batch reads only the partitions that can contain a match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, collect_set, explode, floor

from examlake.operators.joins import salted_join
from examlake.streaming.day_log import DayPartitionedLog
from examlake.streaming.periods import to_epoch_day
from examlake.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class ReplyTable:
    """Joins events (``event_id``, ``answers_id``, ``at_ms``) to parent events at most ``within_ms`` earlier."""

    spark: SparkSession
    path: str
    within_ms: int

    @property
    def _events(self) -> DayPartitionedLog:
        schema = "event_id bigint, answers_id bigint, at_ms bigint"
        return DayPartitionedLog(self.spark, f"{self.path}/events", schema)

    @property
    def _pairs(self) -> DayPartitionedLog:
        schema = "reply_id bigint, parent_id bigint, delay_ms bigint, at_ms bigint"
        return DayPartitionedLog(self.spark, f"{self.path}/pairs", schema)

    def read(self) -> DataFrame:
        """Return the deduplicated pairs as ``reply_id``, ``parent_id`` and ``delay_ms``."""
        return self._pairs.read().drop("at_ms").distinct()

    def add(self, events: DataFrame) -> None:
        """Process a batch of events idempotently."""
        batch = checkpoint_with_metrics(
            events.distinct(), days=collect_set(to_epoch_day("at_ms"))
        )
        if not batch.n_rows:
            return
        self._events.append(batch.frame)
        candidates_df = self._events.read_near(batch.metrics["days"], self.within_ms)
        join_keys = ["parent_id", "slot"]
        if batch.derive(self._replies(batch.frame), growth=3).fits_broadcast:
            new_replies_df = self._parents(candidates_df).join(
                broadcast(self._replies(batch.frame)), join_keys
            )
            new_parents_df = self._replies(candidates_df).join(
                broadcast(self._parents(batch.frame)), join_keys
            )
            joined_df = new_replies_df.unionByName(new_parents_df)
        else:
            joined_df = salted_join(
                self._replies(candidates_df),
                self._parents(candidates_df).distinct(),
                join_keys,
                "inner",
            )
        pairs_df = joined_df.selectExpr(
            "reply_id",
            "parent_id",
            "reply_ms - parent_ms AS delay_ms",
            "reply_ms AS at_ms",
        )
        self._pairs.append(pairs_df.where(col("delay_ms").between(0, self.within_ms)))

    def _replies(self, events: DataFrame) -> DataFrame:
        """Emit each reply for both time buckets that can contain its parent: its own and the previous one."""
        bucket = floor(col("at_ms") / self.within_ms)
        return events.where("answers_id <> event_id").select(
            col("event_id").alias("reply_id"),
            col("answers_id").alias("parent_id"),
            col("at_ms").alias("reply_ms"),
            explode(array(bucket - 1, bucket)).alias("slot"),
        )

    def _parents(self, events: DataFrame) -> DataFrame:
        return events.select(
            col("event_id").alias("parent_id"),
            col("at_ms").alias("parent_ms"),
            floor(col("at_ms") / self.within_ms).alias("slot"),
        )
