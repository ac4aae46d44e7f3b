"""Streaming windowed counts of terms and hashtags.

Counts are of distinct posts. By default there is no watermark, so seen ids are retained indefinitely
in Parquet, partitioned by day, rather than in executor state. Set ``lateness``, such as
``"7 days"``, to drop posts that arrive later than that; older partitions are then no longer read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    row_number,
    timestamp_millis,
)
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.clock import HOUR_MS, from_epoch_millis
from examlake.functions.text import mentioned_terms
from examlake.plans.feed.messages import (
    TRACKED_TERMS,
    extract_posts,
    replay_feed,
    normalized_hashtags,
)
from examlake.streaming.sinks import for_each_batch
from examlake.streaming.windows import WindowCounts


def _read_counts(spark: SparkSession, root: str) -> DataFrame:
    return (
        WindowCounts(spark, root)
        .read()
        .withColumn("start_ms", from_epoch_millis(col("start_ms")))
    )


def _start_windowed_counts(
    feed: DataFrame,
    labels: Column,
    window_hours: int,
    root: str,
    lateness: str | None,
    every: str | None,
) -> StreamingQuery:
    """Count distinct posts per label in event-time windows that start every hour, on the hour."""
    hour_ms = floor(col("posted_ms") / HOUR_MS) * HOUR_MS
    events = (
        extract_posts(feed)
        .where("posted_ms IS NOT NULL")
        .select(
            col("post_id").alias("event_id"),
            labels.alias("labels"),
            hour_ms.alias("hour_ms"),
        )
        .select("event_id", explode("labels").alias("label"), "hour_ms")
    )
    if lateness:
        # Add an hour to the watermark delay: the latest hour ends up to an hour after the latest post.
        with_hour_end = events.withColumn(
            "end", timestamp_millis(col("hour_ms") + HOUR_MS)
        )
        events = (
            with_hour_end.withWatermark("end", f"{lateness} 1 hour")
            .dropDuplicates()
            .drop("end")
        )
    counts = WindowCounts(feed.sparkSession, root, window_hours)
    return for_each_batch(
        events, lambda batch, _: counts.add(batch), f"{root}/progress", every
    )


def start_term_counts(
    feed: DataFrame,
    root: str,
    terms: Sequence[str] = TRACKED_TERMS,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain post counts per term in hourly event-time windows."""
    matched_terms = mentioned_terms(col("post_text"), terms)
    return _start_windowed_counts(feed, matched_terms, 1, root, lateness, every)


def read_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_counts(spark, root).toDF("hour_start", "term", "n_posts")


def term_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct posts that mention each tracked term, per event-time hour."""
    return read_term_counts(spark, replay_feed(spark, data_dir, start_term_counts))


def start_hashtag_counts(
    feed: DataFrame,
    root: str,
    window_hours: int = 6,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain post counts per hashtag in sliding windows."""
    return _start_windowed_counts(
        feed, normalized_hashtags(), window_hours, root, lateness, every
    )


def read_trending(spark: SparkSession, root: str, n_tags: int = 5) -> DataFrame:
    rank_window = Window.partitionBy("window_start").orderBy(desc("n_posts"), "tag")
    return (
        _read_counts(spark, root)
        .toDF("window_start", "tag", "n_posts")
        .withColumn("tag_rank", row_number().over(rank_window))
        .where(col("tag_rank") <= n_tags)
        .select("window_start", "tag_rank", "tag", "n_posts")
    )


def trending_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags in each six-hour sliding window."""
    return read_trending(spark, replay_feed(spark, data_dir, start_hashtag_counts))
