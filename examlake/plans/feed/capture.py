"""Streaming jobs that capture matching posts, quarantine malformed messages or archive the feed.

Each job stores its output and checkpoint under ``root``; restart with the same ``root`` to resume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, octet_length, struct
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.clock import hour_start
from examlake.functions.text import mentions_any
from examlake.operators.strict_json import is_blank
from examlake.plans.feed.messages import TRACKED_TERMS, decode, replay_feed
from examlake.sources.lake import read_zone
from examlake.streaming.sinks import Route, route_to_folders, stream_to_files
from examlake.streaming.sources import stream_file_lines, add_line_numbers

MESSAGE_SCHEMA = "message_seq bigint, received_at timestamp_ntz, payload string"


def captured(root: str) -> Route:
    schema = "message_seq bigint, post_id bigint, post_text string, payload string"
    return Route(f"{root}/messages", "captured", schema, "reason IS NULL")


def accepted(root: str) -> Route:
    return Route(f"{root}/messages", "accepted", MESSAGE_SCHEMA, "reason IS NULL")


def quarantine(root: str) -> Route:
    schema = (
        "message_seq bigint, received_at timestamp_ntz, reason string, payload string"
    )
    return Route(f"{root}/messages", "quarantine", schema, "reason IS NOT NULL")


def _drop_keep_alives(feed: DataFrame) -> DataFrame:
    return feed.where(~is_blank(col("payload")))


def _with_quarantine_reason(feed: DataFrame) -> DataFrame:
    return decode(_drop_keep_alives(feed)).withColumnRenamed("fault", "reason")


def _filter_matching_or_invalid(feed: DataFrame, terms: Sequence[str]) -> DataFrame:
    return _with_quarantine_reason(feed).where(
        isnotnull("reason") | mentions_any(col("post_text"), terms)
    )


def start_capture(
    feed: DataFrame,
    root: str,
    terms: Sequence[str] = TRACKED_TERMS,
    every: str | None = None,
) -> StreamingQuery:
    """Append posts that mention any of ``terms`` to a directory and quarantine malformed messages."""
    return route_to_folders(
        _filter_matching_or_invalid(feed, terms),
        [captured(root), quarantine(root)],
        f"{root}/progress",
        every,
    )


def keyword_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every post that mentions a tracked term and return the captured records."""
    return captured(replay_feed(spark, data_dir, start_capture)).read(spark)


def captured_lines_route(root: str) -> Route:
    schema = "file_name string, line_no bigint, post_id bigint, post_text string, payload string"
    return captured(root)._replace(schema=schema)


def quarantined_lines_route(root: str) -> Route:
    return quarantine(root)._replace(
        schema="file_name string, line_no bigint, reason string, payload string"
    )


def start_file_capture(
    spark: SparkSession,
    input_dir: str,
    root: str,
    terms: Sequence[str] = TRACKED_TERMS,
    every: str | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Like :func:`start_capture`, but for line-delimited files, keyed by file name and line number."""
    lines = stream_file_lines(spark, input_dir, max_bytes)
    routes = [captured_lines_route(root), quarantined_lines_route(root)]
    return route_to_folders(
        lines,
        routes,
        f"{root}/progress",
        every,
        lambda batch: _filter_matching_or_invalid(add_line_numbers(batch), terms),
    )


def read_first_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Return each captured post's first delivery, by file name and line, with its delivery count."""
    first_delivery = F.min(struct("file_name", "line_no", "post_text")).alias("first")
    posts = (
        captured_lines_route(root)
        .read(spark)
        .groupBy("post_id")
        .agg(first_delivery, count("*").alias("n_deliveries"))
    )
    return posts.select("post_id", "first.*", "n_deliveries")


def start_quarantine(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append JSON objects to the accepted table and quarantine malformed messages with a reason."""
    routes = [accepted(root), quarantine(root)]
    return route_to_folders(
        _with_quarantine_reason(feed), routes, f"{root}/progress", every
    )


def feed_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages and transport errors and return the quarantined records."""
    return quarantine(replay_feed(spark, data_dir, start_quarantine)).read(spark)


def start_archive(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Archive all raw messages except keep-alives, partitioned by arrival date."""
    messages = _drop_keep_alives(feed).withColumn(
        "day", col("received_at").cast("date")
    )
    return stream_to_files(
        messages, f"{root}/archive", f"{root}/progress", every, partition_by=["day"]
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_zone(spark, f"{root}/archive", f"{MESSAGE_SCHEMA}, day date")


def feed_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed and return hourly message counts, sequence ranges and payload sizes.

    The job is restarted after it has caught up to simulate a scheduled rerun, which writes no new rows.
    """
    root = replay_feed(spark, data_dir, start_archive)
    start_archive(
        spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{root}/inbox"), root
    ).awaitTermination()
    return (
        read_archive(spark, root)
        .groupBy(hour_start(col("received_at")).alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            F.min("message_seq").alias("first_seq"),
            F.max("message_seq").alias("last_seq"),
            F.sum(octet_length("payload")).alias("n_bytes"),
        )
    )
