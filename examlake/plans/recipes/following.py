"""Recipes for decoding, filtering and storing feed messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examlake.functions.text import mentions_any
from examlake.operators.strict_json import parse_json
from examlake.plans.feed.capture import captured, start_capture
from examlake.plans.feed.messages import (
    TRACKED_TERMS,
    decode,
    load_feed,
    extract_posts,
    replay_feed,
)
from examlake.streaming.sinks import stream_to_files
from examlake.streaming.sources import parse_json_stream

_BASIC_FIELDS = "struct<text: string, lang: string>"


def _stream_and_read_back(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    file_format: str,
) -> DataFrame:
    """Stream the feed through ``transform`` to a file sink and read the output back."""

    def start_query(feed: DataFrame, root: str):
        return stream_to_files(
            transform(feed), f"{root}/out", f"{root}/progress", file_format=file_format
        )

    schema = transform(load_feed(spark, data_dir)).schema
    return spark.read.load(
        f"{replay_feed(spark, data_dir, start_query)}/out", file_format, schema
    )


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored message's text and language; missing fields and invalid JSON yield null."""
    decoded = parse_json(
        load_feed(spark, data_dir), "payload", "message", _BASIC_FIELDS
    )
    return decoded.select("message_seq", "message.*")


def streamed_message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and language of each JSON object in the feed with a streaming query."""
    return _stream_and_read_back(
        spark, data_dir, lambda feed: parse_json_stream(feed, _BASIC_FIELDS), "parquet"
    )


def feed_as_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to JSON files, writing each message exactly once across a restart."""
    return _stream_and_read_back(spark, data_dir, lambda feed: feed, "json")


def posts_about_tracked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts that mention any tracked term."""
    posts = extract_posts(load_feed(spark, data_dir)).select(
        "message_seq", "post_id", "post_text"
    )
    return posts.where(mentions_any(col("post_text"), TRACKED_TERMS))


def captured_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture posts that match a custom tracked term, the repost marker ``RT``."""
    root = replay_feed(
        spark, data_dir, lambda feed, root: start_capture(feed, root, ["RT"])
    )
    return captured(root).read(spark)


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages that are not JSON objects, with the failure reason for each."""
    decoded = decode(load_feed(spark, data_dir))
    return decoded.where("kind = 'malformed'").select("message_seq", "fault", "payload")
