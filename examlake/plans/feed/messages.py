"""Parsing of feed messages, which have ``message_seq``, ``received_at`` and a raw ``payload``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    regexp_substr,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.clock import from_epoch_millis
from examlake.operators.rows import with_column_evaluated_once
from examlake.operators.strict_json import WHITE_SPACE, ParsedJson, is_blank
from examlake.sources.tables import load_table
from examlake.streaming.replay import replay
from examlake.workspace import new_folder

# Default terms to track.
TRACKED_TERMS = ("DisneyPlus", "Disney+", "Pixar", "Avengers", "StarWars")
BACKFILL_BATCH_BYTES = 512 * 1024**3


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``kind``, its parsed fields if it is a post, and a ``fault`` if malformed.

    Supports batch and streaming DataFrames. Fields with the wrong JSON type are treated as missing.
    The payload is parsed once, and column pruning skips any fields the caller does not use.
    """
    parsed = ParsedJson.of(messages, "payload")
    payload, kind = col("payload"), col("kind")
    post_id = parsed.integer("id")
    deleted_id = parsed.integer("delete.status.id")
    classified = with_column_evaluated_once(
        parsed.frame,
        "kind",
        when(is_blank(payload), "blank")
        .when(~parsed.is_object(), "malformed")
        .when(post_id.isNotNull() & parsed.string("text").isNotNull(), "post")
        .when(deleted_id.isNotNull(), "delete")
        .when(parsed.integer("limit.track").isNotNull(), "limit")
        .otherwise("other"),
    )
    error_reason = (
        when(payload.rlike(rf"\A{WHITE_SPACE}[0-9]{{3}}{WHITE_SPACE}\z"), "status_code")
        .when(parsed.is_json(), "not_object")
        .otherwise("invalid_json")
    )
    posted_ms = regexp_substr(
        parsed.string("timestamp_ms"), lit(r"\A[0-9]{13}\z")
    ).cast("bigint")
    post_fields = {
        "posted_ms": posted_ms,
        "posted_at": from_epoch_millis(posted_ms),
        "post_text": parsed.string("text"),
        "lang": parsed.string("lang"),
        "author_id": parsed.integer("user.id"),
        "screen_name": parsed.string("user.screen_name"),
        "followers_count": parsed.integer("user.followers_count"),
        "reply_to_id": parsed.integer("in_reply_to_status_id"),
        "repost_of_id": parsed.integer("retweeted_status.id"),
        "repost_of_author_id": parsed.integer("retweeted_status.user.id"),
        "hashtags": parsed.strings("entities.hashtags", "text"),
    }
    is_post = kind == "post"
    return classified.withColumns(
        {
            "fault": when(kind == "malformed", error_reason),
            "post_id": when(is_post, post_id).when(kind == "delete", deleted_id),
            **{name: when(is_post, value) for name, value in post_fields.items()},
        }
    ).select(*messages.columns, "kind", "fault", "post_id", *post_fields)


def extract_posts(messages: DataFrame) -> DataFrame:
    return decode(messages).where("kind = 'post'")


def normalized_hashtags() -> Column:
    """Return a post's hashtags, lowercased and deduplicated."""
    return array_distinct(transform("hashtags", lower))


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_messages")


def replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Replay the stored feed through a streaming job, restarting midway; return its root directory."""
    root = new_folder(spark, "feed")
    history = load_table(spark, data_dir, "feed_messages")
    arrival_order = col("message_seq")
    input_dir = f"{root}/inbox"
    replay(
        history,
        arrival_order,
        input_dir,
        lambda feed: start(feed, root),
        max_bytes=BACKFILL_BATCH_BYTES,
    )
    return root


def parse_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into one typed table of posts, control messages and malformed records."""
    return decode(load_feed(spark, data_dir)).select(
        "message_seq",
        "kind",
        "post_id",
        "posted_at",
        "author_id",
        "lang",
        "post_text",
        "reply_to_id",
        "repost_of_id",
        "hashtags",
    )
