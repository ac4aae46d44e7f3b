"""Tables updated incrementally from the feed: posts, author profiles, sessions and replies.

Long-lived state is stored in the tables themselves, so these streams hold no state on the
executors, and their results are independent of arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.clock import HOUR_MS, MINUTE_MS, from_epoch_millis
from examlake.plans.feed.messages import decode, extract_posts, replay_feed
from examlake.sources.merge_table import MergeTable
from examlake.streaming.matching import ReplyTable
from examlake.streaming.sessions import SessionTable
from examlake.streaming.sinks import for_each_batch, stream_to_table

SESSION_GAP_MS = 30 * MINUTE_MS
REPLY_WINDOW_MS = HOUR_MS


def _deduplicate_with_tombstones(rows: DataFrame) -> DataFrame:
    """Deduplicate by post id, keeping tombstones so a redelivery cannot restore a deleted post."""
    is_deleted = bool_or("deleted")
    return rows.groupBy("post_id").agg(
        is_deleted.alias("deleted"), when(~is_deleted, F.min("post")).alias("post")
    )


def _posts_table(spark: SparkSession, root: str) -> MergeTable:
    schema = (
        "post_id bigint, deleted boolean, post struct<message_seq: bigint, author_id: bigint, "
        "posted_at: timestamp_ntz, post_text: string>"
    )
    return MergeTable(spark, f"{root}/posts", schema, _deduplicate_with_tombstones)


def start_live_posts(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Merge posts and delete events into a table with one row per post."""
    is_post = col("kind") == "post"
    post = struct("message_seq", "author_id", "posted_at", "post_text")
    changes = (
        decode(feed)
        .where(col("kind").isin("post", "delete"))
        .select(
            "post_id", (~is_post).alias("deleted"), when(is_post, post).alias("post")
        )
    )
    return stream_to_table(
        changes, _posts_table(feed.sparkSession, root), f"{root}/progress", every
    )


def read_live_posts(spark: SparkSession, root: str) -> DataFrame:
    return (
        _posts_table(spark, root)
        .read()
        .where("NOT deleted")
        .select("post_id", "post.*")
    )


def live_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first delivery, excluding deleted posts even if the delete arrived first."""
    return read_live_posts(spark, replay_feed(spark, data_dir, start_live_posts))


def _authored_posts(feed: DataFrame) -> DataFrame:
    return extract_posts(feed).dropna(subset=["author_id", "posted_ms"])


def _merge_profiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("author_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("latest").alias("latest")
    )


def _profiles_table(spark: SparkSession, root: str) -> MergeTable:
    schema = (
        "author_id bigint, first_seen timestamp_ntz, latest struct<posted_at: timestamp_ntz, "
        "message_seq: bigint, screen_name: string, followers_count: bigint>"
    )
    return MergeTable(spark, f"{root}/profiles", schema, _merge_profiles)


def start_profiles(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each author's profile from their latest post; late older posts never overwrite it."""
    changes = _authored_posts(feed).select(
        "author_id",
        col("posted_at").alias("first_seen"),
        struct("posted_at", "message_seq", "screen_name", "followers_count").alias(
            "latest"
        ),
    )
    table = _profiles_table(feed.sparkSession, root)
    return stream_to_table(changes, table, f"{root}/progress", every)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    profiles = _profiles_table(spark, root).read()
    return profiles.selectExpr(
        "author_id",
        "latest.screen_name",
        "latest.followers_count",
        "first_seen",
        "latest.posted_at AS last_seen",
    )


def author_profiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest screen name and follower count, and first and last post times."""
    return read_profiles(spark, replay_feed(spark, data_dir, start_profiles))


def start_sessions(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each author's posts incrementally; a late-arriving post may merge two sessions."""
    table = SessionTable(feed.sparkSession, root, SESSION_GAP_MS)
    events = _authored_posts(feed).selectExpr(
        "author_id AS key", "post_id AS event_id", "posted_ms AS at_ms"
    )
    return for_each_batch(
        events, lambda batch, _: table.add(batch), f"{root}/progress", every
    )


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    sessions = SessionTable(spark, root, SESSION_GAP_MS).read()
    return sessions.select(
        col("key").alias("author_id"),
        from_epoch_millis(col("start_ms")).alias("session_start"),
        from_epoch_millis(col("end_ms")).alias("session_end"),
        col("n_events").alias("n_posts"),
    )


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posts into sessions that end after more than 30 minutes of inactivity."""
    return read_sessions(spark, replay_feed(spark, data_dir, start_sessions))


def start_reply_matching(
    feed: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Match replies to their parent posts, regardless of arrival order."""
    table = ReplyTable(feed.sparkSession, root, REPLY_WINDOW_MS)
    events = (
        extract_posts(feed)
        .where("posted_ms IS NOT NULL")
        .selectExpr(
            "post_id AS event_id", "reply_to_id AS answers_id", "posted_ms AS at_ms"
        )
    )
    return for_each_batch(
        events, lambda batch, _: table.add(batch), f"{root}/progress", every
    )


def read_replies(spark: SparkSession, root: str) -> DataFrame:
    return ReplyTable(spark, root, REPLY_WINDOW_MS).read()


def reply_matching_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replies posted within an hour of their parent, with the response time."""
    return read_replies(spark, replay_feed(spark, data_dir, start_reply_matching))
