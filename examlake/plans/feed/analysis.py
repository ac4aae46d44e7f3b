"""Batch reports on the stored feed: health, reach, reply threads and topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    min_by,
    spark_partition_id,
    when,
)

from examlake.functions.clock import seconds_between
from examlake.functions.text import mentioned_terms, mentions_any
from examlake.models.topics import discover_topics
from examlake.operators.gaps import find_gaps
from examlake.operators.graph import page_rank, find_tree_roots
from examlake.operators.joins import join_lookup
from examlake.operators.json_census import profile_json_fields
from examlake.plans.feed.messages import (
    TRACKED_TERMS,
    load_feed,
    extract_posts,
    normalized_hashtags,
)
from examlake.session import get_shuffle_partitions
from examlake.sources.tables import load_table
from examlake.workspace import checkpoint, new_folder

# An HLL sketch with 2^14 registers estimates distinct counts with a standard error under 1%.
_DISTINCT_SKETCH_BITS = 14
# This many counters keep the frequency error below 0.1% of total occurrences.
_FREQUENCY_SKETCH_SIZE = 4096


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type observed in the feed, with its frequency and first-seen time."""
    return profile_json_fields(load_feed(spark, data_dir), "payload", "received_at")


def feed_outage_gaps(
    spark: SparkSession, data_dir: str, gap_minutes: int = 10
) -> DataFrame:
    """Find periods with no messages, not even keep-alives, where posts may be missing."""
    return find_gaps(
        load_table(spark, data_dir, "feed_messages"), "received_at", 60 * gap_minutes
    )


def measure_delays(messages: DataFrame) -> DataFrame:
    """Return the timestamped post count, late counts by threshold and max delay per arrival day."""
    delay = seconds_between(col("posted_at"), col("received_at")).cast("double")
    thresholds = {"minute": 60, "hour": 3600, "day": 86_400}
    return (
        extract_posts(messages)
        .where("posted_ms IS NOT NULL")
        .select(
            col("received_at").cast("date").alias("received_day"), delay.alias("delay")
        )
        .groupBy("received_day")
        .agg(
            count("*").alias("n_posts"),
            *(
                count_if(col("delay") > seconds).alias(f"n_over_one_{unit}")
                for unit, seconds in thresholds.items()
            ),
            F.max("delay").alias("longest_delay_seconds"),
        )
    )


def feed_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays, which indicate how many posts a watermark would drop from the counts."""
    return measure_delays(load_feed(spark, data_dir))


def estimate_reach(
    messages: DataFrame, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count messages and estimate distinct authors per term and day; a null day is the term's total."""
    daily_sketches = (
        extract_posts(messages)
        .where("author_id IS NOT NULL")
        .withColumn("term", explode(mentioned_terms(col("post_text"), terms)))
        .groupBy("term", col("received_at").cast("date").alias("received_day"))
        .agg(
            count("*").alias("n_messages"),
            hll_sketch_agg("author_id", _DISTINCT_SKETCH_BITS).alias("authors"),
        )
    )
    return daily_sketches.groupingSets(
        [["term"], ["term", "received_day"]], "term", "received_day"
    ).agg(
        F.sum("n_messages").alias("n_messages"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    )


def approx_term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors who mention each tracked term."""
    return estimate_reach(load_feed(spark, data_dir))


def find_frequent_hashtags(messages: DataFrame) -> DataFrame:
    """Find hashtags with about 1% or more of all occurrences, using a single-pass top-k sketch.

    The 0.75% threshold allows for sketch error: every tag with at least 1% is included, and every
    tag below 0.5% is excluded. At most 133 tags can meet it. Partial sketches are merged in two
    stages so that no single task has to read them all.
    """
    top_tags = expr("approx_top_k_estimate(approx_top_k_combine(sketch), 200)")
    return (
        extract_posts(messages)
        .select(explode(normalized_hashtags()).alias("tag"))
        .withColumn(
            "part", spark_partition_id() % get_shuffle_partitions(messages.sparkSession)
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(tag, {_FREQUENCY_SKETCH_SIZE})").alias(
                "sketch"
            ),
            count("*").alias("uses"),
        )
        .groupBy(lit("all"))
        .agg(top_tags.alias("frequent"), F.sum("uses").alias("total_uses"))
        .select(inline("frequent").alias("tag", "approx_uses"), "total_uses")
        .where(col("approx_uses") >= 0.0075 * col("total_uses"))
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's most frequent hashtags with their approximate counts."""
    return find_frequent_hashtags(load_feed(spark, data_dir))


def _deduplicate_posts(posts: DataFrame, column: str) -> DataFrame:
    return posts.groupBy("post_id").agg(min_by(column, "message_seq").alias(column))


def reconstruct_threads(messages: DataFrame) -> DataFrame:
    """Return each post with its thread's root post, its depth and the thread size."""
    posts = _deduplicate_posts(extract_posts(messages), "reply_to_id")
    post_roots = find_tree_roots(checkpoint(posts.toDF("node", "parent")))
    # Most posts have no replies, so the lookup only includes threads with at least one.
    reply_counts = post_roots.where("depth > 0").groupBy("root").count()
    return join_lookup(post_roots, reply_counts, ["root"]).select(
        col("node").alias("post_id"),
        col("root").alias("root_id"),
        "depth",
        when(isnotnull("root"), 1 + coalesce("count", lit(0))).alias("thread_size"),
    )


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the feed's threads from reply-to relationships."""
    return reconstruct_threads(load_feed(spark, data_dir))


def rank_influence(messages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute author PageRank on the repost graph, weighting edges by distinct repost count."""
    edges = (
        extract_posts(messages)
        .where("author_id <> repost_of_author_id")
        .groupBy("author_id", "repost_of_author_id")
        .agg(count_distinct("post_id"))
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations).toDF("author_id", "influence")


def repost_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each author's influence from the reposts in the stored feed."""
    return rank_influence(load_feed(spark, data_dir))


def post_topics(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = TRACKED_TERMS,
    n_topics: int = 5,
) -> DataFrame:
    """Return the topic, confidence and topic keywords for each post that mentions a tracked term."""
    posts = extract_posts(load_feed(spark, data_dir)).where(
        mentions_any(col("post_text"), terms)
    )
    documents = _deduplicate_posts(posts, "post_text")
    return discover_topics(
        documents, "post_text", n_topics, new_folder(spark, "topics"), ignore=terms
    )
