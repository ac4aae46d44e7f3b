"""Streaming jobs produce the same tables regardless of arrival order, batch boundaries and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, pmod

from examlake.crosscheck import expand_sql_references, get_job_sql, statement
from examlake.functions.clock import HOUR_MS
from examlake.plans.feed import capture, counts, live_tables
from examlake.plans.passengers import ages
from examlake.plans.school import arrivals
from examlake.plans.school.zones import row_count_aggregates
from examlake.sources.tables import load_table
from examlake.streaming.day_log import DayPartitionedLog
from examlake.streaming.matching import ReplyTable
from examlake.streaming.periods import merge_days_into_periods
from examlake.streaming.replay import replay
from examlake.streaming.sessions import SessionTable
from examlake.streaming.sinks import Route, route_to_folders, stream_to_files
from examlake.streaming.sources import stream_message_lines
from examlake.streaming.windows import WindowCounts
from tests.odd_tables import post
from tests.support import assert_matches_sql, assert_rows, settings


def delete_last_commit(root: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        root.glob("progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_on_inbox(template_df, start, root: Path) -> None:
    stream_df = template_df.sparkSession.readStream.schema(template_df.schema).parquet(
        f"{root}/inbox"
    )
    start(stream_df, str(root)).awaitTermination()


def deliver_with_restarts(batches, start, root: Path) -> None:
    """Run the job once per batch, simulating a crash after the second-to-last batch."""
    for batch_number, batch_df in enumerate(batches, 1):
        batch_df.write.mode("append").parquet(f"{root}/inbox")
        run_on_inbox(batch_df, start, root)
        if batch_number == len(batches) - 1:
            delete_last_commit(root)


def split_by_key_hash(df, key: str) -> list:
    return [df.where(pmod(F.hash(key), lit(2)) == bucket) for bucket in range(2)]


@pytest.mark.parametrize(
    "start, read, job",
    [
        (counts.start_term_counts, counts.read_term_counts, "term_counts_stream"),
        (counts.start_hashtag_counts, counts.read_trending, "trending_hashtags_stream"),
        (
            live_tables.start_live_posts,
            live_tables.read_live_posts,
            "live_posts_stream",
        ),
        (
            live_tables.start_profiles,
            live_tables.read_profiles,
            "author_profiles_stream",
        ),
        (
            live_tables.start_sessions,
            live_tables.read_sessions,
            "author_sessions_stream",
        ),
        (
            live_tables.start_reply_matching,
            live_tables.read_replies,
            "reply_matching_stream",
        ),
    ],
)
def test_feed_tables_match_reference_sql(spark, odd_dir, tmp_path, start, read, job):
    feed_df = load_table(spark, odd_dir, "feed_messages")
    deliver_with_restarts(split_by_key_hash(feed_df, "message_seq"), start, tmp_path)
    assert_matches_sql(read(spark, str(tmp_path)), odd_dir, statement(job))


def test_each_message_is_accepted_or_quarantined_once(spark, odd_dir, tmp_path):
    feed_df = load_table(spark, odd_dir, "feed_messages")
    deliver_with_restarts(
        split_by_key_hash(feed_df, "message_seq"), capture.start_quarantine, tmp_path
    )
    quarantined_df = capture.quarantine(str(tmp_path)).read(spark)
    assert_matches_sql(
        quarantined_df, odd_dir, get_job_sql(capture.feed_quarantine_stream)
    )
    accepted_sql = """
        SELECT message_seq, received_at, payload FROM {{decoded_messages}}
        WHERE kind NOT IN ('blank', 'malformed')
    """
    assert_matches_sql(
        capture.accepted(str(tmp_path)).read(spark),
        odd_dir,
        expand_sql_references(accepted_sql),
    )


def test_each_message_is_archived_once(spark, odd_dir, tmp_path):
    feed_df = load_table(spark, odd_dir, "feed_messages")
    deliver_with_restarts(
        split_by_key_hash(feed_df, "message_seq"), capture.start_archive, tmp_path
    )
    files_before = set(tmp_path.glob("archive/day=*/*"))
    run_on_inbox(feed_df, capture.start_archive, tmp_path)
    assert set(tmp_path.glob("archive/day=*/*")) == files_before
    expected_sql = """
        SELECT message_seq, received_at, payload, received_at::DATE AS day
        FROM {{decoded_messages}} WHERE kind <> 'blank'
    """
    assert_matches_sql(
        capture.read_archive(spark, str(tmp_path)),
        odd_dir,
        expand_sql_references(expected_sql),
    )


def to_one_route(rows, zone: str, progress: str):
    return route_to_folders(rows, [Route(zone, "all", "id bigint", "true")], progress)


@pytest.mark.parametrize("sink", [to_one_route, stream_to_files])
def test_new_stream_cannot_reuse_output_path_of_another_stream(spark, tmp_path, sink):
    def run_stream(stream_id: int) -> None:
        spark.range(stream_id, stream_id + 1).write.parquet(
            f"{tmp_path}/inbox{stream_id}"
        )
        stream_df = spark.readStream.schema("id bigint").parquet(
            f"{tmp_path}/inbox{stream_id}"
        )
        sink(
            stream_df, f"{tmp_path}/zone", f"{tmp_path}/progress{stream_id}"
        ).awaitTermination()

    run_stream(1)
    with pytest.raises(FileExistsError):
        run_stream(2)
    assert_rows(spark.read.parquet(f"{tmp_path}/zone").select("id"), [(1,)])


def test_running_mean_does_not_double_count_passengers(spark, odd_dir, tmp_path):
    passengers_df = load_table(spark, odd_dir, "passengers")
    deliver_with_restarts(
        split_by_key_hash(passengers_df, "passenger_id"), ages.start_mean_ages, tmp_path
    )
    report_df = ages.mean_age_report(spark, str(tmp_path)).read()
    assert_matches_sql(report_df, odd_dir, get_job_sql(ages.running_mean_age_stream))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_each_file_is_staged_once(spark, odd_dir, tmp_path):
    files_df = load_table(spark, odd_dir, "candidate_files")
    is_first_batch = expr("landed_at = TIMESTAMP_NTZ '2018-11-04 00:00:00'")
    batches = [files_df.where(is_first_batch), files_df.where(~is_first_batch)]
    deliver_with_restarts(batches, arrivals.start_staging, tmp_path)
    staged_by_file = arrivals.read_staged(spark, str(tmp_path)).groupBy(
        "file_id", "nu_ano"
    )
    assert_matches_sql(
        staged_by_file.agg(*row_count_aggregates()),
        odd_dir,
        get_job_sql(arrivals.stage_new_files_stream),
    )


def land_and_run(spark, root: Path, start, *payloads: str) -> None:
    inbox = root / "inbox"
    inbox.mkdir(exist_ok=True)
    (inbox / f"{len(list(inbox.iterdir()))}.json").write_text("\n".join(payloads))
    start(stream_message_lines(spark, str(inbox)), str(root)).awaitTermination()


def test_late_post_merges_two_sessions(spark, tmp_path):
    def read_session_sizes():
        return live_tables.read_sessions(spark, str(tmp_path)).select("n_posts")

    # Synthetic posts. Post 1 arrives with two different timestamps and counts once in the merged session.
    start = live_tables.start_sessions
    land_and_run(
        spark, tmp_path, start, post(1), post(1, minute=60), post(2, minute=61)
    )
    assert_rows(read_session_sizes(), [(1,), (2,)])
    land_and_run(spark, tmp_path, start, post(4, minute=900))
    land_and_run(spark, tmp_path, start, post(3, minute=30))
    assert_rows(read_session_sizes(), [(3,), (1,)])


def test_sessions_and_replies_span_midnight_with_outlier_timestamps(spark, tmp_path):
    # Synthetic posts on both sides of midnight, plus outliers in the distant past and future.
    first_batch = [post(1, minute=-50), post(2, minute=-20), post(3, minute=-900_000)]
    second_batch = [
        post(4, minute=10, in_reply_to_status_id=1),
        post(5, minute=900_000),
    ]
    jobs = {
        "sessions": live_tables.start_sessions,
        "replies": live_tables.start_reply_matching,
    }
    for name, start in jobs.items():
        (tmp_path / name).mkdir()
        for payloads in (first_batch, second_batch):
            land_and_run(spark, tmp_path / name, start, *payloads)
    sessions_df = live_tables.read_sessions(spark, f"{tmp_path}/sessions")
    assert_rows(sessions_df.select("n_posts"), [(3,), (1,), (1,)])
    assert_rows(
        live_tables.read_replies(spark, f"{tmp_path}/replies"), [(4, 1, 3_600_000)]
    )


def test_periods_are_split_at_largest_gaps():
    days = [100, 1, 2, 3, 5, 50, 2]
    assert merge_days_into_periods(days) == [(1, 3), (5, 5), (50, 50), (100, 100)]
    assert merge_days_into_periods(days, max_periods=2) == [(1, 50), (100, 100)]
    assert merge_days_into_periods([]) == []


def test_drops_only_posts_beyond_allowed_lateness(spark, tmp_path):
    def start(feed_df, root):
        return counts.start_term_counts(feed_df, root, lateness="2 hours")

    # Synthetic posts: post 2 is within the allowed lateness and post 3 is far beyond it.
    land_and_run(spark, tmp_path, start, post(1, minute=600))
    land_and_run(spark, tmp_path, start, post(2, minute=480), post(3, minute=60))
    hours_df = counts.read_term_counts(spark, str(tmp_path)).select(
        F.hour("hour_start")
    )
    assert_rows(hours_df, [(8,), (10,)])


@pytest.mark.parametrize(
    "kind, size, columns",
    [
        (SessionTable, HOUR_MS // 2, ["1L AS key", "id AS event_id", "at AS at_ms"]),
        (
            ReplyTable,
            HOUR_MS,
            ["id AS event_id", "id - 1 AS answers_id", "at AS at_ms"],
        ),
        (WindowCounts, 6, ["id AS event_id", "'tag' AS label", "at AS hour_ms"]),
    ],
)
def test_late_event_reads_only_nearby_partitions_without_rewrites(
    spark, tmp_path, monkeypatch, kind, size, columns
):
    def add_hourly_events(first_hour: int, n_hours: int) -> None:
        events_df = spark.range(first_hour, first_hour + n_hours).withColumn(
            "at", col("id") * HOUR_MS
        )
        kind(spark, str(tmp_path), size).add(events_df.selectExpr(*columns))

    def spy_read_near(*args):
        df = original_read_near(*args)
        partitions_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    add_hourly_events(0, 96)
    add_hourly_events(96, 96)
    partitions_read = set()
    original_read_near = DayPartitionedLog.read_near
    files_before = set(tmp_path.rglob("part-*"))
    monkeypatch.setattr(DayPartitionedLog, "read_near", spy_read_near)
    add_hourly_events(60, 1)
    assert {"day=2"} <= partitions_read <= {"day=1", "day=2", "day=3"}
    assert {
        file.parent.name for file in set(tmp_path.rglob("part-*")) ^ files_before
    } == {"day=2"}


def test_label_occurrence_is_stored_once_across_sliding_windows(spark, tmp_path):
    counts = WindowCounts(spark, str(tmp_path), hours=6)
    counts.add(
        spark.createDataFrame(
            [(1, "a", 0), (1, "a", HOUR_MS)] * 2,
            "event_id long, label string, hour_ms long",
        )
    )
    assert spark.read.parquet(f"{tmp_path}/uses").count() == 2
    assert_rows(counts.read(), [(hour * HOUR_MS, "a", 1) for hour in range(-5, 2)])


def test_line_keys_are_stable_across_splits_batches_and_restarts(spark, tmp_path):
    # Synthetic messages: a tracked post on every fourth line, among blank, malformed and untracked ones.
    lines = [(post(n // 4), "", "{bad\r", post(n, "other"))[n % 4] for n in range(400)]
    (tmp_path / "inbox").mkdir()
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        for file_name in ("b.txt", "a +1%.txt"):
            (tmp_path / "inbox" / file_name).write_text("\n".join(lines))
            capture.start_file_capture(
                spark, f"{tmp_path}/inbox", str(tmp_path)
            ).awaitTermination()
            delete_last_commit(tmp_path)
    first_deliveries_df = capture.read_first_deliveries(spark, str(tmp_path)).drop(
        "post_text"
    )
    assert_rows(
        first_deliveries_df, [(n, "a +1%.txt", 4 * n + 1, 2) for n in range(100)]
    )
    quarantined_df = (
        capture.quarantined_lines_route(str(tmp_path)).read(spark).select("line_no")
    )
    assert_rows(quarantined_df, [(4 * n + 3,) for n in range(100)] * 2)


def test_live_post_text_comes_from_oldest_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for age_seconds, text in enumerate(["newest", "newer", "first"]):
        (tmp_path / f"inbox/{age_seconds}.json").write_text(post(1, text))
        os.utime(
            tmp_path / f"inbox/{age_seconds}.json",
            (10**9 - age_seconds, 10**9 - age_seconds),
        )
    live_tables.start_live_posts(
        stream_message_lines(spark, f"{tmp_path}/inbox"), str(tmp_path)
    ).awaitTermination()
    (live_post,) = live_tables.read_live_posts(spark, str(tmp_path)).collect()
    assert (live_post.post_text, live_post.message_seq >> 31) == ("first", 10**9 - 2)


def test_backfill_delivers_every_row_once_and_in_order(spark, tmp_path):
    history_df = spark.range(300).withColumn("arrival", nullif(col("id") % 100, lit(0)))
    batches = []

    def start(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda rows, _: batches.append(rows.collect())
        )
        return writer.trigger(availableNow=True).start(
            checkpointLocation=f"{tmp_path}/progress"
        )

    replay(history_df, col("arrival"), f"{tmp_path}/inbox", start, n_deliveries=3)
    assert_rows(sum(batches, []), history_df.collect())
    first, second, third = ([row.arrival or 0 for row in batch] for batch in batches)
    assert max(first) < min(second) and max(second) < min(third)
