"""Streaming ingestion of exam files into the staged zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.clock import epoch_seconds
from examlake.operators.joins import join_lookup
from examlake.plans.school.data import (
    FIELDS,
    SCHEMA,
    YEAR,
    filter_exam_files,
    is_exam_file,
    filter_known_years,
)
from examlake.plans.school.zones import row_count_aggregates
from examlake.sources import folders
from examlake.sources.lake import read_zone
from examlake.sources.merge_table import MergeTable
from examlake.sources.tables import load_table
from examlake.streaming.replay import replay
from examlake.streaming.sinks import stream_to_zone
from examlake.workspace import new_folder

_FILE_NAMES_SCHEMA = "file_name string, first struct<batch_no: bigint, landed_at: timestamp_ntz, file_id: bigint>"


def _get_first_arrival_per_file_name(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("file_name").agg(F.min("first").alias("first"))


def start_staging(
    deliveries: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of deliveries to ``<root>/staged``, deduplicating by file name.

    Seen file names are tracked in a separate table, which keeps file contents out of streaming state.
    """
    spark = deliveries.sparkSession
    staged_path = f"{root}/staged"
    seen_files = MergeTable(
        spark,
        f"{root}/file_names",
        _FILE_NAMES_SCHEMA,
        _get_first_arrival_per_file_name,
    )
    folders.make_directory(spark, staged_path)

    def process_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        arrival = struct(lit(batch_id).alias("batch_no"), "landed_at", "file_id")
        seen_files.merge(batch.select("file_name", arrival.alias("first")))
        new_file_ids = (
            seen_files.read()
            .where(col("first.batch_no") == batch_id)
            .select("first.file_id")
        )
        new_files = filter_exam_files(
            join_lookup(batch, new_file_ids, ["file_id"], "left_semi")
        )
        return filter_known_years(new_files.read(FIELDS, keep=["file_id"]))

    return stream_to_zone(
        deliveries.where(is_exam_file()),
        process_batch,
        staged_path,
        f"{root}/progress",
        every,
        [YEAR],
    )


def read_staged(spark: SparkSession, root: str) -> DataFrame:
    return read_zone(spark, f"{root}/staged", f"file_id bigint, {SCHEMA}")


def stage_new_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deliveries in arrival order across a restart, then count rows per file and year."""
    root = new_folder(spark, "arrivals")
    deliveries = load_table(spark, data_dir, "candidate_files")
    arrival_time = epoch_seconds(col("landed_at"))
    replay(
        deliveries,
        arrival_time,
        f"{root}/inbox",
        lambda stream: start_staging(stream, root),
    )
    return (
        read_staged(spark, root).groupBy("file_id", YEAR).agg(*row_count_aggregates())
    )
