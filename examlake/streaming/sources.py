"""Streaming sources for JSON messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    unix_millis,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from examlake.functions.clock import from_epoch_millis
from examlake.operators.joins import join_lookup
from examlake.operators.strict_json import parse_json


def build_rate_limited_reader(
    spark: SparkSession, max_bytes: int | None
) -> DataStreamReader:
    """Return a file stream reader that limits each micro-batch to ``max_bytes`` while catching up."""
    return (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        if max_bytes
        else spark.readStream
    )


def stream_message_lines(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream newline-delimited messages from a directory of text files.

    ``received_at`` is the file's modification time. Lines have no sequence number, so ``message_seq``
    combines that time in seconds with a hash of the file name and line. It is deterministic and
    lower for earlier files, but not unique; use :func:`add_line_numbers` for a unique key.
    """
    landed_at = col("landed_at")
    line_hash = pmod(xxhash64("file_name", "payload"), lit(2**31))
    return stream_file_lines(spark, path, max_bytes).select(
        (shiftleft(unix_seconds(landed_at), 31) + line_hash).alias("message_seq"),
        from_epoch_millis(unix_millis(landed_at)).alias("received_at"),
        "payload",
    )


def stream_file_lines(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a directory of text files, emitting each line as ``payload`` with its file and split metadata."""
    return (
        build_rate_limited_reader(spark, max_bytes)
        .text(path, lineSep="\n")
        .selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS landed_at",
            "value AS payload",
        )
    )


def add_line_numbers(batch: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to an unmodified micro-batch from :func:`stream_file_lines`.

    A task reads its splits in order, even on retry, so an increasing id numbers their lines. A first
    pass counts the lines per split. Large files therefore remain splittable, and no line is shuffled.
    """
    indexed_df = batch.withColumn("_counter", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy("file_name", "split").agg(
        count("*").alias("n"), F.max("_counter").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = split_stats_df.select(
        "file_name", "split", (last_line_no - col("last")).alias("_shift")
    )
    joined_df = join_lookup(indexed_df, offsets_df, ["file_name", "split"])
    return joined_df.select(
        *batch.columns, (col("_counter") + col("_shift")).alias("line_no")
    )


def parse_json_stream(
    messages: DataFrame, schema: str, column: str = "payload"
) -> DataFrame:
    """Replace a stream's JSON ``column`` with the fields of ``schema``, dropping messages that fail to parse."""
    parsed_df = parse_json(messages, column, "_message", schema).where(
        "_message IS NOT NULL"
    )
    return parsed_df.select(
        *(name for name in messages.columns if name != column), "_message.*"
    )
