"""Streaming sinks with exactly-once semantics across restarts.

Each takes ``progress``, the checkpoint location, and ``every``: a trigger interval such as
``"1 minute"``, or None to process all available data and then stop. Sinks that append files fail
to start if the output directory already contains batches but the checkpoint is missing.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from examlake.sources import folders
from examlake.sources.exports import TIMESTAMP_FORMAT_OPTIONS
from examlake.sources.lake import append_batch, read_zone
from examlake.sources.merge_table import MergeTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def stream_to_files(
    rows: DataFrame,
    path: str,
    progress: str,
    every: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append ``rows`` to a directory. Spark readers see only the files of committed batches."""
    _require_checkpoint_for_output(
        rows.sparkSession, path, "_spark_metadata/[0-9]*", progress
    )
    writer = rows.writeStream.format(file_format).options(
        path=path, **TIMESTAMP_FORMAT_OPTIONS
    )
    return _start_query(writer.partitionBy(*partition_by), progress, every)


def for_each_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. An interrupted batch is retried on restart."""
    return _start_query(rows.writeStream.foreachBatch(process_batch), progress, every)


def stream_to_table(
    rows: DataFrame, table: MergeTable, progress: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into ``table``. For a streaming aggregation, only updated groups are merged."""
    writer = rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.merge(batch)
    )
    with _state_store_defaults(rows.sparkSession):
        return _start_query(writer, progress, every)


def stream_to_zone(
    rows: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    path: str,
    progress: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Call ``transform`` with each micro-batch and its id, and append the result to a lake zone."""
    _require_checkpoint_for_output(
        rows.sparkSession, path, "*=*/" * len(partition_by) + "batch=*", progress
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch, batch_id), path, batch_id, partition_by)

    return for_each_batch(rows, write_batch, progress, every)


class Route(NamedTuple):
    """A partition of ``zone`` for the rows matching the SQL ``condition``, read with ``schema``."""

    zone: str
    name: str
    schema: str
    condition: str

    @property
    def path(self) -> str:
        return f"{self.zone}/route={self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_zone(spark, self.path, self.schema)


def route_to_folders(
    rows: DataFrame,
    routes: Sequence[Route],
    progress: str,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Append each row to its first matching route, in one write per batch. All ``routes`` must share a zone.

    ``transform`` runs on each micro-batch, for operations that streaming DataFrames do not support.
    """
    (zone,) = {route.zone for route in routes}
    columns = dict.fromkeys(
        name for route in routes for name in StructType.fromDDL(route.schema).names
    )
    route_column = coalesce(
        *(when(expr(route.condition), route.name) for route in routes)
    ).alias("route")
    for route in routes:
        folders.make_directory(rows.sparkSession, route.path)

    def route_batch(batch: DataFrame, _: int) -> DataFrame:
        return transform(batch).select(*columns, route_column) if transform else batch

    return stream_to_zone(
        rows if transform else rows.select(*columns, route_column),
        route_batch,
        zone,
        progress,
        every,
        ["route"],
    )


def _require_checkpoint_for_output(
    spark: SparkSession, path: str, batch_glob: str, progress: str
) -> None:
    """Fail if output exists without a checkpoint: batch ids would restart at 0, overwriting or skipping batches."""
    if not folders.has_glob_match(
        spark, f"{progress}/offsets/[0-9]*"
    ) and folders.has_glob_match(spark, f"{path}/{batch_glob}"):
        raise FileExistsError(
            f"{path} holds batches unknown to {progress}. Restore that folder or write elsewhere."
        )


def _start_query(
    writer: DataStreamWriter, progress: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", progress).trigger(**trigger).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB to keep state off the heap. Explicit session settings take precedence.

    A query copies the configuration when it starts, so the session's settings are restored on exit.
    """
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
