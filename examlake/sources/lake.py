"""Readers and writers for the data lake's Parquet zones."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from examlake.operators.rows import project
from examlake.sources.folders import require_safe_to_overwrite


def write_zone(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire zone, partitioned by ``partition_by``."""
    require_safe_to_overwrite(frame.sparkSession, path, len(partition_by))
    _overwrite(frame, path, partition_by, "static")


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``frame``, leaving all others untouched."""
    require_safe_to_overwrite(frame.sparkSession, path, len(partition_by))
    _overwrite(frame, path, partition_by, "dynamic")


def append_batch(
    frame: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a zone idempotently: a replayed batch overwrites its own partitions."""
    _overwrite(
        frame.withColumn("batch", lit(batch_id)),
        path,
        [*partition_by, "batch"],
        "dynamic",
    )


def _overwrite(
    frame: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)


def read_zone(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a zone, including its partition columns.

    Passing ``schema`` allows reading an empty zone and restores the original column order.
    """
    if schema is None:
        return spark.read.parquet(path)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return project(spark.read.schema(read_schema).parquet(path), read_schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    values: Sequence[Any],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read only the partitions where ``column`` is in ``values``. Missing partitions yield no rows."""
    return read_zone(spark, path, schema).where(col(column).isin(list(values)))


def write_and_read_zone(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a zone with ``frame`` and read it back."""
    write_zone(frame, path, partition_by)
    return read_zone(frame.sparkSession, path, frame.schema)
