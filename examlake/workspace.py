"""Scratch space and checkpoints on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from examlake.functions.quoting import identifier
from examlake.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.examlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="examlake-")
    if not active_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. An iterative self-join would square that
    estimate on every iteration, until query planning stalls.
    """
    path = new_folder(frame.sparkSession, "scratch")
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast lookup table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, None) or DEFAULT_BROADCAST_LIMIT)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame and the metrics observed while it was written."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)

    def derive(self, frame: DataFrame, growth: int = 1) -> "Measured":
        """Wrap a derived ``frame`` without measuring it, using ``growth`` times this size as an upper bound."""
        return replace(self, frame=frame, n_bytes=self.n_bytes * growth)


def checkpoint_with_metrics(
    frame: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
    /,
    **metrics: Column,
) -> Measured:
    """Checkpoint ``frame``, collecting its size and any aggregate ``metrics`` in the same pass."""
    row_size_sql = " + ".join(["16L", *map(_field_size_sql, frame.schema.fields)])
    observation = Observation()
    checkpointed_df = keep(
        frame.observe(
            observation,
            expr("count(1) AS _rows"),
            expr(f"coalesce(sum({row_size_sql}), 0) AS _bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = dict(observation.get)
    return Measured(
        checkpointed_df, observed.pop("_rows"), observed.pop("_bytes"), observed
    )


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the in-memory size of a ``field`` value, in bytes."""
    name = identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, (IntegralType, DoubleType)
    ):
        return f"24 + coalesce(9 * array_size({name}), 0)"
    string_size_sql = f"octet_length(CAST({name} AS STRING))"
    if isinstance(data_type, (ArrayType, MapType)):
        return f"24 + coalesce(8 * size({name}) + {string_size_sql}, 0)"
    if isinstance(data_type, (StructType, VariantType)):
        return f"24 + coalesce(4 * {string_size_sql}, 0)"
    return "8"
