"""Streaming state partitioned by day, so processing cost scales with the batch rather than the history."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence

from examlake.functions.clock import DAY_MS
from examlake.sources import folders
from examlake.streaming.periods import to_epoch_day, build_day_range_filter


@dataclass(frozen=True)
class DayPartitionedLog:
    """An append-only Parquet log partitioned by day.

    Each row is written to every partition from its ``start`` to its ``end``, in epoch milliseconds.
    A retried batch appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    schema: str
    start: str = "at_ms"
    end: str = "at_ms"

    def append(self, rows: DataFrame) -> None:
        exploded_df = rows.withColumn(
            "day", explode(sequence(to_epoch_day(self.start), to_epoch_day(self.end)))
        )
        exploded_df.hint("rebalance", "day").write.partitionBy("day").parquet(
            self.path, mode="append"
        )

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def read_near(self, days: Collection[int], margin_ms: int) -> DataFrame:
        """Read the rows within ``margin_ms`` of any of ``days``, without listing other partitions."""
        margin_days = -(-margin_ms // DAY_MS)
        paths = {
            f"{self.path}/day={day + offset}"
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
        return self._scan(sorted(paths)).where(
            build_day_range_filter(days, self.start, self.end, margin_ms)
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        return self.spark.read.schema(self.schema).parquet(*existing_paths).drop("day")
