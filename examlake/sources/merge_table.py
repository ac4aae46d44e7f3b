"""Upserts and deletes on plain Parquet."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from examlake.sources import folders
from examlake.sources.lake import write_zone

MAX_FOLDED = 64


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table that applies changes without a full rewrite. Supports one writer at a time.

    ``combine`` reduces any set of rows to the current row per key. It must be commutative,
    associative and idempotent (like min, max and distinct). This makes a merge safe to retry
    after an interruption, and lets changes be combined at either write time or read time.

    Each merge writes a new directory and then a commit marker, so readers see either the old or the
    new snapshot. Directories covering the same number of merges are compacted, up to ``MAX_FOLDED``
    merges. A merge therefore rewrites only recent changes, and each row is written at most seven times.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, changes: DataFrame) -> None:
        n_merges = self._count_merges()
        target_range = _get_compaction_range(n_merges + 1)
        source_ranges = [
            active
            for active in _get_active_ranges(n_merges)
            if active.start in target_range
        ]
        write_zone(
            self.combine(self._scan(source_ranges).unionByName(changes)),
            self._path_of(target_range),
        )
        folders.touch(self.spark, self._marker(n_merges + 1))

    def read(self) -> DataFrame:
        active_ranges = _get_active_ranges(self._count_merges())
        frame = self._scan(active_ranges)
        return self.combine(frame) if len(active_ranges) > 1 else frame

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction, which can be deleted once no reader is using them."""
        n_merges = self._count_merges()
        written_ranges = set(map(_get_compaction_range, range(1, n_merges + 1)))
        return sorted(
            map(self._path_of, written_ranges - set(_get_active_ranges(n_merges)))
        )

    def _count_merges(self) -> int:
        """Count committed merges. Markers are consecutive, so exponential search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not folders.exists(self.spark, self._marker(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _marker(self, number: int) -> str:
        return f"{self.path}/_merges/{number:08d}"

    def _path_of(self, merge_range: range) -> str:
        return f"{self.path}/{merge_range[0]:08d}-{merge_range[-1]:08d}"

    def _scan(self, merge_ranges: list[range]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._path_of, merge_ranges)
        )


def _get_compaction_range(number: int) -> range:
    """Return the range of merges compacted by merge ``number``: 6 covers 5 and 6, and 8 covers 1 to 8."""
    lowest_set_bit = number & -number
    return range(number - min(lowest_set_bit, MAX_FOLDED) + 1, number + 1)


def _get_active_ranges(n_merges: int) -> list[range]:
    """Return the compaction ranges that cover each of the first ``n_merges`` merges exactly once."""
    ranges = []
    while n_merges:
        ranges.append(_get_compaction_range(n_merges))
        n_merges = ranges[-1].start - 1
    return ranges[::-1]
