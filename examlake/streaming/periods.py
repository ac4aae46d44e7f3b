"""Date range filters that limit a history scan to the days a batch covers.

A batch is mostly recent data, but one very late message would widen a single range to the full history.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit

from examlake.functions.clock import DAY_MS

_MAX_PERIODS = 32


def to_epoch_day(column: str) -> Column:
    """Convert a column of epoch milliseconds to epoch days, whose cardinality is bounded by the calendar."""
    return floor(col(column) / DAY_MS)


def merge_days_into_periods(
    days: Iterable[int], max_periods: int = _MAX_PERIODS
) -> list[tuple[int, int]]:
    """Return at most ``max_periods`` inclusive ranges covering ``days``, split at the largest gaps."""
    sorted_days = sorted(set(days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_periods - 1]
    )
    bounds = [
        *sorted_days[:1],
        *(day for gap in largest_gaps for day in gap),
        *sorted_days[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def build_day_range_filter(
    days: Iterable[int], start: str, end: str, margin_ms: int = 0
) -> Column:
    """Build a filter keeping every row whose ``start`` to ``end`` interval is within ``margin_ms`` of any of ``days``.

    It uses only simple comparisons, so predicate pushdown skips the Parquet row groups of other periods.
    """
    overlaps = (
        expr(
            f"{end} >= {first * DAY_MS - margin_ms} AND {start} < {(last + 1) * DAY_MS + margin_ms}"
        )
        for first, last in merge_days_into_periods(days)
    )
    return reduce(or_, overlaps, lit(False))
