"""Row filtering, deduplication and column selection."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnan, lit

from examlake.functions.codes import MISSING_NUMBER
from examlake.functions.quoting import identifier

Bounds = Mapping[str, tuple[float | None, float | None]]


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names are quoted, so they may contain dots."""
    return df.selectExpr(*map(identifier, columns))


def extend(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add derived columns, raising ``ValueError`` if any of them already exist."""
    conflicts = {name.lower() for name in df.columns} & {
        name.lower() for name in columns
    }
    if conflicts:
        raise ValueError(f"Columns already exist: {sorted(conflicts)}")
    return df.withColumns(dict(columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Missing columns are ignored, so a job can be rerun on its own output."""
    return df.drop(*columns)


def filter_range(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows within each column's exclusive (low, high) bounds, dropping nulls and NaNs.

    ``None`` means unbounded. The filters are plain comparisons to allow predicate pushdown.
    """
    dtypes = dict(df.dtypes)
    for name, (low, high) in bounds.items():
        value = col(name)
        in_range = value.isNotNull() if low is None else value > low
        if high is not None:
            in_range &= value < high
        elif dtypes[name] in ("float", "double"):
            in_range &= ~isnan(value)
        df = df.where(in_range)
    return df


def filter_equals(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value`` (case- and whitespace-sensitive)."""
    return df.where(col(column) == lit(value))


def filter_sentinel(
    df: DataFrame, column: str, sentinel: Any = MISSING_NUMBER
) -> DataFrame:
    """Drop rows where ``column`` is null or equals the missing-value sentinel."""
    return df.where(col(column) != lit(sentinel))


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows, treating null as equal to null and NaN as equal to NaN.

    With ``keep``, rows are still compared on all columns but only those in ``keep`` are returned.
    The rest are shuffled as a 128-bit digest, which for wide rows is a tenth of the bytes.
    """
    digest_columns = [name for name in df.columns if keep and name not in keep]
    if not digest_columns:
        return project(df, keep or df.columns).distinct()
    return project(
        df.select(*map(identifier, keep), row_digest(digest_columns)).distinct(), keep
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return two 64-bit hashes of ``columns``, with null flags because Spark's hashes skip nulls.

    The lambda keeps the hashing out of the whole-stage codegen method, which for wide rows would
    grow too large for the JVM to compile.
    """
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(identifier, columns)
    )
    return expr(
        f"transform(array(1, 2), _seed -> xxhash64(_seed, {hash_args})) AS _digest"
    )


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` by ``order_by``, using a per-partition top-N, not a full sort."""
    return df.orderBy(*order_by).limit(n_rows)


def sql_over_view(
    df: DataFrame,
    view_name: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Create or replace the temp view ``view_name`` from ``df`` and run ``query``.

    ``parameters`` are bound to named ``:markers`` as values, which prevents SQL injection.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query, args=dict(parameters or {}))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push
    such a filter below a generator, so the value is produced by exploding a single-element array.
    """
    return df.select("*", explode(array(expression)).alias(name))
