"""Shared helpers for operators on document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from examlake.operators.joins import join_lookup
from examlake.workspace import checkpoint_with_metrics

# Ids may be null or duplicated, so keep flags are joined back on a composite key of id and text hash.
ROW_KEY = ("doc_id", "text_key")
MAX_SOURCES = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def row_key() -> list[Column]:
    return [col("doc_id").cast("long"), xxhash64(text_or_empty()).alias("text_key")]


def nest_original_columns(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``keep_flags``, with at most one row per key."""
    flags_by_key = keep_flags.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    dropped_or_duplicate_keys = checkpoint_with_metrics(
        flags_by_key.where("NOT kept OR n > 1").drop("n"), repeated=count_if("kept")
    )
    flagged_docs = join_lookup(
        nest_original_columns(docs, *row_key()), dropped_or_duplicate_keys, ROW_KEY
    )
    result = flagged_docs.where(col("kept").isNull()).select("row")
    if dropped_or_duplicate_keys.metrics["repeated"]:
        canonical_row = min_by("row", to_json("row")).alias("row")
        result = result.union(
            flagged_docs.where("kept")
            .groupBy(*ROW_KEY)
            .agg(canonical_row)
            .select("row")
        )
    return result.select("row.*")


def sum_by_source(df: DataFrame, value_column: str) -> dict[str | None, int]:
    """Sum ``value_column`` per ``source``, with sources in code point order and null last."""
    rows = df.groupBy("source").agg(F.sum(value_column)).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before giving them weights."
        )
    return dict(sorted(map(tuple, rows), key=lambda row: (row[0] is None, row[0])))
