"""Preview how newly delivered files would change the published registrations before merging."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    col,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    upper,
)

from examlake.functions.numbers import nan_to_null
from examlake.operators.joins import join_lookup
from examlake.plans.school.data import (
    COLUMN_TYPES,
    FIELDS,
    REGISTRATION,
    SCORES,
    load_candidates,
    load_exam_files,
    filter_known_years,
)
from examlake.sources.delimited import FileTable
from examlake.workspace import checkpoint_with_metrics, scratch_table

COMPARED_COLUMNS = [name for name in COLUMN_TYPES if name != REGISTRATION]
CHANGE_TYPES = ("new", "same", "cleared", "filled", "changed")


def _prepare_for_comparison(df: DataFrame) -> DataFrame:
    valid_rows = filter_known_years(df).dropna(subset=[REGISTRATION])
    return valid_rows.withColumns({score: nan_to_null(col(score)) for score in SCORES})


def _build_bitmask(conditions: Iterable[str]) -> Column:
    """Pack one bit per compared column, so a row's comparison results are shuffled as a single long."""
    return expr(
        " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )
    )


def compare_deliveries(published: DataFrame, files: FileTable) -> DataFrame:
    """Count rows by change type for each ``file_id`` and each column in that file's header.

    Only the latest delivered row per registration is compared. Each value takes the first change type
    that applies: ``new`` if the registration has no published row, ``same`` if any published row has
    that value, ``cleared`` if it is null, ``filled`` if all published values are null, else ``changed``.
    """
    order_columns = ["landed_at", "file_id", "line_no"]
    latest_row = max_by(
        struct("file_id", *COMPARED_COLUMNS), struct(*order_columns)
    ).alias("line")
    incoming = checkpoint_with_metrics(
        _prepare_for_comparison(files.read(FIELDS, keep=order_columns))
        .groupBy(REGISTRATION)
        .agg(latest_row),
        scratch_table,
    )
    comparison_masks = (
        join_lookup(
            _prepare_for_comparison(published), incoming, [REGISTRATION], "inner"
        )
        .groupBy(REGISTRATION)
        .agg(
            bit_or(
                _build_bitmask(f"{name} <=> line.{name}" for name in COMPARED_COLUMNS)
            ).alias("same"),
            bit_or(
                _build_bitmask(f"{name} IS NOT NULL" for name in COMPARED_COLUMNS)
            ).alias("had"),
        )
    )
    non_null_mask = _build_bitmask(
        f"line.{name} IS NOT NULL" for name in COMPARED_COLUMNS
    ).alias("has")
    change_type = expr(
        "CASE WHEN same IS NULL THEN 'new' WHEN getbit(same, bit) = 1 THEN 'same' "
        "WHEN getbit(has, bit) = 0 THEN 'cleared' WHEN getbit(had, bit) = 0 THEN 'filled' ELSE 'changed' END"
    )
    counts = (
        incoming.frame.select(REGISTRATION, "line.file_id", non_null_mask)
        .join(comparison_masks, REGISTRATION, "left")
        # Avoid every task shuffling partial counts for every file. Range partitioning still splits large files.
        .repartitionByRange("file_id", REGISTRATION)
        .select("*", posexplode(lit(COMPARED_COLUMNS)).alias("bit", "column_name"))
        .groupBy("file_id", "column_name")
        .agg(
            *(count_if(change_type == name).alias(f"n_{name}") for name in CHANGE_TYPES)
        )
    )
    counts_with_headers = counts.join(
        files.headers().select("file_id", "names"), "file_id"
    )
    return counts_with_headers.where(
        array_contains("names", upper("column_name"))
    ).drop("names")


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each delivered file would add, keep, clear, fill or overwrite, per column."""
    return compare_deliveries(
        load_candidates(spark, data_dir), load_exam_files(spark, data_dir)
    )
