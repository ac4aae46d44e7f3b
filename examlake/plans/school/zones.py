"""Maintain and query the school exam's data lake zones."""

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from examlake.operators.layout import deal_into_files, rebalance
from examlake.operators.rows import (
    distinct_rows,
    drop_columns,
    filter_equals,
    sql_over_view,
)
from examlake.plans.school.data import (
    FIELDS,
    HOME_STATE,
    MUNICIPALITY,
    REGISTRATION,
    SCHEMA,
    SCORES,
    STATE,
    TESTED_AREAS,
    YEAR,
    load_candidates,
    load_editions,
    load_exam_files,
    filter_known_years,
)
from examlake.plans.school.publish import stage
from examlake.sources.delimited import DelimitedFiles
from examlake.sources.lake import (
    read_partitions,
    read_zone,
    replace_partitions,
    write_and_read_zone,
)
from examlake.workspace import new_folder

log = logging.getLogger(__name__)

VIEW_NAME = "school_exam"
STATE_EXTRACT_SQL = f"SELECT * FROM {VIEW_NAME} WHERE {STATE} = :state"
RECENT_YEARS = (2018, 2019)

# Answer strings, keys, booklet codes and one question take up most of the storage but are rarely analysed.
BULKY_COLUMNS = (
    *(
        f"{prefix}_{area}"
        for prefix in ("tx_respostas", "tx_gabarito", "co_prova")
        for area in TESTED_AREAS
    ),
    "q004",
)
# Cluster repeated values: rows with the same booklets share four long answer keys, and rows in the
# same municipality share its name.
CLUSTERING_COLUMNS = (*(f"co_prova_{area}" for area in TESTED_AREAS), MUNICIPALITY)


def row_count_aggregates() -> list[Column]:
    return [
        count("*").alias("n_rows"),
        count_distinct(REGISTRATION).alias("n_registrations"),
    ]


def read_years(spark: SparkSession, path: str, years: Sequence[int]) -> DataFrame:
    return read_partitions(spark, path, YEAR, years, SCHEMA)


def read_selected_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = RECENT_YEARS
) -> DataFrame:
    """Stage the candidates and read the scores for ``years`` without scanning other partitions."""
    path = new_folder(spark, "staged")
    stage(load_candidates(spark, data_dir), path)
    return read_years(spark, path, years).select(REGISTRATION, YEAR, STATE, *SCORES)


def run_extract_query(
    candidates: DataFrame, query: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run an analyst's ``query`` on the ``school_exam`` view, logging the result's row count and schema."""
    extract = sql_over_view(candidates, VIEW_NAME, query, parameters)
    log.info(
        "The extract has %d rows of schema %s",
        extract.count(),
        extract.schema.simpleString(),
    )
    return extract


def state_extract_by_sql(
    spark: SparkSession, data_dir: str, state: str = HOME_STATE
) -> DataFrame:
    """Extract all rows for one state's residents using a parameterised SQL query."""
    return run_extract_query(
        load_candidates(spark, data_dir), STATE_EXTRACT_SQL, {"state": state}
    )


def publish_slim_zone(candidates: DataFrame, path: str) -> DataFrame:
    return write_and_read_zone(
        distinct_rows(drop_columns(filter_known_years(candidates), BULKY_COLUMNS)), path
    )


def slim_zone_without_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deduplicated rows without ``BULKY_COLUMNS``, and read them back."""
    return publish_slim_zone(
        load_candidates(spark, data_dir), new_folder(spark, "slim")
    )


def describe_layout(zone: DataFrame) -> DataFrame:
    """Report a stored zone's row, registration and file counts and maximum rows per file, by year."""
    rows_per_file = zone.groupBy(YEAR, col("_metadata.file_path")).count()
    file_stats = rows_per_file.groupBy(YEAR).agg(
        count("*").alias("n_files"), F.max("count").alias("largest_file_rows")
    )
    return zone.groupBy(YEAR).agg(*row_count_aggregates()).join(file_stats, YEAR)


def rebalance_staged_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged zone as evenly sized files despite skew across years, and report its layout."""
    balanced = deal_into_files(
        load_editions(spark, data_dir), YEAR, sort_by=CLUSTERING_COLUMNS
    )
    return describe_layout(
        write_and_read_zone(balanced, new_folder(spark, "staged"), [YEAR])
    )


def replace_year(files: DelimitedFiles, path: str, year: int) -> None:
    """Overwrite one year's partition with the matching rows from ``files``; leave it unchanged if none match."""
    year_rows = filter_equals(files.read(FIELDS), YEAR, year)
    replace_partitions(rebalance(year_rows), path, [YEAR])


def replace_one_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Republish one edition from delivered files, and return the resulting zone's counts by year and state."""
    path = new_folder(spark, "staged")
    stage(load_candidates(spark, data_dir), path)
    replace_year(load_exam_files(spark, data_dir), path, year)
    return (
        read_zone(spark, path, SCHEMA)
        .groupBy(YEAR, STATE)
        .agg(*row_count_aggregates(), F.max(REGISTRATION).alias("last_registration"))
    )
