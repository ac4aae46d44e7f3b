"""Recipes for selecting, filtering and aggregating rows."""

from pyspark.sql import DataFrame, SparkSession

from examlake.operators import aggregates, rows
from examlake.operators.joins import join_on_row_key
from examlake.plans.school.data import (
    HOME_STATE,
    REGISTRATION,
    SCORES,
    STATE,
    load_candidates,
)
from examlake.plans.school.zones import BULKY_COLUMNS
from examlake.sources.tables import load_table


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the five score columns and the registration number."""
    return rows.project(load_candidates(spark, data_dir), [*SCORES, REGISTRATION])


def candidates_without_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate rows with ``BULKY_COLUMNS`` dropped."""
    return rows.drop_columns(load_candidates(spark, data_dir), BULKY_COLUMNS)


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates with exact duplicates removed."""
    return rows.distinct_rows(load_candidates(spark, data_dir))


def female_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers whose ``sex`` exactly matches ``female``."""
    return rows.filter_equals(
        load_table(spark, data_dir, "passengers"), "sex", "female"
    )


def first_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five passengers with the lowest IDs."""
    return rows.preview(load_table(spark, data_dir, "passengers"), ["passenger_id"])


def municipalities_by_sql(
    spark: SparkSession, data_dir: str, state: str = HOME_STATE
) -> DataFrame:
    """Count one state's rows per municipality and exam year using SQL over a named view."""
    query = """
        SELECT nu_ano, co_municipio_residencia, count(*) AS n_rows
        FROM school_exam WHERE sg_uf_residencia = :state GROUP BY ALL
    """
    candidates = load_candidates(spark, data_dir)
    return rows.sql_over_view(candidates, "school_exam", query, {"state": state})


def state_row_count(
    spark: SparkSession, data_dir: str, state: str = HOME_STATE
) -> DataFrame:
    """Count the candidate rows for one state."""
    return aggregates.count_rows(
        rows.filter_equals(load_candidates(spark, data_dir), STATE, state)
    )


def mean_passenger_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age in the typed passenger table, ignoring null and NaN."""
    return aggregates.mean(load_table(spark, data_dir, "passengers"), "age")


def mean_age_of_men_and_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age of the ``male`` and ``female`` segments, excluding other spellings."""
    passengers = load_table(spark, data_dir, "passengers")
    return aggregates.segment_mean(
        passengers, "sex", "age", segments=["male", "female"]
    )


def cabins_beside_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join non-null cabins and survival outcomes, keeping passengers who have either."""
    passengers = load_table(spark, data_dir, "passengers")
    cabins, outcomes = (
        passengers.select("passenger_id", c).dropna() for c in ("cabin", "survived")
    )
    return join_on_row_key(cabins, outcomes, key="passenger_id")
