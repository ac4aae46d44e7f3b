"""Recipes for deriving, labelling and conforming columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examlake.functions.codes import MISSING_NUMBER, MISSING_TEXT, fill_sentinel
from examlake.functions.text import upper_text
from examlake.operators.aggregates import center
from examlake.operators.conform import cast_to_declared_type
from examlake.operators.rows import extend
from examlake.plans.school.data import (
    REGISTRATION,
    SCHOOL,
    STATE,
    load_candidates,
    load_exam_files,
)
from examlake.plans.school.labels import LABEL_LISTS, with_labels
from examlake.plans.school.quality import conform_files
from examlake.plans.university import cohort
from examlake.sources.catalog import as_type_catalog
from examlake.sources.delimited import Field
from examlake.sources.tables import load_table


def passengers_with_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each passenger's family size and a flag for travelling alone."""
    family_size = col("sibsp").cast("bigint") + col("parch") + 1
    return extend(
        load_table(spark, data_dir, "passengers"),
        {"family_size": family_size, "alone": family_size == 1},
    )


def centred_passenger_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each passenger's age on the mean of all non-missing ages."""
    ages = load_table(spark, data_dir, "passengers").select("passenger_id", "age")
    return center(ages, "age", "centred_age")


def squared_cohort_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the square of each cohort member's centred age."""
    return cohort.with_age_features(cohort.load_cohort(spark, data_dir)).select(
        "row_id", "idade2"
    )


def student_backgrounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map students' marital status and race codes to labels, passing unmapped codes through."""
    labels = cohort.background_labels()
    return (
        load_table(spark, data_dir, "students")
        .withColumns(labels)
        .select("row_id", *labels)
    )


def candidate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six candidate label columns that are null for unmapped codes."""
    strict_label_columns = [
        name for name, labels in LABEL_LISTS.items() if labels.otherwise is None
    ]
    return with_labels(load_candidates(spark, data_dir)).select(
        REGISTRATION, *strict_label_columns
    )


def school_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candidate's school as urban or rural, defaulting to ``N/A`` if unknown."""
    location = LABEL_LISTS["nm_localizacao_esc"].label().alias("nm_localizacao_esc")
    return load_candidates(spark, data_dir).select(REGISTRATION, location)


def schools_and_states_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's school and state, filling nulls with -3 and ``N/A`` respectively."""
    return load_candidates(spark, data_dir).select(
        REGISTRATION,
        fill_sentinel(col(SCHOOL), MISSING_NUMBER).alias(SCHOOL),
        fill_sentinel(col(STATE), MISSING_TEXT).alias(STATE),
    )


def upper_case_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each candidate's municipality and state, including accented characters."""
    place_columns = (
        upper_text(col(name)).alias(name) for name in ("no_municipio_residencia", STATE)
    )
    return load_candidates(spark, data_dir).select(REGISTRATION, *place_columns)


def delivered_rows_as_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the delivered rows to the catalog types, leaving missing values null."""
    catalog = as_type_catalog(load_table(spark, data_dir, "type_catalog"))
    raw_rows = load_exam_files(spark, data_dir).read(
        [Field(name, "string", name) for name in catalog]
    )
    return raw_rows.select(
        *(cast_to_declared_type(name, catalog[name]).alias(name) for name in catalog)
    )


def conformed_delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the delivered rows: cast types, fill nulls with sentinels and uppercase text."""
    catalog = as_type_catalog(load_table(spark, data_dir, "type_catalog"))
    return conform_files(load_exam_files(spark, data_dir), catalog)
