"""Recipes for reading delivered files and data lake zones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examlake.functions.codes import recode_strict
from examlake.operators.profiling import describe_schema
from examlake.plans.passengers import lists
from examlake.plans.school import data as school
from examlake.plans.school.publish import curate, stage, stage_files
from examlake.plans.school.quality import infer_file_schema, publish_type_catalog
from examlake.plans.university.archives import MEMBER_DIALECT, unpack_data
from examlake.plans.university.cohort import SCORES, load_students
from examlake.sources.catalog import read_type_catalog
from examlake.sources.delimited import Field, FileSet
from examlake.sources.lake import read_partitions, write_zone
from examlake.sources.tables import load_table
from examlake.workspace import new_folder

log = logging.getLogger(__name__)


def listed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passenger CSV files, converting all missing-value markers to null."""
    files = lists.land_lists(spark, data_dir)
    log.info("Lines skipped, by fault: %s", files.count_skipped())
    return files.read(lists.FIELDS)


def inferred_list_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of the passenger lists."""
    return describe_schema(lists.land_lists(spark, data_dir).read())


def archived_course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the university archives and read only the course and the three decimal-comma scores."""
    root = new_folder(spark, "archives")
    unpack_data(load_table(spark, data_dir, "student_archives"), root)
    score_fields = [Field(name, "double", name.upper()) for name in SCORES]
    files = FileSet(spark, f"{root}/members", MEMBER_DIALECT)
    return files.read([Field("co_curso", "bigint", "CO_CURSO"), *score_fields])


def _landed_exam_files(spark: SparkSession, data_dir: str) -> FileSet:
    deliveries = load_table(spark, data_dir, "candidate_files")
    pattern = school.land_deliveries(deliveries, new_folder(spark, "raw"))
    return FileSet(spark, pattern, school.FILE_DIALECT)


def landed_exam_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Latin-1 exam files matching a glob into one DataFrame, regardless of column order."""
    return _landed_exam_files(spark, data_dir).read(school.FIELDS)


def staged_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staged zone from a landing directory instead of directly from the deliveries table."""
    return stage_files(_landed_exam_files(spark, data_dir), new_folder(spark, "staged"))


def curated_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated zone from the delivered files, for a lake with no warehouse."""
    root = new_folder(spark, "lake")
    staged = stage_files(school.load_exam_files(spark, data_dir), f"{root}/staged")
    return curate(staged, f"{root}/curated")


def declared_and_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered column's declared type from the catalog file and its inferred type."""
    catalog = read_type_catalog(spark, publish_type_catalog(spark, data_dir))
    declared_type = recode_strict(col("column_name"), catalog).alias("declared_type")
    return infer_file_schema(spark, data_dir).select(
        "column_name", declared_type, "inferred_type"
    )


def staged_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the candidates partitioned by year and read them all back in the original column order."""
    return stage(school.load_candidates(spark, data_dir), new_folder(spark, "staged"))


def recent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the students partitioned by year and read back only the 2018 and 2019 partitions."""
    path = new_folder(spark, "students")
    students = load_students(spark, data_dir)
    write_zone(students, path, ["nu_ano"])
    return read_partitions(spark, path, "nu_ano", [2018, 2019], students.schema)
