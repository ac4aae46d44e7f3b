"""Reports and exports built directly from the downloaded passenger CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, lit

from examlake.operators.aggregates import mean, mean_with_total, segment_mean
from examlake.sources.delimited import Dialect, Field, FileSet
from examlake.sources.exports import read_json_lines, write_json_lines
from examlake.sources.landing import land_files
from examlake.sources.tables import load_table
from examlake.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)

LIST_DIALECT = Dialect(missing=("", "NA", "N/A", "NaN"))
FIELDS = (
    Field("passenger_id", "bigint", "PassengerId"),
    Field("survived", "int", "Survived"),
    Field("pclass", "int", "Pclass"),
    Field("full_name", "string", "Name"),
    Field("sex", "string", "Sex"),
    Field("age", "double", "Age"),
    Field("sibsp", "int", "SibSp"),
    Field("parch", "int", "Parch"),
    Field("ticket", "string", "Ticket"),
    Field("fare", "double", "Fare"),
    Field("cabin", "string", "Cabin"),
    Field("embarked", "string", "Embarked"),
)
_REPORT_COLUMN_NAMES = {"n_rows": "n_records", "n_values": "n_ages", "mean": "mean_age"}


def land_lists(spark: SparkSession, data_dir: str) -> FileSet:
    """Write successfully downloaded passenger lists to a landing directory as CSV files."""
    landing_dir = new_folder(spark, "passenger-lists")
    downloads = load_table(spark, data_dir, "passenger_files")
    land_files(
        downloads, landing_dir, key="file_id", name=lit("list.csv"), content="csv_text"
    )
    return FileSet(spark, landing_dir, LIST_DIALECT)


def _log_report(means: DataFrame) -> DataFrame:
    report = checkpoint(means.withColumnsRenamed(_REPORT_COLUMN_NAMES))
    for row in report.toLocalIterator():
        log.info("Mean age: %s", row.asDict())
    return report


def report_mean_age(files: FileSet) -> DataFrame:
    return _log_report(mean(files.read(FIELDS), "age"))


def report_mean_age_by_sex(
    files: FileSet, sexes: Sequence[str | None] | None = None
) -> DataFrame:
    """Report the mean age by sex, optionally limited to ``sexes`` (case- and whitespace-sensitive)."""
    return _log_report(segment_mean(files.read(FIELDS), "sex", "age", sexes))


def report_mean_ages_with_total(files: FileSet) -> DataFrame:
    return _log_report(mean_with_total(files.read(FIELDS), "sex", "age"))


def export_json(files: FileSet, path: str) -> DataFrame:
    """Overwrite ``path`` with typed JSON Lines, using the CSV headers as keys, and read it back."""
    records = files.read([field._replace(name=field.heading) for field in FIELDS])
    observation = Observation()
    write_json_lines(records.observe(observation, avg("Age").alias("mean_age")), path)
    log.info("Mean age: %s", observation.get)
    exported = read_json_lines(records.sparkSession, path, records.schema)
    return exported.toDF(*(field.name for field in FIELDS))


def passenger_mean_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded CSV files and report the overall mean age."""
    return report_mean_age(land_lists(spark, data_dir))


def passenger_mean_age_by_sex(
    spark: SparkSession, data_dir: str, sexes: Sequence[str | None] | None = None
) -> DataFrame:
    """Land the downloaded CSV files and report the mean age by sex."""
    return report_mean_age_by_sex(land_lists(spark, data_dir), sexes)


def passenger_mean_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloaded CSV files and report the mean age by sex and overall in one pass."""
    return report_mean_ages_with_total(land_lists(spark, data_dir))


def passenger_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the downloaded CSV files to JSON Lines, log the mean age, and read the export back."""
    return export_json(land_lists(spark, data_dir), new_folder(spark, "passenger-json"))
