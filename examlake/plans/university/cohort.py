"""Study cohort selection and feature engineering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from examlake.functions.codes import recode_keep
from examlake.functions.numbers import parse_number, square
from examlake.operators.aggregates import center
from examlake.operators.rows import (
    with_column_evaluated_once,
    extend,
    filter_range,
    project,
)
from examlake.sources.tables import load_table

SCORES = ("nt_ger", "nt_fg", "nt_ce")
INPUT_TYPES = {
    "co_grupo": "int",
    "tp_sexo": "string",
    "nu_idade": "int",
    **dict.fromkeys(SCORES, "double"),
    **dict.fromkeys(("qe_i01", "qe_i02", "qe_i04", "qe_i05", "qe_i08"), "string"),
}
WIDE_COLUMNS = (*INPUT_TYPES, "idadecent", "idade2", "estcivil", "cor")
NARROW_COLUMNS = ("co_grupo", "tp_sexo", "cor", "estcivil", "idadecent", "idade2")

# Cohort criteria: students aged 21 to 39 with a positive overall score. All bounds are exclusive.
AGE_BOUNDS = {"nu_idade": (20, 40)}
SCORE_BOUNDS = {"nt_ger": (0, None)}

# Labels for the civil status and colour response codes. An undeclared colour maps to an empty string.
CIVIL_STATUS_LABELS = {
    "A": "Solteiro",
    "B": "Casado",
    "C": "Separado",
    "D": "Viuvo",
    "E": "Outro",
}
COLOUR_LABELS = {
    "A": "Branca",
    "B": "Preta",
    "C": "Amarela",
    "D": "Parda",
    "E": "Indigena",
    "F": "",
    " ": "",
}


def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the students table, parsing decimal-comma scores as doubles."""
    parsed_scores = {
        column: parse_number(column, "double", decimal_mark=",") for column in SCORES
    }
    students = with_column_evaluated_once(
        load_table(spark, data_dir, "students"), "_overall", parsed_scores["nt_ger"]
    )
    return students.withColumns(parsed_scores | {"nt_ger": col("_overall")}).drop(
        "_overall"
    )


def select_cohort(students: DataFrame) -> DataFrame:
    return filter_range(students, AGE_BOUNDS | SCORE_BOUNDS)


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the students aged 21 to 39 with a positive overall score."""
    return select_cohort(load_students(spark, data_dir))


def background_labels() -> dict[str, Column]:
    return {
        "estcivil": recode_keep(col("qe_i01"), CIVIL_STATUS_LABELS),
        "cor": recode_keep(col("qe_i02"), COLOUR_LABELS),
    }


def with_age_features(students: DataFrame) -> DataFrame:
    """Append ``idadecent``, the age centred on the mean of the input rows, and its square ``idade2``."""
    centred = center(students, "nu_idade", "idadecent")
    return extend(centred, {"idade2": square(col("idadecent"))})


def with_features(cohort: DataFrame) -> DataFrame:
    return extend(with_age_features(cohort), background_labels())


def wide_features(cohort: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, then the eleven inputs and four features. An undeclared colour becomes null."""
    features = with_features(cohort).withColumn("cor", nullif("cor", lit("")))
    return project(features, [*keep, *WIDE_COLUMNS])


def narrow_features(cohort: DataFrame) -> DataFrame:
    """Return the six model-ready columns. An undeclared colour stays distinct from a missing answer."""
    return project(with_features(cohort), NARROW_COLUMNS)


def cohort_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's input columns with centred age, its square, civil status and colour."""
    return wide_features(load_cohort(spark, data_dir))


def cohort_features_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's field of study, sex, colour, civil status, centred age and its square."""
    return narrow_features(load_cohort(spark, data_dir))
