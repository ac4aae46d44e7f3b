"""University exam score reports by student background, course and field of study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, get, grouping_id, lit, when

from examlake.functions.codes import recode_keep
from examlake.models.least_squares import fit_least_squares, predict
from examlake.operators.aggregates import with_group_moments
from examlake.operators.rows import filter_range
from examlake.operators.sampling import bootstrap_mean
from examlake.plans.university.cohort import (
    COLOUR_LABELS,
    SCORE_BOUNDS,
    background_labels,
    load_cohort,
    load_students,
    with_age_features,
)
from examlake.sources.lake import write_and_read_zone, write_zone
from examlake.workspace import checkpoint, new_folder

_MIN_STDDEV = 1e-6


def summarise_by_background(cohort: DataFrame) -> DataFrame:
    """Compute the cohort's mean score and age by marital status, by colour, by both and overall."""
    breakdown = get(
        lit(["both", "estcivil", "cor", "total"]), grouping_id().cast("int")
    )
    return (
        cohort.withColumns(background_labels())
        .cube("estcivil", "cor")
        .agg(
            breakdown.alias("breakdown"),
            count("*").alias("n_students"),
            avg("nt_ger").alias("mean_score"),
            avg("nu_idade").alias("mean_age"),
        )
        .select("breakdown", "estcivil", "cor", "n_students", "mean_score", "mean_age")
    )


def cohort_scores_by_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort and summarise its overall score by marital status and colour."""
    return summarise_by_background(load_cohort(spark, data_dir))


def standardise_course_scores(students: DataFrame) -> DataFrame:
    """Compute a z-score within field of study and exam year for each course with at least two scores."""
    group_keys = ["nu_ano", "co_grupo"]
    courses = checkpoint(
        filter_range(students, SCORE_BOUNDS)
        .dropna(subset=[*group_keys, "co_curso"])
        .groupBy(*group_keys, "co_curso")
        .agg(count("*").alias("n_students"), avg("nt_ger").alias("mean_score"))
        .where("n_students >= 2")
    )
    stddev = when(col("group_deviation") >= _MIN_STDDEV, col("group_deviation"))
    return with_group_moments(courses, group_keys, "mean_score").select(
        *courses.columns,
        col("group_mean").alias("field_mean"),
        ((col("mean_score") - col("group_mean")) / stddev).alias("z_score"),
    )


def course_standardized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's mean score as a z-score within its field, including students of all ages."""
    return standardise_course_scores(load_students(spark, data_dir))


def cohort_mean_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the mean score per field of study with a 95% confidence interval from 500 resamples."""
    intervals = bootstrap_mean(load_cohort(spark, data_dir), "co_grupo", "nt_ger", seed)
    return intervals.withColumnsRenamed(
        {"n_values": "n_students", "mean": "mean_score"}
    )


def fit_score_regression(cohort: DataFrame, model_dir: str) -> DataFrame:
    """Fit the model, save ``coefficients`` and ``mean_age`` under ``model_dir``, and add ``fitted_score``."""
    undeclared_labels = {
        code: label for code, label in COLOUR_LABELS.items() if not label
    }
    features = with_age_features(cohort).withColumn(
        "qe_i02", recode_keep(col("qe_i02"), undeclared_labels)
    )
    numeric_cols = ["idadecent", "idade2"]
    categorical_cols = ["tp_sexo", "qe_i01", "qe_i02"]
    model = fit_least_squares(features, "nt_ger", numeric_cols, categorical_cols)
    coefficients = write_and_read_zone(model, f"{model_dir}/coefficients")
    write_zone(cohort.agg(avg("nu_idade").alias("mean_age")), f"{model_dir}/mean_age")
    return predict(
        features, coefficients, numeric_cols, categorical_cols, "fitted_score"
    )


def cohort_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the overall score on centred age, its square, sex, marital status and colour."""
    predictions = fit_score_regression(
        load_cohort(spark, data_dir), new_folder(spark, "score-model")
    )
    return predictions.select("row_id", "nt_ger", "fitted_score")
