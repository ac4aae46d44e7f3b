"""Sampling and weighting to make a subset of candidates representative of the full population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examlake.operators.raking import rake
from examlake.operators.sampling import stratified_sample
from examlake.plans.school.data import INCOME, REGISTRATION, STATE, YEAR, load_editions


def stratified_candidate_sample(
    spark: SparkSession, data_dir: str, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of registrations, stratified by edition and state and weighted to stratum totals."""
    candidates = load_editions(spark, data_dir)
    return stratified_sample(
        candidates, [YEAR, STATE], REGISTRATION, sampling_interval, seed
    )


def attendance_raking_weights(
    spark: SparkSession, data_dir: str, n_iterations: int = 20
) -> DataFrame:
    """Compute raking weights that make mathematics attendees representative of all registered candidates.

    The weights match each edition's marginal totals by state, school status and income.
    """
    margins = [STATE, "tp_st_conclusao", INCOME]
    attended = col("tp_presenca_mt") == 1
    weights = rake(
        load_editions(spark, data_dir), YEAR, margins, attended, n_iterations
    )
    return weights.withColumnRenamed("n_respondents", "n_attendees")
