"""Passenger survival prediction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from examlake.models.classifier import (
    evaluate_against_baseline,
    score,
    train_classifier,
)
from examlake.sources.tables import load_table
from examlake.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)

# Ages use six-year bins and fares use log2 bins. NaN and infinite values map to null.
SURVIVAL_PREDICTORS = (
    "sex",
    "pclass",
    "struct(sex, pclass)",
    "CASE WHEN age BETWEEN 0 AND 150 THEN least(floor(age / 6), 12) END",
    "CASE WHEN sibsp >= 0 THEN least(sibsp, 4) END",
    "CASE WHEN parch >= 0 THEN least(parch, 4) END",
    "CASE WHEN fare BETWEEN 0 AND 1e9 THEN floor(log2(1 + fare)) END",
    "embarked",
)


def predict_survival(passengers: DataFrame, model_path: str) -> DataFrame:
    """Train and save a model on labelled rows, then predict every passenger's ``probability``."""
    labelled = passengers.where(col("survived").isin(0, 1))
    train_classifier(
        labelled, "survived", SURVIVAL_PREDICTORS, model_path, shrinkage=0.5
    )
    scored = score(passengers, model_path, "probability")
    scored = checkpoint(
        scored.select("passenger_id", "survived", "probability", "sex", "pclass")
    )
    metrics = evaluate_against_baseline(
        scored, labelled, "survived", "probability", ["sex", "pclass"]
    )
    log.info("Mean squared errors of the survival probability: %s", metrics)
    return scored.drop("sex", "pclass")


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a survival classifier on labelled passengers and score all passengers."""
    passengers = load_table(spark, data_dir, "passengers")
    return predict_survival(passengers, new_folder(spark, "survival-model"))
