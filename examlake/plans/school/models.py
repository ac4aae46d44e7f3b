"""School exam models: absence prediction, score clustering and item response theory (IRT) scoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    split,
    transform,
    when,
)

from examlake.models.classifier import (
    evaluate_against_baseline,
    score,
    train_classifier,
)
from examlake.models.clusters import fit_kmeans, nearest_centre_index
from examlake.models.item_response import Calibration, calibrate
from examlake.operators.marking import ANSWER_OPTIONS, response_patterns
from examlake.plans.school.data import (
    INCOME,
    QUESTIONS,
    REGISTRATION,
    SCORES,
    STATE,
    TESTED_AREAS,
    YEAR,
    has_all_scores,
    load_candidates,
    valid_score,
)
from examlake.plans.school.sheets import BOOKLET_KEYS, unpivot_answer_sheets
from examlake.sources.lake import write_and_read_zone, write_zone
from examlake.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)

# All predictors are known at registration. Age is bucketed by year from 15 to 21 and by decade above that.
ABSENCE_PREDICTORS = (
    "CASE WHEN nu_idade BETWEEN 10 AND 21 THEN greatest(nu_idade, 15) "
    "WHEN nu_idade BETWEEN 22 AND 100 THEN least(nu_idade div 10, 5) * 10 + 5 END",
    "tp_sexo",
    "tp_st_conclusao",
    "tp_dependencia_adm_esc",
    STATE,
    *QUESTIONS,
    f"struct(tp_st_conclusao, {INCOME})",
)

# The published score at ability 0, and the score points per unit of ability.
SCALE_MEAN, SCALE_DEVIATION = 500, 100


def predict_absence(
    candidates: DataFrame,
    model_path: str,
    training_years: Sequence[int] = (2017, 2018),
    prediction_year: int = 2019,
) -> DataFrame:
    """Train and save a mathematics absence classifier, then predict each row's risk in ``prediction_year``."""
    attendance = col("tp_presenca_mt")
    labelled = candidates.withColumn(
        "absent", when(attendance == 0, 1).when(attendance == 1, 0)
    )
    training = labelled.where(col(YEAR).isin(*training_years) & isnotnull("absent"))
    train_classifier(training, "absent", ABSENCE_PREDICTORS, model_path)
    predictions = score(
        labelled.where(col(YEAR) == prediction_year), model_path, "risk"
    )
    baseline_columns = ["tp_st_conclusao", INCOME]
    predictions = checkpoint(
        predictions.select(REGISTRATION, "absent", "risk", *baseline_columns)
    )
    errors = evaluate_against_baseline(
        predictions, training, "absent", "risk", baseline_columns
    )
    log.info(
        "Mean squared errors of the absence risk in %d: %s", prediction_year, errors
    )
    return predictions.drop(*baseline_columns)


def absence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an absence model on earlier exam years and score the latest year."""
    return predict_absence(
        load_candidates(spark, data_dir), new_folder(spark, "absence-model")
    )


def cluster_profiles(
    candidates: DataFrame, root: str, n_clusters: int = 5
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each row with five valid scores; 0 is the lowest-scoring cluster.

    Cluster centres and sizes are written to ``<root>/centres``.
    """
    scores = write_and_read_zone(
        candidates.where(has_all_scores()).select(REGISTRATION, *SCORES),
        f"{root}/scores",
    )
    centres = fit_kmeans(scores, SCORES, n_clusters)
    clustered = scores.withColumn("cluster_id", nearest_centre_index(SCORES, centres))
    summary = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_rows"), *(avg(column).alias(column) for column in SCORES)
    )
    write_zone(summary, f"{root}/centres")
    return clustered


def score_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the candidates into five performance profiles by their five scores."""
    return cluster_profiles(
        load_candidates(spark, data_dir), new_folder(spark, "profiles")
    )


def calibrate_items(candidates: DataFrame) -> Calibration:
    """Calibrate each booklet and link it to the published score scale, which is shared across exam years."""
    published_score = coalesce(
        *(
            when(col("area") == area, valid_score(f"nu_nota_{area}"))
            for area in TESTED_AREAS
        )
    )
    sheets = unpivot_answer_sheets(candidates, [REGISTRATION, YEAR, *SCORES])
    sheets = sheets.withColumn(
        "published", (published_score - SCALE_MEAN) / SCALE_DEVIATION
    ).drop(*SCORES)
    return calibrate(response_patterns(sheets), BOOKLET_KEYS, "pattern").linked_to(
        "published"
    )


def extract_item_parameters(calibration: Calibration) -> DataFrame:
    """Return each item's calibrated parameters and its 1-based position in the answer key."""
    positions = array_compact(
        transform(
            split("answer_key", ""),
            lambda key, i: when(key.isin(*ANSWER_OPTIONS), i + 1),
        )
    )
    return calibration.items().select(
        *BOOKLET_KEYS,
        get(positions, "item_no").alias("item_position"),
        "difficulty",
        "discrimination",
        "guessing",
    )


def rescore(candidates: DataFrame, items_path: str) -> DataFrame:
    """Calibrate and save the item parameters, then score each answer sheet from its response pattern."""
    calibration = calibrate_items(candidates)
    write_zone(extract_item_parameters(calibration), items_path)
    return calibration.abilities().select(
        REGISTRATION,
        YEAR,
        *BOOKLET_KEYS,
        "ability",
        "ability_error",
        (SCALE_MEAN + SCALE_DEVIATION * col("ability")).alias("scaled_score"),
    )


def item_response_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every answer sheet on a common scale using a three-parameter IRT model."""
    return rescore(load_candidates(spark, data_dir), new_folder(spark, "items"))


def item_response_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's difficulty, discrimination and guessing parameters from all answer sheets."""
    return extract_item_parameters(calibrate_items(load_candidates(spark, data_dir)))
