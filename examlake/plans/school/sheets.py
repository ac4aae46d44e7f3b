"""Answer sheet grading, item analysis and detection of suspiciously similar sheets.

A sheet is one candidate row's answers in one area. A booklet is identified by area and answer key. Its
items are the key positions that hold a valid option; any other character marks the position as annulled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from examlake.functions.numbers import logistic
from examlake.operators.marking import (
    ANSWER_OPTIONS,
    grade,
    tally_positions,
    encode_wrong_options,
)
from examlake.operators.overlap import find_overlapping_pairs
from examlake.plans.school.data import (
    REGISTRATION,
    SCHOOL,
    TESTED_AREAS,
    YEAR,
    load_candidates,
    load_editions,
)

BOOKLET_KEYS = ("area", "answer_key")
MIN_SHARED_ERRORS = 18
_BISECTION_STEPS = 40


def unpivot_answer_sheets(
    candidates: DataFrame, keep: Sequence[str] = (REGISTRATION, YEAR)
) -> DataFrame:
    """Unpivot each candidate row by area into the ``keep`` columns, ``area``, ``answer_key`` and ``answers``."""
    stack_args = ", ".join(
        f"'{area}', tx_gabarito_{area}, tx_respostas_{area}" for area in TESTED_AREAS
    )
    stack_expr = (
        f"stack({len(TESTED_AREAS)}, {stack_args}) AS (area, answer_key, answers)"
    )
    return candidates.selectExpr(*keep, stack_expr)


def grade_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items and the correct, blank and incorrect answers on every sheet."""
    return grade(unpivot_answer_sheets(load_candidates(spark, data_dir))).drop(
        "answer_key"
    )


def _tally_item_responses(candidates: DataFrame) -> DataFrame:
    return tally_positions(unpivot_answer_sheets(candidates), BOOKLET_KEYS)


def _covariance(sum_a: Column, sum_b: Column, sum_products: Column) -> Column:
    """Compute the population covariance over a booklet's sheets; exactly zero for constant values."""
    n, a, b, products = (
        value.cast("decimal(18, 0)")
        for value in (col("n_sheets"), sum_a, sum_b, sum_products)
    )
    return (n * products - a * b).cast("double") / (n * n).cast("double")


def compute_item_statistics(candidates: DataFrame) -> DataFrame:
    """Compute each item's proportion correct, item-rest correlation and most frequent distractor."""
    n_right = col("n_right")
    sum_scores_if_right = col("sum_scores_if_right")
    sum_rest = col("sum_scores") - n_right
    sum_squared_rest = col("sum_squared_scores") - 2 * sum_scores_if_right + n_right
    stddev_product = sqrt(
        _covariance(n_right, n_right, n_right)
        * _covariance(sum_rest, sum_rest, sum_squared_rest)
    )
    correlation = try_divide(
        _covariance(n_right, sum_rest, sum_scores_if_right - n_right), stddev_product
    )
    distractor_counts = {option: col(f"n_wrong_{option}") for option in ANSWER_OPTIONS}
    max_count = greatest(*distractor_counts.values(), lit(1))
    top_distractor = coalesce(
        *(
            when(count == max_count, option)
            for option, count in distractor_counts.items()
        )
    )
    return (
        _tally_item_responses(candidates)
        .where("is_item")
        .select(
            *BOOKLET_KEYS,
            col("position").alias("item_position"),
            "n_sheets",
            (n_right / col("n_sheets")).alias("right_rate"),
            correlation.alias("discrimination"),
            top_distractor.alias("top_distractor"),
        )
    )


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difficulty and discrimination of each item in each booklet."""
    return compute_item_statistics(load_candidates(spark, data_dir))


def compute_booklet_reliability(candidates: DataFrame) -> DataFrame:
    """Compute each booklet's internal consistency using Kuder-Richardson formula 20 (KR-20)."""
    n_right = col("n_right")
    sum_scores = col("sum_scores")
    n_items = count_if("is_item")
    sum_item_variances = F.sum(_covariance(n_right, n_right, n_right))
    score_variance = F.max(
        _covariance(sum_scores, sum_scores, col("sum_squared_scores"))
    )
    consistency = 1 - try_divide(sum_item_variances, score_variance)
    return (
        _tally_item_responses(candidates)
        .groupBy(*BOOKLET_KEYS, "n_sheets")
        .agg(
            n_items.cast("int").alias("n_items"),
            F.max(sum_scores / col("n_sheets")).alias("mean_right"),
            when(n_items > 1, n_items / (n_items - 1) * consistency).alias(
                "reliability"
            ),
        )
    )


def booklet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the internal consistency reliability of each booklet."""
    return compute_booklet_reliability(load_candidates(spark, data_dir))


def _estimate_rasch_ability(difficulties: Column, n_right: Column) -> Column:
    """Use bisection to find the ability whose expected raw score is ``n_right``.

    The search is bounded by the solutions for booklets with all items at the minimum or maximum difficulty.
    """
    log_odds = log(n_right / (size(difficulties) - n_right))
    min_difficulty = array_min(difficulties)
    max_difficulty = array_max(difficulties)

    def refine_estimate(ability: Column, step: Column) -> Column:
        expected_score = aggregate(
            difficulties, lit(0.0), lambda acc, d: acc + logistic(ability - d)
        )
        return ability + signum(n_right - expected_score) * (
            max_difficulty - min_difficulty
        ) / F.pow(2.0, step + 1)

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return aggregate(
        steps, (min_difficulty + max_difficulty) / 2 + log_odds, refine_estimate
    )


def build_ability_scale(candidates: DataFrame) -> DataFrame:
    """Map each booklet's observed raw scores to ability estimates, adjusting for item difficulty."""
    n_right = col("n_right")
    difficulty = log((col("n_sheets") - n_right + 0.5) / (n_right + 0.5))
    score_frequency = struct(
        col("position").alias("n_right"), col("n_scoring_this").alias("n_sheets")
    )
    is_finite = (n_right > 0) & (n_right < size("difficulties"))
    return (
        _tally_item_responses(candidates)
        .groupBy(*BOOKLET_KEYS)
        .agg(
            sort_array(collect_list(when(col("is_item"), difficulty))).alias(
                "difficulties"
            ),
            collect_list(when(col("n_scoring_this") > 0, score_frequency)).alias(
                "reached"
            ),
        )
        .select(*BOOKLET_KEYS, "difficulties", inline("reached"))
        .withColumn(
            "ability",
            when(is_finite, _estimate_rasch_ability(col("difficulties"), n_right)),
        )
        .drop("difficulties")
    )


def raw_score_to_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conversion table from raw score to Rasch ability for each booklet."""
    return build_ability_scale(load_candidates(spark, data_dir))


def find_similar_sheets(
    candidates: DataFrame, min_shared: int = MIN_SHARED_ERRORS
) -> DataFrame:
    """Find same-school candidate pairs with at least ``min_shared`` identical wrong answers in mathematics."""
    sheets = candidates.where(isnotnull(SCHOOL)).withColumnsRenamed(
        {"tx_gabarito_mt": "answer_key", "tx_respostas_mt": "answers"}
    )
    blocking_keys = [YEAR, SCHOOL, "answer_key"]
    wrong_answers = encode_wrong_options(sheets)
    return (
        find_overlapping_pairs(
            wrong_answers,
            blocking_keys,
            REGISTRATION,
            "errors",
            min_shared,
            n_alternatives=len(ANSWER_OPTIONS),
        )
        .groupBy(
            YEAR,
            SCHOOL,
            col("owner_a").alias("registration_a"),
            col("owner_b").alias("registration_b"),
        )
        .agg(F.max("overlap").alias("shared_errors"))
    )


def similar_answer_sheets(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED_ERRORS
) -> DataFrame:
    """Report candidate pairs who share enough wrong answers to suggest possible copying."""
    return find_similar_sheets(load_editions(spark, data_dir), min_shared)
