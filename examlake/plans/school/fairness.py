"""Detect differential item functioning (DIF) between men and women of equal ability.

Uses the Mantel-Haenszel procedure (Holland and Thayer, 1988). Answer sheets are stratified by booklet and
raw score as a proxy for ability, so a gap in overall scores does not make every item appear biased.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log,
    try_divide,
    when,
)

from examlake.functions.numbers import square
from examlake.operators.marking import grade, tally_positions
from examlake.plans.school.data import load_candidates
from examlake.plans.school.sheets import BOOKLET_KEYS, unpivot_answer_sheets

# Conversion from log odds to the delta scale of item difficulty, and the minimum delta for a large effect.
_DELTA_PER_LOG_ODDS = -2.35
_LARGE_DELTA_THRESHOLD = 1.5
# The 95th percentile of chi-square with one degree of freedom.
_CHI_SQUARE_CRITICAL_VALUE = 3.841


def _build_contingency_tables(candidates: DataFrame) -> DataFrame:
    """Count ``men``, ``women`` and each group's correct answers per item and raw score."""
    sheets = unpivot_answer_sheets(
        candidates.where(col("tp_sexo").isin("F", "M")), keep=["tp_sexo"]
    )
    scored = grade(sheets.withColumn("given", col("answers"))).selectExpr(
        *BOOKLET_KEYS, "tp_sexo", "n_right AS score", "given AS answers"
    )
    # Sort by score so each batch spans few strata and partial aggregation reduces the shuffle size.
    position_counts = tally_positions(
        scored.sortWithinPartitions("score"), [*BOOKLET_KEYS, "tp_sexo", "score"]
    )

    def sum_for_sex(sex: str, column: str) -> Column:
        return F.sum(when(col("tp_sexo") == sex, col(column)).otherwise(0))

    return (
        position_counts.where("is_item")
        .groupBy(*BOOKLET_KEYS, col("position").alias("item_position"), "score")
        .agg(
            sum_for_sex("M", "n_sheets").alias("men"),
            sum_for_sex("F", "n_sheets").alias("women"),
            sum_for_sex("M", "n_right").alias("men_right"),
            sum_for_sex("F", "n_right").alias("women_right"),
        )
    )


def compute_item_bias_by_sex(candidates: DataFrame) -> DataFrame:
    """Compute each item's odds ratio of a correct answer for men versus women with the same raw score.

    A negative ``delta`` means that the item is harder for women. ``is_flagged`` is true if the effect is
    both large and significant. Statistics are null where there is insufficient data for a comparison.
    """
    men, women, men_correct, women_correct = map(
        col, ("men", "women", "men_right", "women_right")
    )
    n_sheets = men + women
    correct_rate = (men_correct + women_correct) / n_sheets
    odds_ratio = try_divide(
        F.sum(men_correct / n_sheets * (women - women_correct)),
        F.sum(women_correct / n_sheets * (men - men_correct)),
    )
    abs_deviation = F.abs(F.sum(men_correct - men * correct_rate))
    variance = F.sum(
        try_divide(correct_rate * (1 - correct_rate) * men * women, n_sheets - 1)
    )
    chi_square = try_divide(square(greatest(abs_deviation - 0.5, lit(0.0))), variance)
    # A significant item with a null delta has an odds ratio of zero or infinity, the largest possible effect.
    is_large_effect = isnull("delta") | (F.abs("delta") >= _LARGE_DELTA_THRESHOLD)
    return (
        _build_contingency_tables(candidates)
        .groupBy(*BOOKLET_KEYS, "item_position")
        .agg(
            F.sum(men).alias("n_men"),
            F.sum(women).alias("n_women"),
            odds_ratio.alias("odds_ratio"),
            (_DELTA_PER_LOG_ODDS * log(odds_ratio)).alias("delta"),
            chi_square.alias("chi_square"),
        )
        .withColumn(
            "is_flagged",
            is_large_effect
            & (coalesce("chi_square", lit(0.0)) > _CHI_SQUARE_CRITICAL_VALUE),
        )
    )


def item_bias_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every item in every booklet for DIF by sex, flagging items for review."""
    return compute_item_bias_by_sex(load_candidates(spark, data_dir))
