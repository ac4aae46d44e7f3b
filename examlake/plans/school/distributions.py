"""Score distribution statistics: ranks, quantiles, variance and correlation."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from examlake.operators.aggregates import has_multiple_values, with_group_moments
from examlake.operators.ordering import exact_quantiles, with_ranks
from examlake.plans.school.data import (
    AREAS,
    INCOME,
    MUNICIPALITY,
    REGISTRATION,
    SCHOOL,
    STATE,
    YEAR,
    get_max_scores,
    is_valid_score,
    load_editions,
    unpivot_scores,
)
from examlake.workspace import scratch_table

QUARTILES = {"min_score": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_score": 1}
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_SKETCH_ACCURACY = 1000


def rank_nationally(candidates: DataFrame) -> DataFrame:
    """Compute each registration's exact rank and percentile per year and area, using its highest score."""
    scores = scratch_table(get_max_scores(candidates, [YEAR, REGISTRATION]))
    return with_ranks(scores, [YEAR, "area"], "score").select(
        YEAR,
        "area",
        REGISTRATION,
        "score",
        col("rank").alias("national_rank"),
        "percentile",
    )


def national_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's national rank and percentile per exam year and area."""
    return rank_nationally(load_editions(spark, data_dir))


def compute_quartiles_by_income(candidates: DataFrame) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum per exam year, income band and area."""
    scores = unpivot_scores(candidates, [YEAR, INCOME])
    quartiles = exact_quantiles(scores, [YEAR, INCOME, "area"], "score", QUARTILES)
    return quartiles.withColumnRenamed("n_values", "n_scores")


def score_quartiles_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score quartiles by income band for all known exam years."""
    return compute_quartiles_by_income(load_editions(spark, data_dir))


def estimate_percentiles(candidates: DataFrame) -> DataFrame:
    """Estimate percentiles per exam year, state and area in one pass using mergeable sketches."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    return (
        unpivot_scores(candidates, [YEAR, STATE])
        .groupBy(YEAR, STATE, "area")
        .agg(
            lit(list(PERCENTILES)).alias("pct"),
            count("*").alias("n_scores"),
            percentile_approx("score", probabilities, _SKETCH_ACCURACY).alias(
                "approx_score"
            ),
        )
        .select(
            YEAR, STATE, "area", "n_scores", inline(arrays_zip("pct", "approx_score"))
        )
        .select(YEAR, STATE, "area", "pct", "n_scores", "approx_score")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six approximate score percentiles per state, exam year and area."""
    return estimate_percentiles(load_editions(spark, data_dir))


def standardise_within_municipality(candidates: DataFrame) -> DataFrame:
    """Compute centred mathematics scores and z-scores within each municipality and exam year."""
    scores = candidates.where(is_valid_score("nu_nota_mt")).select(
        REGISTRATION, YEAR, MUNICIPALITY, "nu_nota_mt"
    )
    centred = col("nu_nota_mt") - col("group_mean")
    return with_group_moments(scores, [YEAR, MUNICIPALITY], "nu_nota_mt").select(
        *scores.columns,
        centred.alias("centred"),
        try_divide(centred, "group_deviation").alias("z_score"),
    )


def center_scores_within_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's mathematics score standardised within their municipality and exam year."""
    return standardise_within_municipality(load_editions(spark, data_dir))


def correlate_areas(candidates: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per exam year and area pair, over rows where both scores are valid."""

    def build_score_pair(area_a: str, area_b: str):
        column_a = f"nu_nota_{area_a}"
        column_b = f"nu_nota_{area_b}"
        scores = when(
            is_valid_score(column_a) & is_valid_score(column_b),
            array(column_a, column_b),
        )
        return struct(lit(area_a), lit(area_b), scores)

    pairs = array(
        *(build_score_pair(*areas) for areas in combinations(sorted(AREAS), 2))
    )
    a, b = col("scores")[0], col("scores")[1]
    # Spark's built-in corr fails on a constant column in ANSI mode.
    pearson = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    clamped = greatest(lit(-1.0), least(lit(1.0), pearson))
    return (
        candidates.select(YEAR, inline(pairs).alias("area_a", "area_b", "scores"))
        .groupBy(YEAR, "area_a", "area_b")
        .agg(
            count(a).alias("n_pairs"),
            when(has_multiple_values(a) & has_multiple_values(b), clamped).alias(
                "correlation"
            ),
        )
    )


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the five scores for each known exam year."""
    return correlate_areas(load_editions(spark, data_dir))


def decompose_variance(candidates: DataFrame) -> DataFrame:
    """Split mathematics score variance into between- and within-school components per state and year."""
    score_column = "nu_nota_mt"
    variances = (
        candidates.where(isnotnull(SCHOOL) & is_valid_score(score_column))
        .groupingSets([[YEAR, STATE], [YEAR, STATE, SCHOOL]], YEAR, STATE, SCHOOL)
        .agg(
            count("*").alias("n"),
            when(has_multiple_values(score_column), var_pop(score_column))
            .otherwise(0.0)
            .alias("variance"),
        )
    )
    is_school_level = isnotnull(SCHOOL)
    total_var = F.max(when(~is_school_level, col("variance")))
    within_var = F.sum(when(is_school_level, col("n") * col("variance"))) / F.max("n")
    between_var = when(
        count(SCHOOL) > 1, greatest(total_var - within_var, lit(0.0))
    ).otherwise(0.0)
    return variances.groupBy(YEAR, STATE).agg(
        F.max("n").alias("n_scores"),
        count(SCHOOL).alias("n_schools"),
        between_var.alias("between_variance"),
        within_var.alias("within_variance"),
        try_divide(between_var, total_var).alias("between_share"),
    )


def between_school_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the between-school share of mathematics score variance per state and exam year."""
    return decompose_variance(load_editions(spark, data_dir))
