"""Counts and mean scores by geography, school and demographic segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lag,
    lit,
    row_number,
    sqrt,
    var_samp,
    when,
)

from examlake.operators.aggregates import with_group_moments
from examlake.operators.rows import distinct_rows, filter_equals
from examlake.plans.school.data import (
    HOME_STATE,
    INCOME,
    MUNICIPALITY,
    REGISTRATION,
    SCHOOL,
    SCORES,
    STATE,
    TESTED_AREAS,
    YEAR,
    has_all_scores,
    is_valid_score,
    load_editions,
    unpivot_scores,
    valid_score,
)
from examlake.sources.exports import write_csv
from examlake.workspace import checkpoint, new_folder

SEGMENT_COLUMNS = (
    "tp_sexo",
    "tp_cor_raca",
    "tp_dependencia_adm_esc",
    "tp_localizacao_esc",
    INCOME,
    "q025",
)


def compute_segment_means(candidates: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Compute one state's mean scores, overall and by sex, race, school type, income and internet access.

    Exact duplicate rows are counted once.
    """
    residents = filter_equals(candidates, STATE, state)
    deduplicated = distinct_rows(
        residents, keep=[REGISTRATION, YEAR, *SEGMENT_COLUMNS, *SCORES]
    )
    partial_aggregates = (
        unpivot_scores(deduplicated, [YEAR, *SEGMENT_COLUMNS])
        .groupBy(YEAR, "area", *SEGMENT_COLUMNS)
        .agg(count("*").alias("n"), F.sum("score").alias("total"))
    )
    segments = [lit(None).cast("string").alias("all")]
    segments += [col(name).cast("string").alias(name) for name in SEGMENT_COLUMNS]
    return (
        partial_aggregates.unpivot(
            [YEAR, "area", "n", "total"], segments, "dimension", "segment"
        )
        .groupBy(YEAR, "dimension", "segment", "area")
        .agg(
            F.sum("n").alias("n_scores"),
            (F.sum("total") / F.sum("n")).alias("mean_score"),
        )
    )


def state_score_means_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the home state's mean scores by segment, for each edition and area."""
    return compute_segment_means(load_editions(spark, data_dir))


def roll_up_by_geography(candidates: DataFrame) -> DataFrame:
    """Roll up row counts, registration counts and mean scores by municipality, state and edition."""
    rollup_keys = [YEAR, STATE, MUNICIPALITY]
    geo_level = (
        when(grouping(STATE) == 1, "year")
        .when(grouping(MUNICIPALITY) == 1, "state")
        .otherwise("municipality")
    )
    metrics = {
        "n_rows": count("*"),
        "n_registrations": count_distinct(REGISTRATION),
        "mean_math": avg(valid_score("nu_nota_mt")),
        "mean_essay": avg(valid_score("nu_nota_redacao")),
    }
    return (
        candidates.groupingSets(
            [rollup_keys[:1], rollup_keys[:2], rollup_keys], *rollup_keys
        )
        .agg(
            geo_level.alias("geo_level"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .select("geo_level", *rollup_keys, *metrics)
    )


def geography_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registration counts and mean scores for the known editions at three geographic levels."""
    return roll_up_by_geography(load_editions(spark, data_dir))


def tabulate_attendance(candidates: DataFrame) -> DataFrame:
    """Count candidates who attended all four tests, none, or were eliminated, by edition and income band.

    Includes the attendance rate of each band and of the whole edition. Exact duplicate rows are counted once.
    """
    presence_columns = [f"tp_presenca_{area}" for area in TESTED_AREAS]
    presence_codes = array_distinct(array(*presence_columns))
    attendance = (
        when(presence_codes == array(lit(1)), "n_present")
        .when(presence_codes == array(lit(0)), "n_absent")
        .when(array_contains(presence_codes, 2), "n_eliminated")
        .otherwise("n_other")
    )
    categories = ["n_present", "n_absent", "n_eliminated", "n_other"]
    counts_by_income = (
        distinct_rows(candidates, keep=[REGISTRATION, YEAR, INCOME, *presence_columns])
        .withColumn("attendance", attendance)
        .groupBy(YEAR, INCOME)
        .agg(*(count_if(col("attendance") == name).alias(name) for name in categories))
    )
    n_rows = sum(map(col, categories))
    edition_window = Window.partitionBy(YEAR)
    return counts_by_income.withColumns(
        {
            "attendance_rate": col("n_present") / n_rows,
            "year_rate": F.sum("n_present").over(edition_window)
            / F.sum(n_rows).over(edition_window),
        }
    )


def attendance_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attendance by income band for each known edition."""
    return tabulate_attendance(load_editions(spark, data_dir))


def rank_schools(
    candidates: DataFrame, top_n: int = 10, min_candidates: int = 10
) -> DataFrame:
    """Return the top schools per edition and state of residence, ranked by the mean of all five scores.

    Exact duplicate rows are counted once. Spark applies the top-N limit within each task before
    shuffling the schools by state.
    """
    complete_rows = candidates.where(
        has_all_scores() & isnotnull(SCHOOL) & isnotnull(STATE)
    )
    overall_score = sum(map(col, SCORES)) / len(SCORES)
    # Round to six decimals so floating-point summation order cannot break ties between schools.
    rank_window = Window.partitionBy(YEAR, STATE).orderBy(
        F.round("mean_score", 6).desc(), SCHOOL
    )
    return (
        distinct_rows(complete_rows, keep=[REGISTRATION, YEAR, STATE, SCHOOL, *SCORES])
        .groupBy(YEAR, STATE, SCHOOL)
        .agg(count("*").alias("n_candidates"), avg(overall_score).alias("mean_score"))
        .where(col("n_candidates") >= min_candidates)
        .withColumn("school_rank", row_number().over(rank_window))
        .where(col("school_rank") <= top_n)
        .select(YEAR, STATE, "school_rank", SCHOOL, "n_candidates", "mean_score")
    )


def top_schools_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten schools with at least ten candidates, for each state and edition."""
    return rank_schools(load_editions(spark, data_dir))


def compute_school_yearly_change(candidates: DataFrame) -> DataFrame:
    """Compute each school's mean mathematics score and its year-over-year change."""
    school_window = Window.partitionBy(SCHOOL).orderBy(YEAR)
    is_consecutive_year = lag(YEAR).over(school_window) + 1 == col(YEAR)
    return (
        candidates.where(isnotnull(SCHOOL) & is_valid_score("nu_nota_mt"))
        .groupBy(SCHOOL, YEAR)
        .agg(count("*").alias("n_scores"), avg("nu_nota_mt").alias("mean_score"))
        .withColumn(
            "previous_mean",
            when(is_consecutive_year, lag("mean_score").over(school_window)),
        )
        .withColumn("score_change", col("mean_score") - col("previous_mean"))
    )


def school_change_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each school's mean mathematics score between consecutive editions."""
    return compute_school_yearly_change(load_editions(spark, data_dir))


def compute_school_value_added(
    candidates: DataFrame, min_scores: int = 10
) -> DataFrame:
    """Compute each school's mean mathematics residual against peer group means, with its standard error.

    A peer group is all school candidates with the same edition, income band and first parent's education.
    """
    peer_keys = [YEAR, INCOME, "q001"]
    scores = candidates.where(isnotnull(SCHOOL) & is_valid_score("nu_nota_mt"))
    residual = col("nu_nota_mt") - col("group_mean")
    return (
        with_group_moments(
            scores.select(SCHOOL, *peer_keys, "nu_nota_mt"), peer_keys, "nu_nota_mt"
        )
        .groupBy(YEAR, SCHOOL)
        .agg(
            count("*").alias("n_scores"),
            avg("nu_nota_mt").alias("mean_score"),
            avg(residual).alias("value_added"),
            sqrt(var_samp(residual) / count("*")).alias("standard_error"),
        )
        .where(col("n_scores") >= min_scores)
    )


def school_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report school performance adjusted for candidate background, which a ranking by raw means ignores."""
    return compute_school_value_added(load_editions(spark, data_dir))


def publish_suppressed_counts(
    candidates: DataFrame, path: str, min_size: int = 10
) -> DataFrame:
    """Write counts by municipality, sex and race as CSV, suppressing those that could identify individuals.

    A single ``small`` cell could be derived from the total over both sexes, so the next smallest
    cell is also suppressed and marked ``complement``.
    """
    cell_keys = [YEAR, MUNICIPALITY, "tp_sexo", "tp_cor_raca"]
    margin_window = Window.partitionBy(YEAR, MUNICIPALITY, "tp_cor_raca")
    is_small = col("size") < min_size
    is_second_smallest = (
        row_number().over(margin_window.orderBy("size", "tp_sexo")) == 2
    )
    status = (
        when(is_small, "small")
        .when(
            is_second_smallest & (count_if(is_small).over(margin_window) == 1),
            "complement",
        )
        .otherwise("shown")
    )
    published_counts = checkpoint(
        candidates.groupBy(*cell_keys)
        .agg(count_distinct(REGISTRATION).alias("size"))
        .withColumn("status", status)
        .withColumn("n_candidates", when(col("status") == "shown", col("size")))
        .drop("size")
    )
    write_csv(published_counts, path)
    return published_counts


def small_cell_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish candidate counts by municipality, sex and race with small cells suppressed."""
    return publish_suppressed_counts(
        load_editions(spark, data_dir), new_folder(spark, "counts")
    )
