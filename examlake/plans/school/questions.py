"""Question analysis across booklets and editions: difficulty, order effects and test equating.

An edition's booklets contain the same questions in different orders, and a few anchor questions are
repeated in the next edition. ``booklet_questions`` maps booklet positions to questions. An answer sheet
belongs to the edition of its booklet, regardless of the year on its own row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    median,
    split,
    sqrt,
    stddev_pop,
    struct,
    substring,
    transform,
    try_add,
    try_divide,
    when,
)

from examlake.operators.joins import join_lookup
from examlake.operators.marking import ANSWER_OPTIONS, grade, tally_positions
from examlake.plans.school.data import YEAR, load_candidates
from examlake.plans.school.sheets import BOOKLET_KEYS, unpivot_answer_sheets
from examlake.sources.tables import load_table

ITEM_KEYS = [*BOOKLET_KEYS, "item_position"]
EDITION_KEYS = ["area", YEAR]
QUESTION_KEYS = [*EDITION_KEYS, "question_id"]
ANNULLED = "X"
# Drift is flagged when it reaches both thresholds: one in log odds, the other in standard errors.
LARGE_DRIFT_THRESHOLD = 0.3
DRIFT_Z_THRESHOLD = 3


def resolve_latest_entries(entries: DataFrame) -> DataFrame:
    """Resolve each item's question from its latest entry, and its edition from its booklet's latest entry."""
    latest = entries.groupBy(*ITEM_KEYS).agg(
        F.max(struct("entry_id", YEAR, "question_id")).alias("entry")
    )
    position = col("item_position")
    return (
        latest.select(*ITEM_KEYS, "entry.*")
        .withColumn(
            YEAR, max_by(YEAR, "entry_id").over(Window.partitionBy(*BOOKLET_KEYS))
        )
        .where(
            (position > 0)
            & substring("answer_key", position, lit(1)).isin(*ANSWER_OPTIONS)
        )
        .drop("entry_id")
    )


def current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question and edition of every listed position that is not annulled."""
    return resolve_latest_entries(
        load_table(spark, data_dir, "booklet_questions")
    ).select(*ITEM_KEYS, "question_id", YEAR)


def compute_question_statistics(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each question's proportion correct per edition, and its variation between booklets.

    A ``chi_square`` far above ``n_items - 1`` suggests a misprint or a wrong key in one booklet. An item
    without an entry is treated as a separate question with null id and edition, identified by ``unlisted_item``.
    """
    unlisted_item = when(
        isnull("question_id"), concat_ws(":", "answer_key", "item_position")
    )
    item_rate = col("n_right") / col("n_sheets")
    pooled_rate = F.sum("n_right") / F.sum("n_sheets")
    between_sum_squares = (
        F.sum(col("n_right") * item_rate) - F.sum("n_right") * pooled_rate
    )
    return (
        _join_item_tallies(candidates, entries)
        .groupBy(*QUESTION_KEYS, unlisted_item.alias("unlisted_item"))
        .agg(
            count("*").alias("n_items"),
            F.sum("n_sheets").alias("n_answers"),
            pooled_rate.alias("right_rate"),
            F.min(item_rate).alias("lowest_rate"),
            F.max(item_rate).alias("highest_rate"),
            try_divide(between_sum_squares, pooled_rate * (1 - pooled_rate)).alias(
                "chi_square"
            ),
        )
    )


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each question's overall difficulty and its consistency across booklets."""
    return compute_question_statistics(*_load(spark, data_dir))


def measure_order_effect(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Estimate the change in proportion correct when a question moves one position later, per area and edition.

    Uses least squares with a fixed effect per question, so a booklet that simply ends with its
    hardest questions shows no effect. Questions whose position never varies are uninformative and excluded.
    """
    position = col("item_position").cast("double")
    n_answers = F.sum("n_sheets")
    pooled_rate = F.sum("n_right") / n_answers
    sum_positions = F.sum(position * col("n_sheets"))
    position_sum_squares = (
        F.sum(position**2 * col("n_sheets")) - sum_positions**2 / n_answers
    )
    return (
        _join_item_tallies(candidates, entries, "inner")
        .groupBy(*QUESTION_KEYS)
        .agg(
            (F.min(position) < F.max(position)).alias("moves"),
            (F.sum(position * col("n_right")) - sum_positions * pooled_rate).alias(
                "covariation"
            ),
            position_sum_squares.alias("spread"),
            (position_sum_squares * pooled_rate * (1 - pooled_rate)).alias("noise"),
        )
        .where("moves")
        .groupBy(*EDITION_KEYS)
        .agg(
            count("*").alias("n_questions"),
            (F.sum("covariation") / F.sum("spread")).alias("change_per_place"),
            (sqrt(F.sum("noise")) / F.sum("spread")).alias("standard_error"),
        )
    )


def question_order_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report question order effects, which can indicate candidate fatigue or time pressure."""
    return measure_order_effect(*_load(spark, data_dir))


def find_drifting_anchors(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each anchor question's ``change`` in log odds of a correct answer since the previous edition.

    Higher candidate ability raises all anchors equally, so ``drift`` is the change minus the median change.
    A continuity correction of 0.5 is added to the correct and incorrect counts to keep the log odds finite.
    """
    n_right = F.sum("n_right") + 0.5
    n_wrong = F.sum("n_sheets") - F.sum("n_right") + 0.5
    question_log_odds = (
        _join_item_tallies(candidates, entries, "inner")
        .groupBy(*QUESTION_KEYS)
        .agg(
            log(n_right / n_wrong).alias("log_odds"),
            (1 / n_right + 1 / n_wrong).alias("variance"),
        )
    )
    old_log_odds, new_log_odds = _aggregate_link_sides(F.max, "log_odds")
    flag_threshold = greatest(
        lit(LARGE_DRIFT_THRESHOLD), DRIFT_Z_THRESHOLD * col("standard_error")
    )
    return (
        _explode_edition_links(question_log_odds)
        .groupBy(*QUESTION_KEYS)
        .agg(
            (new_log_odds - old_log_odds).alias("change"),
            sqrt(F.sum("variance")).alias("standard_error"),
        )
        .where(isnotnull("change"))
        .withColumn(
            "drift",
            col("change") - median("change").over(Window.partitionBy(*EDITION_KEYS)),
        )
        .withColumn("is_flagged", F.abs("drift") >= flag_threshold)
    )


def anchor_question_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anchor questions whose difficulty drifted relative to the others, for example after a leak."""
    return find_drifting_anchors(*_load(spark, data_dir))


def equate_editions(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute the ``slope`` and ``intercept`` mapping raw scores to the prior year's scale, per area and edition.

    Uses chained linear equating: from the new test to the anchors among this year's candidates, and
    from the anchors to the old test among last year's. ``equated_mean`` thus differs from ``previous_mean``
    by candidate ability, and from ``mean_right`` by test difficulty. Editions without anchors or sheets
    in both years are omitted, and coefficients are null where they would divide by a zero standard deviation.
    """
    sheets = join_lookup(
        unpivot_answer_sheets(candidates, keep=()),
        _build_anchor_keys(resolve_latest_entries(entries)),
        BOOKLET_KEYS,
        "inner",
    )
    anchor_sheets = grade(sheets.withColumn("given", col("answers"))).selectExpr(
        *EDITION_KEYS,
        "is_later",
        "n_right AS score",
        "anchor_key AS answer_key",
        "given AS answers"
    )
    old_mean, new_mean = _aggregate_link_sides(avg, "score")
    old_stddev, new_stddev = _aggregate_link_sides(stddev_pop, "score")
    old_anchor_mean, new_anchor_mean = _aggregate_link_sides(avg, "n_right")
    old_anchor_stddev, new_anchor_stddev = _aggregate_link_sides(stddev_pop, "n_right")
    anchor_to_old_slope = try_divide(old_stddev, old_anchor_stddev)
    slope = anchor_to_old_slope * try_divide(new_anchor_stddev, new_stddev)
    equated_mean = old_mean + anchor_to_old_slope * (new_anchor_mean - old_anchor_mean)
    return (
        grade(anchor_sheets)
        .groupBy(*EDITION_KEYS)
        .agg(
            F.max("n_items").alias("n_anchors"),
            old_mean.alias("previous_mean"),
            new_mean.alias("mean_right"),
            equated_mean.alias("equated_mean"),
            slope.alias("slope"),
            (equated_mean - slope * new_mean).alias("intercept"),
        )
        .dropna(subset=["previous_mean", "mean_right"])
    )


def edition_equating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate test difficulty from candidate ability using only answer sheets, not published scores."""
    return equate_editions(*_load(spark, data_dir))


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_candidates(spark, data_dir), load_table(
        spark, data_dir, "booklet_questions"
    )


def _join_item_tallies(
    candidates: DataFrame, entries: DataFrame, how: str = "left"
) -> DataFrame:
    """Join response counts to the latest entries, aggregating first so both sides have one row per item."""
    tallies = tally_positions(unpivot_answer_sheets(candidates), BOOKLET_KEYS).where(
        "is_item"
    )
    counts = tallies.select(
        *BOOKLET_KEYS, col("position").alias("item_position"), "n_sheets", "n_right"
    )
    return counts.join(resolve_latest_entries(entries), ITEM_KEYS, how)


def _explode_edition_links(df: DataFrame) -> DataFrame:
    """Emit each row twice: under its own edition (``is_later`` true) and under the next (``is_later`` false)."""
    exploded = df.withColumn("is_later", explode(lit([True, False])))
    return exploded.withColumn(YEAR, try_add(YEAR, (~col("is_later")).cast("int")))


def _aggregate_link_sides(
    agg_func: Callable[[Column], Column], column: str
) -> list[Column]:
    """Apply ``agg_func`` separately to the earlier and the later edition of a link, in that order."""
    return [
        agg_func(when(col("is_later") == is_later, col(column)))
        for is_later in (False, True)
    ]


def _build_anchor_keys(items: DataFrame) -> DataFrame:
    """Build an answer key per booklet and edition link, with all non-anchor positions annulled.

    Only questions that appear exactly once in every booklet of both editions are used, so that all
    sheets are scored on the same anchors.
    """
    linked_items = _explode_edition_links(items)
    n_booklets = count_distinct("answer_key").alias("n_booklets")
    anchors = (
        linked_items.groupBy(*QUESTION_KEYS)
        .agg(
            n_booklets,
            count("*").alias("n_items"),
            (F.min("is_later") < F.max("is_later")).alias("in_both"),
        )
        .where("in_both AND n_items = n_booklets")
        .join(
            linked_items.groupBy(*EDITION_KEYS).agg(n_booklets),
            [*EDITION_KEYS, "n_booklets"],
            "left_semi",
        )
    )
    masked_options = transform(
        split("answer_key", ""),
        lambda option, index: when(
            array_contains("positions", index + 1), option
        ).otherwise(ANNULLED),
    )
    return (
        linked_items.join(anchors, QUESTION_KEYS, "left_semi")
        .groupBy(*BOOKLET_KEYS, YEAR, "is_later")
        .agg(collect_list("item_position").alias("positions"))
        .withColumn("anchor_key", array_join(masked_options, ""))
        .drop("positions")
    )
