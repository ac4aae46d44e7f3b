"""Apply new deliveries and appeal decisions to published data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from examlake.operators.ordering import running_totals
from examlake.plans.school.data import (
    AREAS,
    FIELDS,
    REGISTRATION,
    STATE,
    YEAR,
    get_max_scores,
    load_candidates,
    load_exam_files,
    valid_score,
    filter_known_years,
)
from examlake.sources.delimited import FileTable
from examlake.sources.lake import write_and_read_zone
from examlake.sources.merge_table import MergeTable
from examlake.sources.tables import load_table
from examlake.workspace import new_folder


class RegistrationTable:
    """One current row per registration. The latest delivered line takes precedence over the initial load.

    Each row tracks its source line, so merges are idempotent and an out-of-order delivery never
    overwrites newer data.
    """

    _VALUES = (YEAR, "nu_idade", STATE)
    # The version struct's fields are ordered by precedence, so the maximum is the current version.
    _SCHEMA = (
        f"{REGISTRATION} bigint, is_initial boolean, version struct<landed_at: timestamp_ntz, "
        f"file_id: bigint, line_no: bigint, {YEAR}: int, nu_idade: int, {STATE}: string>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, self._SCHEMA, self._combine)

    def initialise(self, candidates: DataFrame) -> None:
        null_lineage = dict.fromkeys(("landed_at", "file_id", "line_no"), lit(None))
        self._merge(candidates.withColumns(null_lineage), is_initial=True)

    def merge(self, files: FileTable) -> None:
        fields = [
            field for field in FIELDS if field.name in (REGISTRATION, *self._VALUES)
        ]
        self._merge(
            files.read(fields, keep=["landed_at", "file_id", "line_no"]),
            is_initial=False,
        )

    def read(self) -> DataFrame:
        outcome = (
            when(isnull("file_id"), "kept")
            .when(col("is_initial"), "updated")
            .otherwise("inserted")
        )
        registrations = self._table.read().select(
            REGISTRATION, "is_initial", "version.*"
        )
        return registrations.select(
            REGISTRATION, *self._VALUES, outcome.alias("outcome"), "file_id"
        )

    def _merge(self, df: DataFrame, is_initial: bool) -> None:
        version = struct("landed_at", "file_id", "line_no", *self._VALUES)
        valid_rows = filter_known_years(df).where(isnotnull(REGISTRATION))
        self._table.merge(
            valid_rows.select(
                REGISTRATION,
                lit(is_initial).alias("is_initial"),
                version.alias("version"),
            )
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(REGISTRATION).agg(
            bool_or("is_initial").alias("is_initial"), F.max("version").alias("version")
        )


def merge_delivered_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered records into the registration table and return each row with its merge outcome."""
    table = RegistrationTable(spark, new_folder(spark, "register"))
    table.initialise(load_candidates(spark, data_dir))
    table.merge(load_exam_files(spark, data_dir))
    return table.read()


def _revised_score() -> Column:
    return when(col("kind") == "set", valid_score("nu_nota"))


def _is_decision() -> Column:
    """Check whether a revision withdraws a score or sets a valid one."""
    return (col("kind") == "void") | _revised_score().isNotNull()


class ScoreTable:
    """The published score per registration and area, with the latest appeal decision applied.

    A withdrawn score is stored as a tombstone, so a late-arriving older decision cannot
    restore it.
    """

    _SCHEMA = (
        f"{REGISTRATION} bigint, area string, original_score double, "
        "decision struct<revised_at: timestamp_ntz, revision_id: bigint, score: double>"
    )
    _REVISIONS = (
        f"revision_id bigint, {REGISTRATION} bigint, area string, kind string, nu_nota double, "
        "revised_at timestamp_ntz, received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._scores = MergeTable(spark, f"{path}/scores", self._SCHEMA, self._combine)
        self.set_aside = MergeTable(
            spark, f"{path}/set_aside", self._REVISIONS, DataFrame.distinct
        )

    def initialise(self, candidates: DataFrame) -> None:
        """Seed the table with each registration's highest valid score per area."""
        scores = get_max_scores(candidates, [REGISTRATION]).withColumn(
            "decision", lit(None)
        )
        self._scores.merge(scores.withColumnRenamed("score", "original_score"))

    def merge(self, revisions: DataFrame) -> None:
        """Apply decisions as updates, inserts and deletes; quarantine invalid revisions in ``set_aside``."""
        is_valid = _is_decision() & col("area").isin(*AREAS)
        self.set_aside.merge(revisions.where(~is_valid))
        decision = struct("revised_at", "revision_id", _revised_score().alias("score"))
        self._scores.merge(
            revisions.where(is_valid).select(
                REGISTRATION,
                "area",
                lit(None).alias("original_score"),
                decision.alias("decision"),
            )
        )

    def read(self) -> DataFrame:
        return (
            self._scores.read()
            .selectExpr(
                REGISTRATION,
                "area",
                "if(decision IS NULL, original_score, decision.score) AS score",
                "original_score",
                "decision.revision_id",
            )
            .where("score IS NOT NULL")
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy(REGISTRATION, "area").agg(
            F.max("original_score").alias("original_score"),
            F.max("decision").alias("decision"),
        )


def apply_score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the candidates' scores, merge the appeal decisions, and return the resulting table."""
    table = ScoreTable(spark, new_folder(spark, "scores"))
    table.initialise(load_candidates(spark, data_dir))
    table.merge(load_table(spark, data_dir, "score_revisions"))
    return table.read()


def summarise_appeals(candidates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the score count and mean change per area and ``outcome`` of the latest decision."""
    latest_decisions = (
        revisions.where(_is_decision() & col("area").isin(*AREAS))
        .groupBy(REGISTRATION, "area")
        .agg(
            max_by(_revised_score(), struct("revised_at", "revision_id")).alias("final")
        )
    )
    change = col("final") - col("score")
    outcome = (
        when(isnull("final"), "withdrawn")
        .when(isnull("score"), "granted")
        .when(change > 0, "raised")
        .when(change < 0, "lowered")
        .otherwise("confirmed")
    )
    return (
        latest_decisions.join(
            get_max_scores(candidates, [REGISTRATION]), [REGISTRATION, "area"], "left"
        )
        .groupBy("area", outcome.alias("outcome"))
        .agg(count("*").alias("n_scores"), avg(change).alias("mean_change"))
    )


def appeal_outcomes_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many scores per area were raised, lowered, confirmed, granted or withdrawn on appeal."""
    revisions = load_table(spark, data_dir, "score_revisions")
    return summarise_appeals(load_candidates(spark, data_dir), revisions)


def build_validity_intervals(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per score, with each numbered version valid until the next decision."""
    keys = [REGISTRATION, "area"]
    decisions = (
        revisions.where(_is_decision())
        .groupBy(*keys, "revised_at")
        .agg(
            F.max("revision_id").alias("revision_id"),
            max_by(_revised_score(), "revision_id").alias("score"),
        )
    )
    return running_totals(decisions, keys, "revised_at", lit(1)).select(
        *keys,
        (col("before") + 1).cast("int").alias("version"),
        "revision_id",
        "score",
        col("revised_at").alias("valid_from"),
        col("following").alias("valid_to"),
    )


def score_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all revised scores for point-in-time lookups."""
    history = build_validity_intervals(load_table(spark, data_dir, "score_revisions"))
    return write_and_read_zone(history, new_folder(spark, "score-history"))


def get_score_snapshot(
    candidates: DataFrame, history: DataFrame, as_of: str
) -> DataFrame:
    """Return all scores with the decisions in ``history`` applied up to ``as_of``, a UTC date or timestamp.

    A decision is effective from its ``valid_from``, inclusive. Each side of the join has one row per
    registration and area, regardless of how often a score was appealed.
    """
    as_of_ts = lit(as_of).cast("timestamp_ntz")
    is_effective = (col("valid_from") <= as_of_ts) & (
        isnull("valid_to") | (col("valid_to") > as_of_ts)
    )
    effective_decisions = history.where(is_effective & col("area").isin(*AREAS))
    score = when(isnull("revision_id"), col("original_score")).otherwise(col("score"))
    return (
        get_max_scores(candidates, [REGISTRATION])
        .withColumnRenamed("score", "original_score")
        .join(effective_decisions, [REGISTRATION, "area"], "full")
        .select(
            REGISTRATION, "area", score.alias("score"), "original_score", "revision_id"
        )
        .where("score IS NOT NULL")
    )


def scores_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2020-02-15"
) -> DataFrame:
    """Return a point-in-time snapshot of the score table, to reproduce decisions based on it."""
    history = build_validity_intervals(load_table(spark, data_dir, "score_revisions"))
    return get_score_snapshot(load_candidates(spark, data_dir), history, as_of)
