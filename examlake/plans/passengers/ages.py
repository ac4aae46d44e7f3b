"""Missing age imputation and a streaming mean age report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from examlake.functions.numbers import non_finite_to_null
from examlake.operators.aggregates import mean_with_total
from examlake.operators.joins import join_lookup
from examlake.sources.merge_table import MergeTable
from examlake.sources.tables import load_table
from examlake.streaming.replay import replay
from examlake.streaming.sinks import stream_to_table
from examlake.workspace import checkpoint_with_metrics, new_folder


def with_imputed_ages(passengers: DataFrame) -> DataFrame:
    """Add ``filled_age`` and its ``age_source``: the given age, segment mean or overall mean."""
    segment_keys = ["sex", "pclass"]
    valid_age = non_finite_to_null(col("age"))
    means = checkpoint_with_metrics(
        passengers.groupBy(*segment_keys).agg(
            avg(valid_age).alias("_mean"), count(valid_age).alias("_n")
        ),
        overall=try_divide(F.sum(col("_mean") * col("_n")), F.sum("_n")),
    )
    age_sources = {
        "given": valid_age,
        "segment": col("_mean"),
        "overall": lit(means.metrics["overall"]),
    }
    source_labels = [
        when(age.isNotNull(), source) for source, age in age_sources.items()
    ]
    return join_lookup(passengers, means, segment_keys).select(
        *passengers.columns,
        coalesce(*age_sources.values()).alias("filled_age"),
        coalesce(*source_labels, lit("none")).alias("age_source"),
    )


def passenger_age_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's age, imputing missing values with the mean for their sex and class."""
    imputed = with_imputed_ages(load_table(spark, data_dir, "passengers"))
    return imputed.select("passenger_id", "filled_age", "age_source")


def _get_latest_stats(rows: DataFrame) -> DataFrame:
    """Return each group's latest stats. Counts only grow, so these have the highest passenger count."""
    latest_stats = F.max(struct("n_passengers", "n_ages", "mean_age")).alias("newest")
    return (
        rows.groupBy("scope", "sex")
        .agg(latest_stats)
        .select("scope", "sex", "newest.*")
    )


def mean_age_report(spark: SparkSession, root: str) -> MergeTable:
    schema = (
        "scope string, sex string, n_passengers bigint, n_ages bigint, mean_age double"
    )
    return MergeTable(spark, f"{root}/report", schema, _get_latest_stats)


def start_mean_ages(
    passengers: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the mean age, by sex and overall, after each micro-batch. State is one sum per sex."""
    means = mean_with_total(
        passengers.withColumn("age", non_finite_to_null(col("age"))), "sex", "age"
    )
    report = means.toDF("scope", "sex", "n_passengers", "n_ages", "mean_age")
    table = mean_age_report(passengers.sparkSession, root)
    return stream_to_table(report, table, f"{root}/progress", every)


def running_mean_age_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the passengers through the mean age stream, with a restart, and return the final report."""
    root = new_folder(spark, "mean-ages")
    passengers = load_table(spark, data_dir, "passengers").select(
        "passenger_id", "sex", "age"
    )
    replay(
        passengers,
        col("passenger_id"),
        f"{root}/inbox",
        lambda rows: start_mean_ages(rows, root),
    )
    return mean_age_report(spark, root).read()
