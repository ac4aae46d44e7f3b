"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and sequence packing.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input schema, regardless of column names. Null text is
treated as empty, a null source is treated as a distinct source, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from examlake.llm import jobs
from examlake.llm.exact_dedup import drop_exact_duplicates
from examlake.llm.mixing import mix_sources
from examlake.llm.near_dedup import drop_near_duplicates
from examlake.llm.quality import filter_by_quality_score
from examlake.sources.tables import load_table
from examlake.workspace import scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality_score(
        docs, jobs.build_quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(docs, jobs.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into sequences and return each segment with its token ids."""
    return jobs.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
