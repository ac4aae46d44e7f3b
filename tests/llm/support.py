"""Edge-case test documents and helpers for comparing results with SQL over the corpus tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, get_physical_plan

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row text_key hash count kept score size copies place node label _salt _right_source a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share almost no n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 11))) for _ in range(n_words)
    )


# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "one ",
    "12 345 !!!",
    "a\x00b ￿ 😀 é é ΟΔΟΣ İ 漢字かな",
    "<|endoftext|> It's </s>",
    "x" * 100_000,
    "la " * 50_000,
    generate_text(1, 30_000),
    generate_text(2, 60),
    generate_text(2, 60),
]
EDGE_CASE_ROWS = [
    (n, text, ("en", "fr", None)[n % 3], ("a", "É", None, "")[n % 4])
    for n, text in enumerate(EDGE_CASE_TEXTS)
]
# Adds a fully duplicated row, one ID with two different texts, and rows with null IDs.
ROWS_WITH_INVALID_KEYS = [
    *EDGE_CASE_ROWS,
    *[(50, generate_text(3, 40), "en", "a")] * 2,
    (50, generate_text(4, 40), "en", "a"),
    (None, generate_text(2, 60), "en", "a"),
    *[(None, generate_text(5, 40), None, None)] * 2,
]


def build_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to catch name collisions. Rows may omit trailing columns."""
    df = spark.createDataFrame(build_arrow_table(rows)).repartition(n_partitions)
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def assert_matches_sql_on(
    table: str, actual_df: DataFrame, data_dir: str, sql: str
) -> None:
    assert_matches_sql(
        actual_df,
        data_dir,
        f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'; {sql}",
    )


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
