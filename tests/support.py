"""Helpers for comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
from pyspark.sql import DataFrame, SparkSession

from examlake.crosscheck import expand_sql_references

TABLES = (
    "candidates",
    "candidate_files",
    "score_revisions",
    "type_catalog",
    "codebook",
    "students",
    "student_archives",
    "passengers",
    "passenger_files",
    "feed_messages",
    "booklet_questions",
)
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the test tables and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {table} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, expanding references to the library's named SQL statements."""
    return run_sql(data_dir, expand_sql_references(sql))[1]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error rarely changes the row order."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [
        (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in floats
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        rows_match = len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
        assert (
            rows_match
        ), f"Of {len(actual_rows)} and {len(expected_rows)} rows, got\n{a}\ninstead of\n{b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"Got {len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        actual.dtypes == expected_dtypes
    ), f"Got columns\n{actual.dtypes}\ninstead of\n{expected_dtypes}"
    assert_rows(actual, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_shuffle_output(spark: SparkSession, pause: float = 0.5) -> Iterator[None]:
    """Simulate worker loss whenever a new shuffle has map output, forcing completed tasks to rerun."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    host = sc.env().blockManager().blockManagerId().host()
    stop_event = Event()

    def inject_worker_failures(last_shuffle_id: int) -> int:
        n_failures = 0
        while not stop_event.wait(0.01):
            shuffle_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            ids_with_output = [
                sid
                for sid in shuffle_ids
                if sid > last_shuffle_id and tracker.getNumAvailableOutputs(sid)
            ]
            if ids_with_output:
                sc.dagScheduler().workerRemoved("worker", host, "Lost on purpose.")
                last_shuffle_id, n_failures = max(ids_with_output), n_failures + 1
                stop_event.wait(pause)
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures, sc.newShuffleId())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "No shuffle output was lost."
