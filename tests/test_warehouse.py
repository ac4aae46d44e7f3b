from contextlib import contextmanager
from unittest.mock import MagicMock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from examlake.crosscheck import statement
from examlake.sources import warehouse
from examlake.sources.rehearsal import (
    check_column_compatibility,
    preview_load_statements,
)
from examlake.sources.warehouse import append_once, read_table, replace_table, upsert
from tests.support import assert_rows, settings


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return warehouse.get_isolated_database(
        spark, str(tmp_path_factory.mktemp("warehouse"))
    )


def ids(*values):
    return [(value,) for value in values]


def test_replace_preserves_non_finite_values_and_null_partition_keys(spark, database):
    rows = [(1, float("nan")), (2, float("-inf")), (None, None), (900, 1.5)]
    replace_table(spark.range(3), database, "special")
    replace_table(
        spark.createDataFrame(rows, "id bigint, x double"), database, "special", ["x"]
    )
    result_df = read_table(spark, database, "special", "id")
    assert_rows(result_df, rows)
    assert result_df.rdd.getNumPartitions() == database.connections


def test_append_is_idempotent_per_load_id(spark, database):
    for load_id in ("monday", "monday", "tuesday"):
        append_once(spark.range(2), database, "appended", load_id)
    assert_rows(read_table(spark, database, "appended", "id"), ids(0, 1, 0, 1))


def test_failed_append_leaves_table_unchanged_and_can_be_retried(spark, database):
    append_once(spark.range(1), database, "retried", "first")
    with pytest.raises(Py4JJavaError):
        append_once(spark.range(5).toDF("unknown"), database, "retried", "second")
    append_once(spark.range(1, 2), database, "retried", "second")
    assert_rows(read_table(spark, database, "retried", "id"), ids(0, 1))
    tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES")
    assert tables_df.where("TABLENAME LIKE '%STAGING%'").isEmpty()


def test_retried_task_does_not_duplicate_rows(spark, database, monkeypatch):
    original_insert = warehouse._insert
    attempt_row_counts = []

    def insert_with_duplicate_row(df, *args):
        attempt_row_counts.append(df.count())
        original_insert(
            df.union(df.where("id = 0")) if len(attempt_row_counts) <= 3 else df, *args
        )

    monkeypatch.setattr(warehouse, "_insert", insert_with_duplicate_row)
    replace_table(spark.range(0, 40, 1, 1), database, "repeated")
    assert attempt_row_counts == [40, 40, 10, 10]
    assert_rows(read_table(spark, database, "repeated", "id"), ids(*range(40)))


def test_upsert_updates_only_specified_columns(spark, database):
    def upsert_rows(rows):
        df = spark.createDataFrame(rows, "id bigint, x double, first_load int")
        upsert(df, database, "keyed", "id", ["x"])

    upsert_rows([(1, 1.0, 1), (2, None, 1), (3, 3.0, 1)])
    upsert_rows([(1, None, 2), (2, 2.5, 2), (4, 4.0, 2)])
    with pytest.raises(ValueError, match="unique"):
        upsert_rows([(5, 5.0, 3), (5, 6.0, 3)])
    expected = [(1, None, 1), (2, 2.5, 1), (3, 3.0, 1), (4, 4.0, 2)]
    assert_rows(read_table(spark, database, "keyed", "id"), expected)


def test_rejects_sql_injection_in_table_name_and_load_id(spark, database):
    with pytest.raises(ValueError):
        replace_table(spark.range(1), database, "a; DROP TABLE b")
    with pytest.raises(ValueError):
        append_once(spark.range(1), database, "a", "x' OR '1")


def test_connection_settings_come_from_spark_conf_and_are_hidden_in_repr(spark):
    # The URL and password are dummy test values.
    conf = {
        "url": "jdbc:postgresql://db.example/exams",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark, {warehouse.SETTINGS_PREFIX + key: value for key, value in conf.items()}
    ):
        database = warehouse.get_configured_database(spark)
    assert (database.kind, database.connections) == ("postgresql", 3)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database) and "db.example" not in repr(database)


def test_read_partitions_are_balanced_with_skewed_ids(spark, database):
    skewed_df = spark.range(2000).selectExpr("if(id < 20, id, 190000000000 + id) AS id")
    replace_table(skewed_df, database, "bunched")
    for reference_df in (skewed_df, None):
        sizes_df = (
            read_table(spark, database, "bunched", "id", reference_df)
            .groupBy(spark_partition_id())
            .count()
        )
        assert [row["count"] for row in sizes_df.collect()] == pytest.approx(
            [500] * 4, abs=20
        )


def test_completed_load_is_not_uploaded_again(spark, database, monkeypatch):
    append_once(spark.range(1), database, "finished", "once")
    monkeypatch.setattr(warehouse, "_insert", None)
    append_once(spark.range(1), database, "finished", "once")


def test_has_table_distinguishes_missing_tables_from_connection_errors(spark, database):
    with warehouse._connect(spark, database) as connection:
        assert not connection.has_table("absent") and not connection.has_table(
            "nowhere.absent"
        )
    with pytest.raises(Py4JJavaError):
        connection.has_table("absent")


@pytest.mark.parametrize(
    "kind, types, rename",
    [
        (
            "postgresql",
            '"x" FLOAT8, "t" TEXT',
            "ALTER TABLE dw.scores_new RENAME TO scores",
        ),
        (
            "sqlserver",
            '"x" DOUBLE PRECISION, "t" NVARCHAR(MAX), "x_non_finite" NVARCHAR(MAX)',
            "EXEC sp_rename 'dw.scores_new', 'scores'",
        ),
    ],
)
def test_preview_lists_statements_executed_by_real_loads(
    spark, monkeypatch, kind, types, rename
):
    # Mock a JDBC connection on which every table exists and is empty.
    mock_jdbc = MagicMock()
    mock_jdbc.getMetaData().getIdentifierQuoteString.return_value = '"'
    result_set = mock_jdbc.createStatement().executeQuery()
    (
        result_set.getMetaData().getColumnCount.return_value,
        result_set.getObject.return_value,
    ) = (1, 0)
    monkeypatch.setattr(
        warehouse,
        "_connect",
        contextmanager(lambda *_: (yield warehouse._Connection(mock_jdbc, kind))),
    )
    monkeypatch.setattr(warehouse, "_insert", lambda *_: None)
    for module in ("warehouse", "rehearsal"):
        monkeypatch.setattr(
            f"examlake.sources.{module}.staging_name", lambda table: f"{table}_new"
        )
    df = spark.createDataFrame([], "x double, t string")
    database = warehouse.Database(f"jdbc:{kind}:", prefix="dw.")
    replace_table(df, database, "scores", ["x"])
    append_once(df, database, "scores", "rehearsal", ["x"])
    upsert(df, database, "scores", "x", ["t"])
    *executed, merge_sql, _ = (
        call.args[0]
        for call in mock_jdbc.createStatement().executeUpdate.call_args_list
    )
    assert executed[:2] == ["DROP TABLE dw.scores", rename]
    assert merge_sql.startswith("MERGE INTO dw.scores t") and merge_sql.endswith(
        ";"
    ) == (kind == "sqlserver")

    previewed = [
        row.statement
        for row in preview_load_statements(df, "dw.scores", ["x"]).collect()
        if row.target == kind
    ]
    assert previewed[0] == f"CREATE TABLE dw.scores_new ({types})" and set(
        executed
    ) < set(previewed)


def test_column_compatibility_is_checked_per_dialect(spark):
    df = spark.createDataFrame(
        [(float("nan"), "😀 "), (1.0, "\0"), (None, None)], "x double, t string"
    )
    expected = [
        ("postgresql", "x", 2, None, 0),
        ("postgresql", "t", 2, 2, 1),
        ("sqlserver", "x", 2, None, 1),
        ("sqlserver", "t", 2, 3, 0),
    ]
    assert_rows(check_column_compatibility(df).drop("sql_type"), expected)
    assert_rows(
        check_column_compatibility(df.limit(0)).drop("sql_type"),
        [(*row[:2], 0, None, 0) for row in expected],
    )
