"""Dry-run a warehouse load without a connection: preview its SQL and check for unsupported values."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    encode,
    inline,
    lit,
    octet_length,
    shiftright,
    struct,
)

from examlake.functions.numbers import non_finite_to_null
from examlake.functions.quoting import identifier
from examlake.sources.warehouse import Publisher, staging_name, encode_for_database


class _DatabaseLimits(NamedTuple):
    length: Callable[[Column], Column]
    rejects: dict[str, Callable[[Column], Column]]


# Each database's string length function, and per-type predicates for values it cannot store.
TARGET_LIMITS = {
    "postgresql": _DatabaseLimits(
        F.length, {"string": lambda text: text.contains("\0")}
    ),
    "sqlserver": _DatabaseLimits(
        lambda text: shiftright(octet_length(encode(text, "UTF-16BE")), 1),
        dict.fromkeys(
            ("float", "double"),
            lambda number: number.isNotNull() & non_finite_to_null(number).isNull(),
        ),
    ),
}


class _StatementRecorder(Publisher):
    """Records a load's SQL, assuming ``existing_tables`` exist. Column types come from Spark's JDBC writer."""

    def __init__(
        self, frame: DataFrame, kind: str, existing_tables: Sequence[str] = ()
    ):
        super().__init__(kind, '"')
        jvm = frame.sparkSession._jvm
        self.transactions = []
        self._existing = existing_tables
        self._schema = frame._jdf.schema()
        self._dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(f"jdbc:{kind}:")
        self._writer = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils

    def declared_types(self) -> dict[str, str]:
        return {
            field.name(): self._writer.getJdbcType(
                field.dataType(), self._dialect
            ).databaseTypeDefinition()
            for field in self._schema.fields()
        }

    def stage(self, table: str) -> str:
        staging_table = staging_name(table)
        types = {
            self.quote(name): sql_type
            for name, sql_type in self.declared_types().items()
        }
        self.transaction(
            f"CREATE TABLE {staging_table} ({', '.join(map(' '.join, types.items()))})"
        )
        self.transaction(
            f"INSERT INTO {staging_table} ({', '.join(types)}) VALUES ({', '.join('?' * len(types))})"
        )
        self.count(staging_table)
        return staging_table

    def has_table(self, table: str) -> bool:
        return table in self._existing

    def value(self, query: str) -> None:
        self.transaction(query)

    def transaction(self, *statements: str) -> None:
        self.transactions.append(statements)


def preview_load_statements(
    frame: DataFrame, table: str, non_finite: Sequence[str] = ()
) -> DataFrame:
    """Return the SQL each ``target`` would run to ``replace`` or ``append`` to an existing ``table``.

    The publish statements are generated by the same code as in a real load. No connection settings
    are used, so none can leak into the output.
    """
    rows = []
    for kind in TARGET_LIMITS:
        encoded = encode_for_database(frame, kind, non_finite)
        replace_load = _StatementRecorder(encoded, kind, [table])
        append_load = _StatementRecorder(encoded, kind, [table])
        replace_load.replace(replace_load.stage(table), table)
        append_load.has_load(table, "rehearsal")
        staging_table = append_load.stage(table)
        append_load.append(staging_table, table, encoded.columns, "rehearsal")
        append_load.transaction(f"DROP TABLE {staging_table}")
        for mode, recorder in {"replace": replace_load, "append": append_load}.items():
            statements = [
                (txn_no, sql)
                for txn_no, txn in enumerate(recorder.transactions, 1)
                for sql in txn
            ]
            rows += [
                (kind, mode, step, *statement)
                for step, statement in enumerate(statements, 1)
            ]
    schema = "target string, mode string, step int, transaction int, statement string"
    return frame.sparkSession.createDataFrame(rows, schema).coalesce(1)


def check_column_compatibility(frame: DataFrame) -> DataFrame:
    """Report ``sql_type``, ``n_values``, ``max_length`` and ``n_unstorable`` per ``target`` and column."""
    reports = []
    for kind, limits in TARGET_LIMITS.items():
        sql_types = _StatementRecorder(frame, kind).declared_types()
        for name, spark_type in frame.dtypes:
            column = col(identifier(name))
            is_unsupported = limits.rejects.get(spark_type)
            max_length = (
                F.max(limits.length(column)) if spark_type == "string" else lit(None)
            )
            report_columns = {
                "target": lit(kind),
                "column_name": lit(name),
                "sql_type": lit(sql_types[name]),
                "n_values": count(column),
                "max_length": max_length.cast("int"),
                "n_unstorable": (
                    count_if(is_unsupported(column))
                    if is_unsupported
                    else lit(0).cast("bigint")
                ),
            }
            reports.append(
                struct(*(expr.alias(alias) for alias, expr in report_columns.items()))
            )
    return frame.agg(array(*reports).alias("reports")).select(inline("reports"))
