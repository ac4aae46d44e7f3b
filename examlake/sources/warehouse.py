"""JDBC reads and exactly-once loads for warehouse tables.

Spark commits each task's inserts separately, so an interrupted job leaves a partial write, and a
task retried just after its commit inserts duplicates. Every load is therefore written to a staging
table, validated by row count, and published to the target table in a single transaction.
"""

import logging
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, spark_partition_id, when

from examlake.functions.numbers import non_finite_to_null
from examlake.operators.joins import require_unique_key
from examlake.session import is_local_mode
from examlake.sources import folders
from examlake.workspace import checkpoint

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.examlake.warehouse."
_SLICE_COLUMN = "load_slice"
_MAX_ATTEMPTS_PER_SLICE = 10
_NON_FINITE_SUFFIX = "_non_finite"
_DIALECTS_SUPPORTING_NAN = ("postgresql", "h2")
# SQLSTATE codes for a missing table or schema.
_TABLE_NOT_FOUND_SQLSTATES = (
    "3F000",
    "42P01",
    "42S02",
    "42S03",
    "42S04",
    "42X05",
    "42Y07",
    "S0002",
)
_RENAME_TABLE_SQL = {
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``prefix`` is prepended to table names, for example ``analytics.``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    prefix: str = ""
    connections: int = 8
    batch_size: int = 5000

    @property
    def kind(self) -> str:
        return self.url.split(":")[1]

    def name_of(self, table: str) -> str:
        name = self.prefix + table
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", name, re.ASCII):
            raise ValueError(f"Not a plain table name: {name!r}")
        return name


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.examlake.warehouse.url``, or None if it is unset.

    ``prefix``, ``connections`` and ``batchSize`` are read from the same namespace. All other settings
    in it, such as ``user`` and ``password``, are passed through as JDBC properties.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    return Database(
        url=settings.pop("url"),
        prefix=settings.pop("prefix", ""),
        connections=int(settings.pop("connections", Database.connections)),
        batch_size=int(settings.pop("batchSize", Database.batch_size)),
        properties=settings,
    )


def get_isolated_database(spark: SparkSession, folder: str) -> Database:
    """Like :func:`get_job_database`, but give a configured database a unique table prefix for a clean start."""
    configured = get_configured_database(spark)
    if configured:
        return replace(
            configured, prefix=f"{configured.prefix}run_{uuid.uuid4().hex[:8]}_"
        )
    return get_job_database(spark, folder)


def get_job_database(spark: SparkSession, folder: str) -> Database:
    """Return the configured database.

    In local mode, fall back to an embedded Derby database in ``folder``, which is visible only to
    this process.
    """
    if configured := get_configured_database(spark):
        return configured
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    scheme, _, local_path = folders.qualify_path(spark, folder).partition(":")
    if scheme != "file":
        return Database(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
        )
    folders.make_directory(spark, folder)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{local_path}/derby.log"
    )
    return Database(f"jdbc:derby:{local_path}/database;create=true", connections=4)


def encode_for_database(
    frame: DataFrame, kind: str, non_finite_columns: Sequence[str]
) -> DataFrame:
    """Encode the non-finite values in ``frame`` for the SQL dialect ``kind``.

    Most databases reject NaN and infinities. For those, such values in ``non_finite_columns`` are set
    to null and stored as strings in a companion column; :func:`read_table` restores them.
    """
    encoded = {}
    for column in () if kind in _DIALECTS_SUPPORTING_NAN else non_finite_columns:
        encoded[column] = non_finite_to_null(col(column))
        encoded[column + _NON_FINITE_SUFFIX] = when(
            encoded[column].isNull(), col(column).cast("string")
        )
    return frame.withColumns(encoded)


def replace_table(
    frame: DataFrame,
    database: Database,
    table: str,
    non_finite_columns: Sequence[str] = (),
    is_stored: bool = False,
) -> None:
    """Overwrite ``table``. Readers see the old rows until the load is complete.

    Set ``is_stored`` when ``frame`` is read directly from files, to write it without a shuffle.
    """
    target = database.name_of(table)
    with _staging_table(
        encode_for_database(frame, database.kind, non_finite_columns),
        database,
        target,
        is_stored,
    ) as (connection, staging):
        connection.replace(staging, target)


def append_once(
    frame: DataFrame,
    database: Database,
    table: str,
    load_id: str,
    non_finite_columns: Sequence[str] = (),
) -> None:
    """Append to ``table`` with batched inserts. Idempotent for a given ``load_id``.

    The id is recorded in ``<table>_loads`` in the same transaction that adds the rows.
    """
    if not re.fullmatch(r"[\w.-]{1,200}", load_id, re.ASCII):
        raise ValueError(
            f"A load id holds letters, digits, '.', '_' and '-': {load_id!r}"
        )
    target = database.name_of(table)
    encoded_df = encode_for_database(frame, database.kind, non_finite_columns)
    with _connect(frame.sparkSession, database) as connection:
        if connection.has_load(target, load_id):
            log.info("Load %s is already in %s", load_id, target)
            return
    with _staging_table(encoded_df, database, target) as (connection, staging):
        connection.append(staging, target, encoded_df.columns, load_id)


def upsert(
    frame: DataFrame,
    database: Database,
    table: str,
    key: str,
    update_columns: Sequence[str],
) -> None:
    """Upsert on the numeric ``key``: insert unmatched rows and set ``update_columns`` on matched rows.

    A missing table is created with ``key`` as its primary key. Requires SQL ``MERGE`` support.
    """
    require_unique_key([frame], key)
    target = database.name_of(table)
    with _staging_table(frame, database, target) as (connection, staging):
        columns = [connection.quote(column) for column in frame.columns]
        merge_key = connection.quote(key)
        statements = []
        if not connection.has_table(target):
            column_defs = ", ".join(
                f"{column} {sql_type}{' NOT NULL PRIMARY KEY' if column == merge_key else ''}"
                for column, sql_type in zip(columns, connection.column_types(staging))
            )
            statements.append(f"CREATE TABLE {target} ({column_defs})")
        set_columns = [connection.quote(column) for column in update_columns]
        update_condition = " OR ".join(
            f"t.{c} <> s.{c} OR t.{c} IS NULL OR s.{c} IS NULL" for c in set_columns
        )
        assignments = ", ".join(f"{column} = s.{column}" for column in set_columns)
        values = ", ".join(f"s.{column}" for column in columns)
        statements.append(
            f"MERGE INTO {target} t USING {staging} s ON t.{merge_key} = s.{merge_key} "
            f"WHEN MATCHED AND ({update_condition}) THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
            + (";" if database.kind == "sqlserver" else "")
        )
        connection.transaction(*statements)


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Read ``table`` in parallel, in similarly sized range partitions of the numeric column ``split_by``.

    Partition boundaries are quantiles of ``like``, such as the DataFrame that was loaded. If it is
    omitted, they are computed from the table itself, which takes an extra scan of that column.
    """
    target = database.name_of(table)
    n_partitions = database.connections
    properties = {"fetchsize": str(database.batch_size), **database.properties}
    probabilities = [i / n_partitions for i in range(1, n_partitions)]
    with _connect(spark, database) as connection:
        column = connection.quote(split_by)
        min_max = (
            connection.row(f"SELECT MIN({column}), MAX({column}) FROM {target}")
            if like is None
            else ()
        )

    def read_partitioned(split_points: Sequence[float]) -> DataFrame:
        bounds = sorted(
            {int(x) if x.is_integer() else x for x in split_points if math.isfinite(x)}
        )
        predicates = [
            *(f"{column} IS NULL OR {column} < {first}" for first in bounds[:1]),
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in pairwise(bounds)
            ),
            *(f"{column} >= {last}" for last in bounds[-1:]),
        ]
        return spark.read.jdbc(
            database.url, target, predicates=predicates or None, properties=properties
        )

    if like is None:
        low, high = (float(bound or 0) for bound in min_max)
        like = read_partitioned([low + p * (high - low) for p in probabilities])
    frame = read_partitioned(
        like.approxQuantile(split_by, probabilities, 0.01 / n_partitions)
        if probabilities
        else []
    )
    companion_columns = {
        n.removesuffix(_NON_FINITE_SUFFIX): n
        for n in frame.columns
        if n.endswith(_NON_FINITE_SUFFIX)
    }
    decoded = {
        name: coalesce(name, col(companion).cast("double"))
        for name, companion in companion_columns.items()
    }
    return frame.withColumns(decoded).drop(*companion_columns.values())


class Publisher(ABC):
    """Runs the SQL that Spark's JDBC writer has no API for. Table data never passes through this class."""

    def __init__(self, kind: str, quote: str):
        self._kind = kind
        self._quote = quote

    @abstractmethod
    def has_table(self, table: str) -> bool: ...

    @abstractmethod
    def value(self, query: str): ...

    @abstractmethod
    def transaction(self, *statements: str) -> None: ...

    def quote(self, column: str) -> str:
        return self._quote + column.replace(self._quote, self._quote * 2) + self._quote

    def count(self, table: str, condition: str = "1 = 1") -> int:
        # COUNT is limited to 32 bits in Derby and SQL Server.
        return int(
            self.value(
                f"SELECT SUM(CAST(1 AS DECIMAL(19))) FROM {table} WHERE {condition}"
            )
            or 0
        )

    def replace(self, staging: str, target: str) -> None:
        drop_statements = [f"DROP TABLE {target}"] if self.has_table(target) else []
        self.transaction(*drop_statements, self._rename_sql(staging, target))

    def has_load(self, target: str, load_id: str) -> bool:
        """Return whether ``load_id`` is in the load history table of ``target``, which is created if missing."""
        if not self.has_table(f"{target}_loads"):
            self.transaction(
                f"CREATE TABLE {target}_loads (load_id VARCHAR(200) NOT NULL PRIMARY KEY)"
            )
        return bool(self.count(f"{target}_loads", f"load_id = '{load_id}'"))

    def append(
        self, staging: str, target: str, columns: Sequence[str], load_id: str
    ) -> None:
        """Append the staged rows. The primary key on ``load_id`` lets only one concurrent run of a load commit."""
        column_list = ", ".join(map(self.quote, columns))
        insert_sql = (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging}"
        )
        publish_sql = (
            insert_sql if self.has_table(target) else self._rename_sql(staging, target)
        )
        self.transaction(
            f"INSERT INTO {target}_loads VALUES ('{load_id}')", publish_sql
        )

    def _rename_sql(self, old_name: str, new_name: str) -> str:
        template = _RENAME_TABLE_SQL.get(self._kind, "ALTER TABLE {} RENAME TO {}")
        return template.format(old_name, new_name.rpartition(".")[2])


class _Connection(Publisher):
    def __init__(self, jdbc, kind: str):
        super().__init__(kind, jdbc.getMetaData().getIdentifierQuoteString())
        self._jdbc = jdbc

    @contextmanager
    def _statement(self):
        statement = self._jdbc.createStatement()
        try:
            yield statement
        finally:
            statement.close()

    def row(self, query: str) -> list:
        with self._statement() as statement:
            result = statement.executeQuery(query)
            n_columns = result.getMetaData().getColumnCount()
            return (
                [result.getObject(i + 1) for i in range(n_columns)]
                if result.next()
                else []
            )

    def value(self, query: str):
        return self.row(query)[0]

    def column_types(self, table: str) -> list[str]:
        with self._statement() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            type_names = [
                metadata.getColumnTypeName(i + 1)
                for i in range(metadata.getColumnCount())
            ]
        return [
            "NVARCHAR(MAX)" if name.lower() == "nvarchar" else name
            for name in type_names
        ]

    def has_table(self, table: str) -> bool:
        try:
            self.row(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return False
        return True

    def transaction(self, *statements: str) -> None:
        self._jdbc.setAutoCommit(False)
        try:
            with self._statement() as statement:
                for sql in statements:
                    statement.executeUpdate(sql)
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator[_Connection]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    jdbc = spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    try:
        yield _Connection(jdbc, database.kind)
    finally:
        jdbc.close()


def _insert(frame: DataFrame, database: Database, table: str) -> None:
    writer = frame.write.option("batchsize", database.batch_size)
    writer.jdbc(
        database.url, table, mode="append", properties=dict(database.properties)
    )


def staging_name(target: str) -> str:
    return f"{target}_staging_{uuid.uuid4().hex[:8]}"


@contextmanager
def _staging_table(
    frame: DataFrame, database: Database, target: str, is_stored: bool = False
) -> Iterator[tuple[_Connection, str]]:
    """Yield a connection and the name of a staging table containing each row of ``frame`` exactly once."""
    spark = frame.sparkSession
    expected_count = frame.count()
    staging = staging_name(target)
    # Without a shuffle, coalesce would limit all upstream parallelism to the connection count.
    partitioned_df = (frame.coalesce if is_stored else frame.repartition)(
        database.connections
    )
    try:
        _insert(partitioned_df, database, staging)
        with _connect(spark, database) as connection:
            if (actual_count := connection.count(staging)) != expected_count:
                log.warning(
                    "%s holds %d rows instead of %d; loading again",
                    staging,
                    actual_count,
                    expected_count,
                )
                connection.transaction(f"DROP TABLE {staging}")
                _insert_in_slices(partitioned_df, database, connection, staging)
            yield connection, staging
    finally:
        with _connect(spark, database) as connection:
            if connection.has_table(staging):
                connection.transaction(f"DROP TABLE {staging}")


def _insert_in_slices(
    frame: DataFrame, database: Database, connection: _Connection, table: str
) -> None:
    """Insert rows, retrying only partitions with a count mismatch. A slower fallback for frequent task failures."""
    tagged_df = checkpoint(frame.withColumn(_SLICE_COLUMN, spark_partition_id()))
    pending = dict(tagged_df.groupBy(_SLICE_COLUMN).count().collect())
    column = connection.quote(_SLICE_COLUMN)
    for _ in range(_MAX_ATTEMPTS_PER_SLICE):
        _insert(tagged_df.where(col(_SLICE_COLUMN).isin(*pending)), database, table)
        for partition_id, expected_count in list(pending.items()):
            if connection.count(table, f"{column} = {partition_id}") == expected_count:
                del pending[partition_id]
            else:
                connection.transaction(
                    f"DELETE FROM {table} WHERE {column} = {partition_id}"
                )
        if not pending:
            connection.transaction(f"ALTER TABLE {table} DROP COLUMN {column}")
            return
    raise RuntimeError(f"Tasks kept repeating their inserts into {table}.")
