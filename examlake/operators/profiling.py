"""Table profiling: schemas, value distributions and conflicting rows per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnan,
    lit,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from examlake.functions.codes import MISSING_NUMBER, MISSING_TEXT
from examlake.functions.quoting import identifier, literal
from examlake.operators.joins import join_lookup

_VALUE_COLUMNS = {
    "long_value": "bigint",
    "double_value": "double",
    "text_value": "string",
}


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``column_position`` (1-based), ``column_name`` and ``column_type``."""
    rows_sql = ", ".join(
        f"({position}, {literal(name)}, {literal(sql_type)})"
        for position, (name, sql_type) in enumerate(df.dtypes, 1)
    )
    row_type = "struct<column_position: int, column_name: string, column_type: string>"
    return df.sparkSession.sql(
        f"SELECT inline(CAST(array({rows_sql}) AS array<{row_type}>))"
    )


def value_frequencies(df: DataFrame) -> DataFrame:
    """Compute ``n_rows`` for every value of every column, including nulls, in one scan and one shuffle.

    The value is stored in ``long_value``, ``double_value`` or ``text_value``, depending on the column type.
    """

    def build_struct_sql(field: StructField) -> str:
        if isinstance(field.dataType, IntegralType):
            value_col = "long_value"
        else:
            value_col = (
                "double_value"
                if isinstance(field.dataType, NumericType)
                else "text_value"
            )
        value_exprs = (
            f"CAST({identifier(field.name) if name == value_col else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in _VALUE_COLUMNS.items()
        )
        return f"struct({literal(field.name)} AS column_name, {', '.join(value_exprs)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(map(build_struct_sql, df.schema.fields))}))"
    )
    return unpivoted.groupBy("column_name", *_VALUE_COLUMNS).agg(
        count("*").alias("n_rows")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact per-column counts of null, NaN, sentinel, blank, non-missing and distinct non-missing values."""
    is_sentinel = coalesce(
        col("long_value") == MISSING_NUMBER,
        col("double_value") == MISSING_NUMBER,
        col("text_value") == MISSING_TEXT,
    )
    kind = (
        when(is_sentinel.isNull(), "n_null")
        .when(isnan("double_value"), "n_nan")
        .when(is_sentinel, "n_sentinel")
        .when(trim("text_value") == "", "n_blank")
        .otherwise("n_real")
    )
    kinds = ["n_null", "n_nan", "n_sentinel", "n_blank", "n_real"]
    frequencies = value_frequencies(df).select(
        "column_name", kind.alias("kind"), "n_rows"
    )
    return (
        frequencies.unionByName(describe_schema(df), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.max("column_position").alias("column_position"),
            *(expr(f"sum(if(kind = '{name}', n_rows, 0)) AS {name}") for name in kinds),
            count_if(col("kind") == "n_real").alias("n_distinct"),
        )
        .select(
            "column_name",
            "column_position",
            get(lit([t for _, t in df.dtypes]), col("column_position") - 1).alias(
                "column_type"
            ),
            *kinds,
            "n_distinct",
        )
    )


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows``, ``n_versions`` and ``differing_columns`` for keys whose rows are not all identical.

    Duplicate keys are found from the key column alone, so only their rows are compared in full.
    """
    duplicate_keys = df.groupBy(key).count().where(col("count") > 1).select(key)
    versions = (
        join_lookup(df, duplicate_keys, [key], "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    differing_columns_sql = ", ".join(
        f"CASE WHEN min({column}) <> max({column}) OR count({column}) NOT IN (0, count(1)) "
        f"THEN {literal(name)} END"
        for name, column in sorted((n, identifier(n)) for n in df.columns if n != key)
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_copies").alias("n_rows"),
            count("*").alias("n_versions"),
            expr(f"concat_ws(',', {differing_columns_sql})").alias("differing_columns"),
        )
        .where(col("n_versions") > 1)
    )
