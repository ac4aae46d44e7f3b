"""Strict JSON parsing for batch and streaming DataFrames, entirely within the JVM.

Spark's JSON readers ignore content after the first value and coerce types, so ``{"id": "7"} junk``
would parse as an object with id 7. This module rejects it, and never treats ``"7"`` as an integer
in type-checked field lookups.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from examlake.functions.quoting import literal
from examlake.operators.rows import with_column_evaluated_once

WHITE_SPACE = r"[ \t\r\n]*+"
_PARSED_COLUMN = "_parsed"


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only JSON whitespace."""
    return text.isNull() | text.rlike(rf"\A{WHITE_SPACE}\z")


@dataclass(frozen=True)
class ParsedJson:
    """A DataFrame with its JSON ``column`` parsed once. Methods return expressions on ``frame``."""

    frame: DataFrame
    column: str

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "ParsedJson":
        # Wrap the text as ``[text, checksum]`` to detect trailing content. The checksum is parsed as
        # the second element only if the text is exactly one JSON value.
        checksum = xxhash64(column).cast("string")
        wrapped = concat(lit("["), col(column), lit(","), checksum, lit("]"))
        return cls(
            with_column_evaluated_once(df, _PARSED_COLUMN, try_parse_json(wrapped)),
            column,
        )

    def is_json(self) -> Column:
        return try_variant_get(_PARSED_COLUMN, "$[1]", "bigint").eqNullSafe(
            xxhash64(self.column)
        )

    def is_object(self) -> Column:
        return self.is_json() & col(self.column).rlike(rf"\A{WHITE_SPACE}\{{")

    def value(self, sql_type: str = "variant") -> Column:
        """Return the root value cast to ``sql_type``, or null if the text is not strict JSON."""
        return when(self.is_json(), try_variant_get(_PARSED_COLUMN, "$[0]", sql_type))

    def integer(self, path: str) -> Column:
        """Return the 64-bit integer at a dotted ``path``, or null. Check ``is_object`` first."""
        return expr(_typed_field_sql(_PARSED_COLUMN, f"$[0].{path}", "BIGINT"))

    def string(self, path: str) -> Column:
        """Return the string at a dotted ``path``, or null. Check ``is_object`` first."""
        return expr(_typed_field_sql(_PARSED_COLUMN, f"$[0].{path}", "STRING"))

    def strings(self, path: str, field: str) -> Column:
        """Return the string ``field`` of each object in the array at ``path``, or an empty array."""
        array_sql = f"try_variant_get({_PARSED_COLUMN}, {literal(f'$[0].{path}')}, 'array<variant>')"
        values_sql = f"transform({array_sql}, element -> {_typed_field_sql('element', f'$.{field}', 'STRING')})"
        return expr(
            f"coalesce(array_compact({values_sql}), CAST(array() AS array<string>))"
        )


def _typed_field_sql(variant: str, path: str, sql_type: str) -> str:
    args_sql = f"{variant}, {literal(path)}"
    return (
        f"CASE WHEN schema_of_variant(try_variant_get({args_sql})) = '{sql_type}' "
        f"THEN try_variant_get({args_sql}, '{sql_type}') END"
    )


def parse_json(
    df: DataFrame, column: str, output_column: str, schema: str | None = None
) -> DataFrame:
    """Parse ``column`` into ``output_column`` as ``schema`` (``struct<...>``), defaulting to variant.

    The result is null where the text is not strict JSON. Fields are cast to their declared types,
    and are null where the cast fails.
    """
    parsed = ParsedJson.of(df, column)
    return parsed.frame.withColumn(
        output_column, parsed.value(schema or "variant")
    ).drop(_PARSED_COLUMN)
