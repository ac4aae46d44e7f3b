"""Cast string or already typed columns to the types declared in a catalog."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, typeof, when

from examlake.functions.codes import MISSING_NUMBER, MISSING_TEXT, fill_sentinel
from examlake.functions.numbers import parse_number
from examlake.functions.quoting import identifier
from examlake.functions.text import upper_text

# Maps the catalog's numeric type names to Spark SQL types. Any other type is treated as a string.
DECLARED_NUMERIC_TYPES = {"Long": "bigint", "Double": "double"}


def cast_to_declared_type(column: str, declared_type: str) -> Column:
    """Cast a column to its declared type. Strings that are invalid for a numeric type become null.

    Numeric casts never go through strings, so formatting cannot affect them. Numbers cast to ``Long``
    are truncated toward zero, and become null if they are NaN, infinite or overflow 64 bits.
    """
    value = col(identifier(column))
    sql_type = DECLARED_NUMERIC_TYPES.get(declared_type)
    if not sql_type:
        return value.cast("string")
    number = value.try_cast(sql_type)
    if sql_type == "bigint":
        # Spark casts floating-point 2^63 to the maximum bigint (2^63 - 1) instead of treating it as overflow.
        number = when(
            ~typeof(value).isin("float", "double")
            | (value.try_cast("double") < 2.0**63),
            number,
        )
    return when(typeof(value) == "string", parse_number(column, sql_type)).otherwise(
        number
    )


def conform_to_catalog(
    df: DataFrame, catalog: Mapping[str, str], exclude: Collection[tuple[str, str]] = ()
) -> DataFrame:
    """Select and cast the catalog's columns, skipping the (column, type) pairs in ``exclude``.

    A missing ``Long`` becomes -3 while an invalid one becomes null, so the two stay distinguishable.
    A ``Double`` is null in both cases. Strings are uppercased, and missing ones become ``N/A``.
    """
    return df.select(
        *(
            _conform_column(column, declared_type).alias(column)
            for column, declared_type in catalog.items()
            if (column, declared_type) not in exclude
        )
    )


def _conform_column(column: str, declared_type: str) -> Column:
    value = cast_to_declared_type(column, declared_type)
    if declared_type == "Long":
        return when(isnull(identifier(column)), MISSING_NUMBER).otherwise(value)
    if declared_type == "Double":
        return value
    return fill_sentinel(upper_text(value), MISSING_TEXT)
