"""Strict numeric parsing for raw string columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, isnan, when

from examlake.functions.quoting import identifier, literal

NUMBER_TYPES = ("int", "bigint", "double")


def parse_number(column: str, sql_type: str, decimal_mark: str = ".") -> Column:
    """Parse a string column as ``int``, ``bigint`` or ``double``; invalid values become null.

    A valid value is an optional minus sign and ASCII digits within the type's range, ignoring
    surrounding spaces. A double may have a fractional part after ``decimal_mark``. A plain cast is too
    lenient for raw data, accepting ``NaN``, ``1e3`` and ``+5``, and supports only the decimal point.
    """
    if sql_type not in NUMBER_TYPES:
        raise ValueError(f"Expected one of {NUMBER_TYPES}, got {sql_type!r}")
    column_sql = normalized_sql = identifier(column)
    number_regex = "[0-9]+"
    if sql_type == "double":
        # More than 308 significant digits would overflow to infinity.
        number_regex = f"0*[0-9]{{1,308}}(?:{re.escape(decimal_mark)}[0-9]+)?"
        if decimal_mark != ".":
            normalized_sql = f"replace({column_sql}, {literal(decimal_mark)}, '.')"
    pattern = literal(rf"\A *-?{number_regex} *\z")
    return expr(
        f"CASE WHEN {column_sql} RLIKE {pattern} THEN try_cast({normalized_sql} AS {sql_type}) END"
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through averages."""
    return when(~isnan(value), value)


def non_finite_to_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value.cast("double")) < float("inf"), value)


def square(value: Column) -> Column:
    return value * value


def logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))
