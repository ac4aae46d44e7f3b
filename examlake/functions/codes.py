"""Map codes to labels and fill missing values with sentinels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

Labels = Mapping[int, str] | Mapping[str, str]

# Sentinels the exam publishers use for missing values in numeric and text columns.
MISSING_NUMBER = -3
MISSING_TEXT = "N/A"


def recode_strict(code: Column, labels: Labels) -> Column:
    """Map ``code`` to its label, returning null for unknown and null codes."""
    if not labels:
        return lit(None).cast("string")
    (first_code, first_label), *remaining_items = labels.items()
    label_expr = when(code == first_code, first_label)
    for next_code, next_label in remaining_items:
        label_expr = label_expr.when(code == next_code, next_label)
    return label_expr


def recode_keep(code: Column, labels: Labels) -> Column:
    """Map ``code`` to its label, passing unknown codes through as strings and preserving nulls."""
    return coalesce(recode_strict(code, labels), code.cast("string"))


def recode_default(code: Column, labels: Labels, default: str = MISSING_TEXT) -> Column:
    """Map ``code`` to its label, returning ``default`` for unknown and null codes."""
    return fill_sentinel(recode_strict(code, labels), default)


def fill_sentinel(value: Column, sentinel: int | str) -> Column:
    """Replace nulls with ``sentinel`` for consumers that cannot represent missing values."""
    return coalesce(value, lit(sentinel))
