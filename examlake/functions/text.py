"""Whole-term keyword matching and case folding."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    upper,
    when,
)

_BOUNDARY = r"[^\p{L}\p{N}_]"


def _build_term_pattern(terms: Sequence[str]) -> str:
    """Build a regex that matches the boundary before a term and captures the longest term after it."""
    if not terms or not all(terms) or any("\n" in term for term in terms):
        raise ValueError(
            "Give at least one term, and none that is empty or has a line break."
        )
    alternation = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    return rf"{_BOUNDARY}(?=((?i:{alternation}))(?:\z|{_BOUNDARY}))"


def mentions_any(text: Column, terms: Sequence[str]) -> Column:
    """Check whether ``text`` contains any of ``terms`` as a whole term.

    Terms are matched literally, ignoring ASCII case. A match must not be immediately preceded or
    followed by a Unicode letter, number or underscore.
    """
    return concat(lit("\n"), text).rlike(_build_term_pattern(terms))


def mentioned_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return an array of the distinct terms found in ``text``, spelled as in ``terms``.

    The text is scanned once; individual terms are then checked only against the extracted matches.
    """
    matches = regexp_extract_all(
        concat(lit("\n"), text), lit(_build_term_pattern(terms)), 1
    )

    def find_terms(match: Column) -> Column:
        return array(*(when(mentions_any(match, [term]), term) for term in terms))

    return array_compact(array_distinct(flatten(transform(matches, find_terms))))


def upper_text(value: Column) -> Column:
    """Cast a value of any type to string and convert it to Unicode uppercase."""
    return upper(value.cast("string"))
