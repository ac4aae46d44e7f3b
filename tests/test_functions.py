import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_sort, col, to_json

from examlake.functions.codes import recode_default, recode_keep, recode_strict
from examlake.functions.numbers import non_finite_to_null, parse_number
from examlake.functions.quoting import identifier, literal
from examlake.functions.text import mentioned_terms, mentions_any
from examlake.operators.conform import conform_to_catalog
from examlake.operators.strict_json import parse_json

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, values, expression, sql_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [result for (result,) in df.select(expression).collect()]


@pytest.mark.parametrize(
    "sql_type, mark, cases",
    [
        (
            "int",
            ".",
            {" 7 ": 7, "-007": -7, "2147483648": None, "17.5": None, "+5": None},
        ),
        (
            "bigint",
            ".",
            {"2147483648": 2**31, "9223372036854775808": None, "7\n": None},
        ),
        (
            "double",
            ".",
            {"7": 7.0, "-0.5": -0.5, "1,5": None, "NaN": None, "1e3": None},
        ),
        (
            "double",
            ",",
            {"51,9": 51.9, "48.5": None, "5,": None, "9" * 400: None, None: None},
        ),
    ],
)
def test_parse_number(spark, sql_type, mark, cases):
    assert evaluate(spark, cases, parse_number("value", sql_type, mark)) == list(
        cases.values()
    )


@FEW_EXAMPLES
@given(st.lists(st.text("0123456789-,. e", max_size=6), min_size=50))
def test_decimal_comma_parsing_matches_python(spark, texts):
    number_pattern = re.compile(r" *-?[0-9]+(,[0-9]+)? *")
    expected = [
        float(text.replace(",", ".")) if number_pattern.fullmatch(text) else None
        for text in texts
    ]
    assert evaluate(spark, texts, parse_number("value", "double", ",")) == expected


def test_non_finite_to_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, values, non_finite_to_null(col("value")), "double") == [
        1.5,
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    "recode, expected",
    [
        (recode_strict, ["one", "", None, None]),
        (recode_keep, ["one", "", "a", None]),
        (recode_default, ["one", "", "N/A", "N/A"]),
    ],
)
def test_recode_policies_for_unknown_codes(spark, recode, expected):
    recoded = recode(col("value"), {"A": "one", " ": ""})
    assert evaluate(spark, ["A", " ", "a", None], recoded) == expected


def test_conform_distinguishes_missing_from_invalid_values(spark):
    rows = [("7", "1.5", "mg", "1"), (None, None, None, None), ("x", "x", " é ", "1")]
    catalog = {"n": "Long", "x": "Double", "text": "String", "flag": "Long"}
    conformed = conform_to_catalog(
        spark.createDataFrame(rows, list(catalog)), catalog, [("flag", "Long")]
    )
    assert conformed.collect() == [
        (7, 1.5, "MG"),
        (-3, None, "N/A"),
        (None, None, " É "),
    ]


def test_quoting_escapes_special_characters(spark):
    unsafe_text = "it's a `b`.c \\' OR 1=1 --"
    df = spark.range(1).selectExpr(
        f"{literal(unsafe_text)} AS {identifier(unsafe_text)}"
    )
    assert df.first().asDict() == {unsafe_text: unsafe_text}


def _contains_term(text: str, term: str) -> bool:
    def is_word_char(character: str) -> bool:
        return character == "_" or unicodedata.category(character)[0] in "LN"

    text, term = (value.encode().lower().decode() for value in (f" {text} ", term))
    starts = (i for i in range(1, len(text) - len(term)) if text.startswith(term, i))
    return any(
        not is_word_char(text[i - 1]) and not is_word_char(text[i + len(term)])
        for i in starts
    )


@FEW_EXAMPLES
@given(st.lists(st.text("aAb+ #_é𝐀😀\n", max_size=8), min_size=150))
def test_overlapping_terms_match_brute_force(spark, texts):
    terms = ["a", "a+", "a b", "#a", "Ab", "b"]
    matches = evaluate(spark, texts, array_sort(mentioned_terms(col("value"), terms)))
    assert matches == [
        sorted(term for term in terms if _contains_term(text, term)) for text in texts
    ]
    assert evaluate(spark, texts, mentions_any(col("value"), terms)) == list(
        map(bool, matches)
    )


@pytest.mark.parametrize("terms", [[], [""], ["two\nlines"]])
def test_mentions_any_rejects_invalid_terms(spark, terms):
    with pytest.raises(ValueError):
        mentions_any(col("value"), terms)


def test_parse_json_requires_exactly_one_value(spark):
    texts = [
        ' {"a": 1} ',
        "[2]",
        '{"a": 1} x',
        '{"a": 1}]',
        "1,2",
        "{'a': 1}",
        "",
        None,
    ]
    parsed = parse_json(
        spark.createDataFrame([(text,) for text in texts], "t string"), "t", "v"
    )
    assert [row[0] for row in parsed.select(to_json("v")).collect()] == [
        '{"a":1}',
        "[2]",
        *[None] * 6,
    ]
