"""Detects license notices and SPDX tags in a single Aho-Corasick pass over each text's words."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from examlake.llm.documents import text_or_empty
from examlake.llm.license_terms import (
    UNKNOWN_LICENSE,
    LicenseTerms,
    evaluate_license_expression,
    get_restriction_score,
)
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Maps each notice phrase to its license label.
NOTICE_LABELS = {
    "all rights reserved": "all-rights-reserved",
    "apache license 2": "apache-2",
    "apache license version 2": "apache-2",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0-1",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "under the mit license": "mit",
}
SPDX_TAG = "spdx license identifier"
_UNPARSEABLE_TERMS = LicenseTerms(frozenset({"unreadable-tag"}), UNKNOWN_LICENSE)
_SPDX_TAG_PATTERN = re.compile(
    rb"(?<![^ ])" + b" +".join(SPDX_TAG.encode().split()) + rb"(?![^ ])"
)
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t:="']*""")
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, sorted ``labels`` and ``restriction`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive for A-Z.
    A notice is a match of ``phrase`` starting at the zero-based word index ``word``; matches may overlap.
    The expression after each SPDX tag adds its licenses to the labels, or "unreadable-tag" if it is malformed.
    ``restriction`` is the highest score of any notice or expression, up to 1 for "all rights reserved".
    It is 0 when nothing matches, including for null and empty texts. The scan requires no shuffle.
    """
    if not all(_words(phrase.encode()) for phrase in notices):
        raise ValueError("Every phrase needs at least one word.")

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, SPDX_TAG: None}.items():
            words = _words(phrase.encode())
            automaton.add_word(_pad_words(words), (len(words), phrase, label))
        automaton.make_automaton()
        for texts in batches:
            yield pa.array(
                [_scan(text.as_py(), automaton) for text in texts], _SCAN_RESULT_TYPE
            )

    return docs.select(
        "doc_id", scan(text_or_empty().cast("binary")).alias("scan")
    ).select("doc_id", "scan.*")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _pad_words(words: list[bytes]) -> str:
    """Join the words with spaces and pad both ends, so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = _words(text)
    padded_text = _pad_words(words)
    notices = []
    tags = []
    prev_end = n_words_seen = 0
    for end, (n_phrase_words, phrase, label) in automaton.iter(padded_text):
        n_words_seen += padded_text.count(" ", prev_end, end)
        prev_end = end
        (tags if label is None else notices).append(
            (n_words_seen - n_phrase_words, phrase, label)
        )
    spdx_terms, spdx_word_indices = (
        _parse_spdx_tags(text, [index for index, _, _ in tags]) if tags else ([], ())
    )
    # A license name inside an SPDX expression may also match a notice phrase. The expression's score takes precedence.
    restrictions = [
        get_restriction_score(label)
        for index, _, label in notices
        if index not in spdx_word_indices
    ]
    labels = {label for _, _, label in notices}.union(
        *(terms.labels for terms in spdx_terms)
    )
    max_restriction = max(
        [0.0, *restrictions, *(terms.restriction for terms in spdx_terms)]
    )
    return len(words), sorted(notices), sorted(labels), max_restriction


def _parse_spdx_tags(
    text: bytes, tag_word_indices: list[int]
) -> tuple[list[LicenseTerms], set[int]]:
    """Parse each SPDX tag's expression from the original text, returning the terms and the word indices covered."""
    raw_text = text.decode("latin-1")
    terms = []
    covered_indices = set()
    for index, tag in zip(
        tag_word_indices,
        _SPDX_TAG_PATTERN.finditer(text.translate(_NORMALIZATION_TABLE)),
    ):
        start = _TAG_SEPARATOR_PATTERN.match(raw_text, tag.end()).end()
        terms.append(evaluate_license_expression(raw_text, start) or _UNPARSEABLE_TERMS)
        covered_indices.update(
            range(
                index,
                index + len(_words(text[tag.start() : max(start, terms[-1].end)])),
            )
        )
    return terms, covered_indices
