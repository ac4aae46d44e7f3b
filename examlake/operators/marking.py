"""Grading of multiple-choice ``answers`` against an ``answer_key``, both one character per position.

A position is an item if the key has a valid option there. Items beyond the end of the answers are blank,
answers beyond the end of the key are ignored, and comparison is case-sensitive. Spark has no
character-wise comparison, so this module compares the bytes of a whole Arrow batch at once.
Using a row or a lambda call per character is over ten times slower.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, length, lit, rpad, substring

from examlake.operators.rows import with_column_evaluated_once
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

ANSWER_OPTIONS = ("A", "B", "C", "D", "E")
BLANK_ANSWER = "."
_TALLY_COLUMNS = (
    "n_sheets",
    "sum_scores",
    "sum_squared_scores",
    "n_scoring_this",
    "n_right",
    "sum_scores_if_right",
    *(f"n_wrong_{option}" for option in ANSWER_OPTIONS),
)


class _GradedBatch:
    """A batch of graded answer sheets, flattened into arrays with one element per position."""

    def __init__(self, answers: pa.Array, answer_keys: pa.Array):
        self.lengths = pc.utf8_length(answer_keys).to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])
        self.given = _first_bytes(answers)
        expected = _first_bytes(answer_keys)
        self.is_item = _is_option(expected)
        self.is_right = self.is_item & (self.given == expected)

    def per_sheet(self, mask: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(mask, False), self.bounds[:-1], dtype=np.int32)
        return sums * (self.lengths > 0)


def _first_bytes(texts: pa.Array) -> np.ndarray:
    """Return the first UTF-8 byte of each character in ``texts``. Multi-byte characters never match an option."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :]
    encoded = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[len(texts)]]
    return encoded[encoded & 0xC0 != 0x80] if encoded.max(initial=0) > 0x7F else encoded


def _is_option(characters: np.ndarray) -> np.ndarray:
    return (characters >= ord(ANSWER_OPTIONS[0])) & (
        characters <= ord(ANSWER_OPTIONS[-1])
    )


def _align_answers_to_key(sheets: DataFrame) -> DataFrame:
    """Drop rows with null ``answers`` or ``answer_key``, then truncate or pad the answers to the key length."""
    non_null = sheets.where("answers IS NOT NULL AND answer_key IS NOT NULL")
    return non_null.withColumn(
        "answers", rpad("answers", length("answer_key"), BLANK_ANSWER)
    )


def grade(sheets: DataFrame) -> DataFrame:
    """Replace ``answers`` with ``n_items``, ``n_right``, ``n_blank`` and ``n_wrong``."""

    @arrow_udf("struct<n_items: int, n_right: int, n_blank: int>")
    def count_answers(answers: pa.Array, answer_keys: pa.Array) -> pa.Array:
        graded = _GradedBatch(answers, answer_keys)
        is_blank = graded.is_item & (graded.given == ord(BLANK_ANSWER))
        counts = map(graded.per_sheet, (graded.is_item, graded.is_right, is_blank))
        return pa.StructArray.from_arrays(
            list(counts), ["n_items", "n_right", "n_blank"]
        )

    return (
        _align_answers_to_key(sheets)
        .withColumn("answers", count_answers("answers", "answer_key"))
        .selectExpr("* EXCEPT (answers)", "answers.*")
        .withColumn("n_wrong", expr("n_items - n_right - n_blank"))
    )


def response_patterns(sheets: DataFrame) -> DataFrame:
    """Replace ``answers`` with ``pattern``: ``1`` for each correctly answered item, ``0`` otherwise."""

    @arrow_udf("string")
    def build_pattern(answers: pa.Array, answer_keys: pa.Array) -> pa.Array:
        graded = _GradedBatch(answers, answer_keys)
        digits = graded.is_right[graded.is_item].astype(np.uint8) + ord("0")
        offsets = np.cumsum([0, *graded.per_sheet(graded.is_item)], dtype=np.int32)
        return pa.StringArray.from_buffers(
            len(answer_keys), pa.py_buffer(offsets), pa.py_buffer(digits)
        )

    return (
        _align_answers_to_key(sheets)
        .withColumn("pattern", build_pattern("answers", "answer_key"))
        .drop("answers")
    )


def encode_wrong_options(sheets: DataFrame) -> DataFrame:
    """Replace ``answers`` with ``errors``: an integer code for each (item, wrong option chosen) pair."""

    @arrow_udf("array<int>")
    def encode_errors(answers: pa.Array, answer_keys: pa.Array) -> pa.Array:
        graded = _GradedBatch(answers, answer_keys)
        is_error = graded.is_item & _is_option(graded.given) & ~graded.is_right
        n_errors = graded.per_sheet(is_error)
        positions = np.flatnonzero(is_error) - np.repeat(graded.bounds[:-1], n_errors)
        codes = (
            positions * len(ANSWER_OPTIONS)
            + graded.given[is_error]
            - ord(ANSWER_OPTIONS[0])
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *n_errors]), codes.astype(np.int32)
        )

    return with_column_evaluated_once(
        _align_answers_to_key(sheets), "errors", encode_errors("answers", "answer_key")
    ).drop("answers")


def tally_positions(sheets: DataFrame, booklet_cols: Sequence[str]) -> DataFrame:
    """Aggregate answer sheet statistics per booklet and ``position``, from 0 to the key length.

    ``booklet_cols`` must include ``answer_key``. A sheet's score is its number of correct answers. Output columns:

    * per booklet: ``n_sheets``, ``sum_scores`` and ``sum_squared_scores``;
    * ``n_scoring_this``: the number of sheets whose score equals ``position``;
    * where ``is_item``: ``n_right``, ``sum_scores_if_right`` and ``n_wrong_A`` to ``n_wrong_E``.

    Each batch is pre-aggregated map-side, so the shuffle does not grow with a booklet's sheet count.
    """
    aligned = _align_answers_to_key(sheets).select(*booklet_cols, "answers")

    def tally_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_tally_batch(batch, list(booklet_cols)) for batch in batches)

    output_fields = [
        *aligned.dtypes[:-1],
        ("position", "int"),
        *((name, "bigint") for name in _TALLY_COLUMNS),
    ]
    key_letter = substring("answer_key", col("position"), lit(1))
    return (
        aligned.mapInArrow(tally_batches, ", ".join(map(" ".join, output_fields)))
        .groupBy(*booklet_cols, "position")
        .agg(*(F.sum(name).alias(name) for name in _TALLY_COLUMNS))
        .withColumn("is_item", (col("position") > 0) & key_letter.isin(*ANSWER_OPTIONS))
    )


def _tally_batch(batch: pa.RecordBatch, booklet_cols: list[str]) -> pa.RecordBatch:
    graded = _GradedBatch(batch["answers"], batch["answer_key"])
    scores = graded.per_sheet(graded.is_right).astype(np.int64)
    codes = [
        batch[name].dictionary_encode("encode").indices.to_numpy()
        for name in booklet_cols
    ]
    booklet_codes = np.ravel_multi_index(codes, [code.max() + 1 for code in codes])
    _, first_sheet, sheet_to_booklet = np.unique(
        booklet_codes, return_index=True, return_inverse=True
    )

    # Each booklet has a contiguous block of output rows. Map every sheet and answer to an output row index.
    n_rows = graded.lengths[first_sheet] + 1
    row_to_booklet = np.repeat(np.arange(len(first_sheet)), n_rows)
    first_row = np.cumsum(n_rows) - n_rows
    sheet_to_row = first_row[sheet_to_booklet]
    answer_to_row = np.repeat(sheet_to_row + 1 - graded.bounds[:-1], graded.lengths)
    answer_to_row += np.arange(len(answer_to_row))

    def sum_per_row(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(row_to_booklet))

    correct_rows = answer_to_row[graded.is_right]
    wrong_answers = np.where(graded.is_right, 0, graded.given)
    sums = [
        *(
            np.bincount(sheet_to_booklet, scores**power)[row_to_booklet]
            for power in (0, 1, 2)
        ),
        sum_per_row(sheet_to_row + scores),
        sum_per_row(correct_rows),
        sum_per_row(correct_rows, np.repeat(scores, scores)),
        *(
            sum_per_row(answer_to_row[np.flatnonzero(wrong_answers == ord(option))])
            for option in ANSWER_OPTIONS
        ),
    ]
    return pa.record_batch(
        {
            **{
                name: batch[name].take(first_sheet[row_to_booklet])
                for name in booklet_cols
            },
            "position": (
                np.arange(len(row_to_booklet)) - first_row[row_to_booklet]
            ).astype(np.int32),
            **{
                name: values.astype(np.int64)
                for name, values in zip(_TALLY_COLUMNS, sums)
            },
        }
    )
