import re

import pytest
import xxhash
from pyspark.sql.functions import col, upper

from examlake.llm import winnowing
from examlake.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
)
from tests.llm.support import (
    ROWS_WITH_INVALID_KEYS,
    documents,
    generate_text,
    uses_python_udf,
)
from tests.support import assert_rows


def reference_winnowing(text, k, window_size):
    word_hashes = [
        xxhash.xxh64_intdigest(word, seed=42)
        for word in re.findall(winnowing.WORD_PATTERN, (text or "").lower())
    ]
    ngram_hashes = []
    for start in range(max(len(word_hashes) - k + 1, bool(word_hashes))):
        rolling_hash = 0
        for word_hash in (word_hashes[start : start + k] + [0] * k)[:k]:
            rolling_hash = (
                rolling_hash << winnowing.ROTATION_BITS
                | rolling_hash >> 64 - winnowing.ROTATION_BITS
            ) % 2**64 ^ word_hash
        ngram_hashes.append(rolling_hash >> 32)
    starts = range(max(len(ngram_hashes) - window_size + 1, bool(ngram_hashes)))
    windows = (
        range(start, min(start + window_size, len(ngram_hashes))) for start in starts
    )
    # Compare hashes as signed integers and break ties by taking the rightmost position.
    selected_positions = {
        min(positions, key=lambda position: (ngram_hashes[position] ^ 2**31, -position))
        for positions in windows
    }
    return [
        (ngram_hashes[position], position) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize("k, window", [(4, 8), (5, 7), (1, 1)])
def test_fingerprints_match_brute_force(spark, k, window):
    rows = ROWS_WITH_INVALID_KEYS + [(100 + n, generate_text(n, n)) for n in range(16)]
    fingerprints_df = fingerprint_documents(documents(spark, rows), k, window)
    assert not uses_python_udf(fingerprints_df)
    actual = [
        (doc_id, list(map(tuple, entries)))
        for doc_id, entries in fingerprints_df.collect()
    ]
    assert_rows(
        actual, [(row[0], reference_winnowing(row[1], k, window)) for row in rows]
    )


def test_detects_every_shared_passage_at_guarantee_threshold(spark):
    guarantee_threshold = winnowing.NGRAM_SIZE + winnowing.WINDOW_SIZE - 1
    rows = [
        (
            n,
            f"{generate_text(1000 + n, n)} {passage} {generate_text(2000 + n, 9)}",
            f"{generate_text(3000 + n, 30)} {passage}",
        )
        for n, passage in enumerate(
            generate_text(seed, guarantee_threshold) for seed in range(200)
        )
    ]
    pairs_df = spark.createDataFrame(rows, "start long, a string, b string")
    matches_df = pairs_df.select(
        "start", shared_positions(fingerprint(col("a")), fingerprint(upper("b")))
    )
    for start, positions in matches_df.collect():
        assert positions and all(
            start <= position < start + winnowing.WINDOW_SIZE for position in positions
        )


def test_shared_positions_match_brute_force(spark):
    long_text = generate_text(1, 60_000)
    passage = generate_text(2, 50)
    rows = [
        (f"{passage} {long_text} {passage}", f"{long_text[100_000:]} {passage}"),
        (passage, long_text),
        (None, None),
        ("a", "a"),
    ]
    fingerprints_df = spark.createDataFrame(rows).select(
        *(fingerprint(col(name)).alias(name) for name in ("_1", "_2"))
    )
    for (a, b), (actual,) in zip(
        rows, fingerprints_df.select(shared_positions(col("_1"), col("_2"))).collect()
    ):
        b_hashes = dict(reference_winnowing(b, 4, 8))
        assert actual == [
            position
            for ngram_hash, position in reference_winnowing(a, 4, 8)
            if ngram_hash in b_hashes
        ]


def test_jaccard_similarity_approximates_text_overlap(spark):
    full_text = generate_text(1, 4000)
    half_text = generate_text(1, 2000)
    unrelated_text = generate_text(2, 99)
    rows = [
        (full_text, full_text, 1.0),
        (full_text, half_text, 0.5),
        (full_text, unrelated_text, 0.0),
        (None, "", 1.0),
        ("a", "", 0.0),
    ]
    fingerprints_df = spark.createDataFrame(rows).withColumns(
        {name: fingerprint(col(name)) for name in ("_1", "_2")}
    )
    a, b = col("_1"), col("_2")
    for expected, actual, fingerprints_equal in fingerprints_df.select(
        "_3", jaccard_similarity(a, b), format_fingerprint(a) == format_fingerprint(b)
    ).collect():
        assert actual == pytest.approx(expected, abs=0.03) and fingerprints_equal == (
            expected == 1
        )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
