import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from examlake.llm import jobs
from examlake.llm.arrays import hash_words
from examlake.llm.quality import (
    Ftrl,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from examlake.sources.tables import load_table
from tests.llm.support import ROWS_WITH_INVALID_KEYS, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_accuracy(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        load_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.97 and positive_rate_by_label[0] <= 0.1


def test_ftrl_update_matches_published_algorithm():
    ftrl = Ftrl(alpha=0.3, beta=1, l1=0.2, l2=0.5)
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6
    for _ in range(100):
        features, values, label = (
            rng.choice(6, 3, replace=False),
            rng.random(3),
            int(rng.integers(2)),
        )
        ftrl.learn(state, features, values, label)
        w = [
            (
                0
                if abs(z[i]) <= 0.2
                else (math.copysign(0.2, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.3 + 0.5)
            )
            for i in features
        ]
        error = 1 / (1 + math.exp(-np.dot(w, values))) - label
        for i, weight, gradient in zip(features, w, error * values):
            z[i] += (
                gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.3 * weight
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_model_learns_word_order_regardless_of_partitioning(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 3)} {'good not' if n % 2 else 'not good'} {generate_text(-n, 3)}",
        )
        for n in range(1, 500)
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(1, 400)], LABELS_SCHEMA
    )
    model = train_quality_model(
        documents(spark, rows), labels_df, max_rows=300, epochs=2
    )
    held_out_scores = score_quality(documents(spark, rows[400:]), model).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in held_out_scores)
    retrained_model = train_quality_model(
        documents(spark, rows[::-1] * 2, 5),
        labels_df.union(labels_df),
        max_rows=300,
        epochs=2,
    )
    assert (model.weights == retrained_model.weights).all()


def test_scores_and_filters_edge_case_rows_preserving_all_columns(spark):
    docs_df = documents(spark, ROWS_WITH_INVALID_KEYS)
    labels = [
        (0, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (9, 0),
        (10, 0),
        (11, 1),
        (12, 1),
        (50, 1),
        (99, 1),
    ]
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), epochs=2
    )
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(ROWS_WITH_INVALID_KEYS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[0] == dict(scores)[1] < 0.5 < dict(scores)[13]
    filtered_rows = filter_by_quality_score(docs_df, model, 0.5).collect()
    assert len(filtered_rows) == sum(row.score >= 0.5 for row in scores) and set(
        filtered_rows
    ) <= set(docs_df.collect())


def test_empty_training_set_gives_neutral_score(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), epochs=1
    )
    assert score_quality(documents(spark, [(1, "any")]), model).first().score == 0.5


def test_word_hashes_are_distinct_and_position_independent():
    words = [
        *set(generate_text(0, 20_000).split()),
        "\0",
        "\0\0",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "é" * 999,
    ]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert (hash_words(pa.array(["x", *words[::-1]])[1:]) == hashes[::-1]).all()
