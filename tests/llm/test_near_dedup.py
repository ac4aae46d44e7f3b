import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from examlake.llm import jobs
from examlake.llm.bag_minhash import ShingleBags, compute_signatures
from examlake.llm.components import connected_components
from examlake.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from examlake.llm.verification import find_isolated_nodes
from tests.llm.support import (
    ROWS_WITH_INVALID_KEYS,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_rows


def count_ngrams(text, n=5):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)))


def weighted_jaccard_similarity(a, b):
    intersection_size = (a & b).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def reference_near_dedup(rows):
    bags, labels = [count_ngrams(row[1]) for row in rows], list(range(len(rows)))
    inverted_index = defaultdict(list)
    for row_index, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(row_index)
    for a, b in {
        pair
        for row_indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(row_indices, 2)
    }:
        if (
            labels[a] != labels[b]
            and weighted_jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    clusters = defaultdict(list)
    for label, row in zip(labels, rows):
        clusters[label].append(row[0])
    for ids in clusters.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "a, b",
    [
        pytest.param(generate_text(1, 300), generate_text(1, 200), id="sets"),
        pytest.param("x " * 1000, "x " * 700, id="one heavy word"),
        pytest.param(
            "x " * 37 + "y " * 5 + "z",
            "x " * 21 + "y " * 11 + "w w",
            id="mixed weights",
        ),
        pytest.param("x", "x x x", id="tiny"),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(a, b):
    signature_a, signature_b = compute_signatures(
        ShingleBags(pa.array([a, b]), 1), 16_384
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weighted_jaccard_similarity(count_ngrams(a, 1), count_ngrams(b, 1)), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(n, n % 40) * (1 + n % 3) for n in range(100)]
    batch_signatures = compute_signatures(ShingleBags(pa.array(texts), 5), 64)
    assert all(
        (compute_signatures(ShingleBags(pa.array([text]), 5), 64) == signature).all()
        for text, signature in zip(texts, batch_signatures)
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    assert_rows(jobs.near_copies(spark, sample_dir), reference_near_dedup(rows))


def test_skewed_buckets_transitive_chains_and_edge_cases_match_brute_force(
    spark, as_if_large
):
    chain_words = generate_text(12, 260).split()
    texts = [
        *(apply_random_edits(generate_text(10, 200), 1 + n % 5, n) for n in range(150)),
        *(
            f"{generate_text(11, 100)} {generate_text(100 + n // 2, 40)} end{n}"
            for n in range(80)
        ),
        *(" ".join(chain_words[n : n + 100]) for n in range(0, 160, 8)),
        # A pair with similarity exactly 0.8, a pair just below it, and texts that differ only in shingle counts.
        *(
            generate_text(13, 84),
            generate_text(13, 104),
            generate_text(14, 83),
            generate_text(14, 104),
            "ha " * 50,
            "ha " * 60,
            "ha " * 90,
        ),
    ]
    rows = ROWS_WITH_INVALID_KEYS + list(enumerate(texts, 100))
    assert_rows(
        cluster_near_duplicates(
            documents(spark, rows), NearDedupConfig(block_shingles=8000)
        ),
        reference_near_dedup(rows),
    )


def test_nodes_sharing_only_boilerplate_are_isolated(spark):
    texts = [
        f"{generate_text(0, 100)} {generate_text(1 + min(n, 98), 40)}"
        for n in range(100)
    ]
    nodes_df = spark.createDataFrame(
        [(n, 136, text) for n, text in enumerate(texts)],
        "node long, size long, text string",
    )
    assert_rows(find_isolated_nodes(nodes_df, 0.8, 5), [(n,) for n in range(98)])


@pytest.mark.parametrize("links_per_task", [50, 1000])
def test_connected_components_of_path_and_star_graphs(spark, links_per_task):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(100, 400)),
        (5000, 5000),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").repartition(8)
    assert_rows(connected_components(edges_df, links_per_task).frame, expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
