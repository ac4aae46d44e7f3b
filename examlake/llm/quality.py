"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from examlake.llm.arrays import (
    to_list_array,
    get_string_buffers,
    hash_ngrams,
    hash_words,
    parent_indices,
    iter_chunk_slices,
    split_words,
)
from examlake.llm.documents import nest_original_columns, text_or_empty
from examlake.shipping import register_module_by_value
from examlake.workspace import checkpoint

register_module_by_value(__name__)

FEATURE_BITS = 18
# Word shape code for each byte: letters and digits map to their character class, ASCII punctuation to itself.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
_BYTE_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPE_TABLE[ord("a") : ord("z") + 1] = _BYTE_SHAPE_TABLE[128:] = ord("a")


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate parameters ``alpha`` and ``beta`` and L1/L2 penalties.

    The optimizer state holds the z and n accumulators for each feature.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per hashed feature (2 MB regardless of corpus size)."""

    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                for rows, features, values in _features(texts[chunk]):
                    margins[chunk] += np.bincount(
                        rows, weights.value[features] * values
                    )
            return pa.array(_sigmoid(margins))

        return quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    epochs: int = 4,
    n_shards: int = 4,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a text-only classifier on ``labels`` (``doc_id``, and ``label`` 1 for good or 0 for bad).

    At most ``max_rows`` labels are sampled by id hash. In each epoch, every shard runs online updates
    over its rows, and the shard states are then averaged. Invalid labels, null ids and ids with
    conflicting labels are ignored. Duplicate rows count once. With no labels, all scores are 0.5.
    """
    valid_labels = (
        labels.where(col("label").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    examples = checkpoint(
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id")
        .mapInArrow(
            _build_training_examples,
            "label double, features array<int>, values array<float>",
        )
    )
    state = np.zeros((2, 2**FEATURE_BITS + 1))
    for _ in range(epochs):
        state_bc = docs.sparkSession.sparkContext.broadcast(state)
        shard_states = examples.mapInArrow(
            partial(_train_epoch, start=state_bc, ftrl=ftrl), "state binary"
        ).collect()
        state_bc.unpersist()
        if shard_states:
            state = np.mean(
                [np.frombuffer(row.state) for row in shard_states], axis=0
            ).reshape(state.shape)
    return QualityModel(ftrl.weights(*state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (probability of label 1) for each row. Null text is scored as empty."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, text_or_empty()).alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with all columns unchanged."""
    scored = nest_original_columns(
        docs, model.score(docs.sparkSession, text_or_empty()).alias("score")
    )
    return scored.where(col("score") >= threshold).select("row.*")


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse features as (row indices, feature indices, values).

    The bias comes first, followed by unigrams and bigrams of words and of word shapes. Each of these
    four groups uses its own quarter of the feature space. A value is the square root of the feature's
    relative frequency in its group, so the vector norm is independent of text length.
    """
    yield np.arange(len(texts)), np.full(len(texts), 2**FEATURE_BITS), np.ones(
        len(texts)
    )
    words, word_counts = split_words(texts)
    hashes, bits = hash_words(words), FEATURE_BITS - 2
    groups = [
        (tokens, n)
        for tokens in (hashes, _word_shape_features(words, hashes, word_counts))
        for n in (1, 2)
    ]
    for group, (tokens, n) in enumerate(groups):
        ngrams, ngram_counts = hash_ngrams(tokens, word_counts, n)
        keys = parent_indices(ngram_counts).astype(np.uint32) << bits | (
            ngrams >> 64 - bits
        ).astype(np.uint32)
        keys, frequencies = np.unique(keys, return_counts=True)
        rows = keys >> bits
        yield rows, group << bits | keys & 2**bits - 1, np.sqrt(
            frequencies / ngram_counts[rows]
        )


def _word_shape_features(
    words: pa.Array, hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Encode the classes of each word's first and last bytes, and whether it repeats the previous word.

    These features are independent of vocabulary.
    """
    data, offsets = get_string_buffers(words)
    rows = parent_indices(word_counts)
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    return (
        _BYTE_SHAPE_TABLE[data[offsets[:-1]]] << 9
        | _BYTE_SHAPE_TABLE[data[offsets[1:] - 1]] << 1
        | is_repeat
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            rows, features, values = map(
                np.concatenate, zip(*_features(batch["text"][chunk]))
            )
            order = np.argsort(rows, kind="stable")
            lengths = np.bincount(rows)
            yield pa.record_batch(
                {
                    "label": batch["label"][chunk],
                    "features": to_list_array(
                        features[order].astype(np.int32), lengths
                    ),
                    "values": to_list_array(values[order].astype(np.float32), lengths),
                }
            )


def _train_epoch(
    batches: Iterator[pa.RecordBatch], start: Broadcast, ftrl: Ftrl
) -> Iterator[pa.RecordBatch]:
    state, n_rows = start.value.copy(), 0
    for batch in batches:
        n_rows += len(batch)
        for label, features, values in zip(
            batch["label"].to_pylist(), batch["features"], batch["values"]
        ):
            ftrl.learn(
                state, features.values.to_numpy(), values.values.to_numpy(), label
            )
    if n_rows:
        yield pa.record_batch({"state": [state.tobytes()]})


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
