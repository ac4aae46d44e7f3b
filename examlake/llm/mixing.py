"""Upsamples and downsamples documents so that each source reaches its target share of the word count."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from examlake.llm.documents import nest_original_columns, sum_by_source, text_or_empty
from examlake.operators.joins import join_null_safe
from examlake.workspace import scratch_table


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration that determines how much each source contributes to the mix.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. The total word budget is ``budget`` times the corpus word count. Each
    source is capped at ``max_repeats`` times its size; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        if isinstance(self.weights, Mapping):
            weights = {source: self.weights.get(source, 0) for source in sizes}
        else:
            weights = dict(zip(sizes, cycle(self.weights)))
        if (
            len(weights) < len(sizes)
            or min([self.budget, self.max_repeats, *weights.values()]) < 0
        ):
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )
        targets = dict.fromkeys(sizes, 0.0)
        remaining_words = self.budget * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Sorting by size-to-weight ratio processes all sources that hit their cap before any that do not.
        for source in sorted(
            filter(weights.get, sizes), key=lambda name: sizes[name] / weights[name]
        ):
            allocation = (
                remaining_words
                * weights[source]
                / max(remaining_weight, weights[source])
            )
            targets[source] = min(allocation, float(self.max_repeats * sizes[source]))
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def count_words(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies, plus
    one more with probability equal to the fractional part. Sampling hashes the seed and id, so it is consistent
    across reruns and across rows with the same id; rows with a null id use their text instead. A null
    source is treated as a regular source, null text has size 0, and sources with no words are not sampled.
    """
    return _with_copy_counts(
        scratch_table(docs.select(*_size_columns())), mixture
    ).drop("lot")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, shuffling the rows to spread out each document's copies."""
    plan = _with_copy_counts(
        nest_original_columns(docs, *_size_columns()), mixture
    ).where("copies > 0")
    copies = plan.select(
        "row", "lot", explode(sequence(lit(1), "copies")).alias("copy")
    )
    keyed_copies = copies.select(
        "row", xxhash64(lit(mixture.seed), "lot", "copy").alias("place")
    )
    return (
        keyed_copies.hint("rebalance", "place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def _size_columns() -> list[Column]:
    size = count_words(text_or_empty()).alias("size")
    doc_id = col("doc_id").cast("long")
    sampling_key = coalesce(doc_id, xxhash64(text_or_empty())).alias("lot")
    return [doc_id, col("source").cast("string"), size, sampling_key]


def _with_copy_counts(sized_docs: DataFrame, mixture: Mixture) -> DataFrame:
    source_sizes = sum_by_source(sized_docs, "size")
    targets = pa.table(
        [
            list(source_sizes),
            list(source_sizes.values()),
            list(mixture.targets(source_sizes).values()),
        ],
        schema=pa.schema(
            {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
        ),
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(mixture.seed), "lot"), 11) / 2.0**53
    lookup = broadcast(sized_docs.sparkSession.createDataFrame(targets))
    n_copies = floor(sampling_rate) + (uniform_draw < sampling_rate % 1).cast("long")
    return join_null_safe(sized_docs, lookup, ["source"], "left").withColumn(
        "copies", n_copies
    )
