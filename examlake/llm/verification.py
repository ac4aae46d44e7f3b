"""Verify candidate duplicates by exact multiset overlap, in bounded tasks and without materializing pairs."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from examlake.llm.arrays import (
    to_list_array,
    parent_indices,
    iter_chunk_slices,
    start_offsets,
)
from examlake.llm.bag_minhash import ShingleBags
from examlake.operators.joins import join_lookup
from examlake.session import get_shuffle_partitions
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

# Fixed per-text overhead, added to the shingle count so that blocks of very short texts stay bounded too.
_TEXT_COST = 100


def find_links(
    seats: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all labels that have similar texts in the same group.

    ``seats`` assigns each ``node`` of ``texts`` to a candidate ``group``, along with the ``label`` of its
    known component. Each ``probe`` is compared with its whole group; other nodes are compared only with
    the probes. Groups are split into tiles that pair one block of probes with one block of members,
    each block holding about ``block_shingles`` shingles.
    """
    cost = col("size") + _TEXT_COST
    tile_grids = (
        seats.join(texts.select("node", "size"), "node")
        .groupBy("group")
        .agg(
            ceil(F.sum(when(col("probe"), cost)) / block_shingles).alias("n_rows"),
            ceil(F.sum(cost) / block_shingles).alias("n_columns"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .where("mixed AND n_rows > 0")
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(F.hash("node"), n_columns)
    member_tiles = transform(
        _index_range(n_rows), lambda row_index: row_index * n_columns + column
    )
    probe_tiles = transform(
        _index_range(n_columns), lambda column_index: row * n_columns + column_index
    )
    tiles = when(col("probe"), array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    is_tile_probe = col("probe") & (floor(col("tile") / n_columns) == row)
    exact_threshold = Fraction(threshold).limit_denominator()
    return (
        join_lookup(seats, tile_grids, ["group"], "inner")
        .join(texts.select("node", "text"), "node")
        .withColumn("tile", explode(tiles))
        .select("group", "tile", "label", is_tile_probe.alias("probe"), "text")
        .repartition(get_shuffle_partitions(seats.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(
            partial(
                _verify_candidate_batches,
                threshold=exact_threshold,
                shingle_words=shingle_words,
            ),
            "a long, b long",
        )
    )


def find_isolated_nodes(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each ``node`` with too many unshared shingles to reach ``threshold`` with any other text.

    A single shingle count can thus prune many texts that only share a passage, with no pairwise comparison.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                bags = ShingleBags(batch["text"][chunk], shingle_words)
                shingles = to_list_array(bags.occurrences().view(np.int64), bags.sizes)
                yield pa.record_batch(
                    {"node": batch["node"][chunk], "shingles": shingles}
                )

    return (
        texts.select("node", "text")
        .mapInArrow(extract_shingles, "node long, shingles array<long>")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_texts"), F.min("node").alias("node"))
        .where("n_texts = 1")
        .groupBy("node")
        .count()
        .join(texts.select("node", "size"), "node")
        .where(col("size") - col("count") < floor(threshold * col("size")))
        .select("node")
    )


def _index_range(n: Column) -> Column:
    return sequence(lit(0), n - 1)


def _verify_candidate_batches(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                *columns, texts = batch[chunk].columns
                bags = ShingleBags(texts, shingle_words)
                shingles_per_text = np.split(
                    bags.occurrences(), start_offsets(bags.sizes)[1:]
                )
                yield from zip(
                    *(column.to_pylist() for column in columns), shingles_per_text
                )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(), itemgetter(0, 1)):
            _, _, labels, is_probe, bags = zip(*tile)
            yield from _find_edges_in_tile(np.array(labels), is_probe, bags, threshold)

    for edges in batched(iter_edges(), 10_000):
        yield pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)], ["a", "b"]
        )


def _find_edges_in_tile(
    labels: np.ndarray,
    is_probe: tuple[bool, ...],
    bags: tuple[np.ndarray, ...],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield edges between the labels of similar texts in one tile.

    Components are merged as edges are found, so a tile yields fewer edges than it has texts.
    """
    sizes = np.array([len(bag) for bag in bags])
    _, shingle_ids, counts = np.unique(
        np.concatenate(bags), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    text_indices = parent_indices(sizes)[is_shared]
    n_shared = np.bincount(text_indices, minlength=len(bags))
    starts = start_offsets(n_shared)
    numerator, denominator = threshold.as_integer_ratio()
    for probe in np.flatnonzero(is_probe):
        min_overlap = -(
            -numerator * (sizes + sizes[probe]) // (numerator + denominator)
        )
        is_candidate = (labels != labels[probe]) & (
            np.minimum(n_shared, n_shared[probe]) >= min_overlap
        )
        if not is_candidate.any():
            continue
        in_probe = np.zeros(len(counts), bool)
        in_probe[shingle_ids[starts[probe] : starts[probe] + n_shared[probe]]] = True
        overlaps = np.bincount(text_indices[in_probe[shingle_ids]], minlength=len(bags))
        matched_labels = np.unique(labels[is_candidate & (overlaps >= min_overlap)])
        yield from ((int(labels[probe]), label) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[probe]
