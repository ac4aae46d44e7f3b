"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact multiset Jaccard verification.

Buckets are never truncated or expanded into all pairs:

1. Texts with identical shingles are collapsed into a single node.
2. Each bucket member is compared with the bucket's most central member. This resolves a cluster
   of near duplicates in time linear in its size.
3. If a bucket still spans several clusters, members outside the largest cluster are compared with all
   members of the bucket, unless their shingle counts rule out any match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from examlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix,
    iter_chunk_slices,
    start_offsets,
)
from examlake.llm.bag_minhash import ShingleBags, compute_signatures
from examlake.llm.components import connected_components
from examlake.llm.documents import ROW_KEY, filter_kept_rows, row_key, text_or_empty
from examlake.llm.verification import find_links, find_isolated_nodes
from examlake.operators.joins import join_lookup
from examlake.shipping import register_module_by_value
from examlake.workspace import Measured, checkpoint_with_metrics, scratch_table

register_module_by_value(__name__)

_BAG_HASH_COLUMNS = ("bag_high", "bag_low")
_SKETCH_SCHEMA = "doc_id long, text_key long, bag_high long, bag_low long, size long, buckets array<long>"


@dataclass(frozen=True)
class NearDedupConfig:
    """Configuration for near-duplicate detection.

    Texts are near duplicates when the Jaccard similarity of their shingle multisets is at least ``threshold``.
    LSH misses a pair with similarity s with probability (1 - s ** band_slots) ** n_bands. With the defaults,
    that is 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9; a lower threshold needs shorter bands.
    ``block_shingles`` only controls the size of the verification tasks and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 6
    block_shingles: int = 250_000

    def __post_init__(self):
        sizes = (self.shingle_words, self.n_bands, self.band_slots, self.block_shingles)
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all sizes are positive."
            )


def cluster_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each document.

    A cluster is a connected component of near-duplicate pairs. Its id is its smallest ``doc_id``, and exactly
    one row with that id is ``kept``; a null id is kept only if the cluster has no non-null id. Text is lowercased
    and split on ASCII whitespace. A text shorter than one shingle only matches texts with the same words,
    so all null and blank texts form one cluster. Duplicate rows are counted individually.
    """
    return _assign_clusters(docs, nearness).drop("text_key")


def drop_near_duplicates(
    docs: DataFrame, nearness: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all columns unchanged."""
    return filter_kept_rows(
        docs, _assign_clusters(docs, nearness).where("class_size > 1")
    )


def _assign_clusters(docs: DataFrame, nearness: NearDedupConfig) -> DataFrame:
    texts = docs.select(*row_key(), text_or_empty().alias("text"))
    raw_sketches = texts.mapInArrow(
        partial(_compute_sketches, nearness=nearness), _SKETCH_SCHEMA
    )
    # Materialize the generated row ids before using them, so that task retries cannot change them.
    sketches = scratch_table(
        raw_sketches.withColumn("number", monotonically_increasing_id())
    )
    bag_groups = sketches.groupBy(*_BAG_HASH_COLUMNS).agg(
        F.min("number").alias("node"), count("*").alias("n")
    )
    doc_nodes = join_lookup(
        sketches, bag_groups.where("n > 1").drop("n"), _BAG_HASH_COLUMNS
    )
    doc_nodes = doc_nodes.withColumn("node", coalesce("node", "number"))

    components = _cluster_nodes(doc_nodes.where("node = number"), texts, nearness)
    members = _with_component_labels(
        doc_nodes.select(*ROW_KEY, "number", "node"), components
    )
    canonical_row_id = min_by("number", struct(isnull("doc_id"), *ROW_KEY, "number"))
    clusters = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        count("*").alias("class_size"),
        canonical_row_id.alias("first"),
    )
    return join_lookup(members, clusters.where("class_size > 1"), ["label"]).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (coalesce("first", "number") == col("number")).alias("kept"),
        "text_key",
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, nearness: NearDedupConfig
) -> Measured:
    """Compute the connected components of the near-duplicate pairs of ``nodes`` that share an LSH bucket."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .where("n_members > 1")
    )
    bucket_members = scratch_table(
        join_lookup(node_buckets, shared_buckets, ["bucket"], "inner").withColumn(
            "centrality", F.sum("n_members").over(Window.partitionBy("node"))
        )
    )
    candidate_keys = nodes.select(*ROW_KEY, "node", "size").join(
        bucket_members, "node", "left_semi"
    )
    candidate_texts = join_lookup(texts, candidate_keys, ROW_KEY, "inner").select(
        "node", "size", "text"
    )
    candidates = scratch_table(candidate_texts.distinct())
    similarity_kwargs = {
        "threshold": nearness.threshold,
        "shingle_words": nearness.shingle_words,
    }
    find_edges = partial(
        find_links,
        texts=candidates,
        block_shingles=nearness.block_shingles,
        **similarity_kwargs,
    )

    centers = bucket_members.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("group")
    )
    star_groups = (
        join_lookup(bucket_members, centers, ["bucket"])
        .select("group", "node")
        .distinct()
    )
    star_groups = star_groups.withColumns(
        {"label": col("node"), "probe": col("node") == col("group")}
    )
    components = connected_components(find_edges(star_groups))

    unresolved = checkpoint_with_metrics(
        _unresolved_bucket_members(bucket_members, components), scratch_table
    )
    if not unresolved.n_rows:
        return components
    isolated_nodes = find_isolated_nodes(
        candidates.join(unresolved.frame, "node", "left_semi"), **similarity_kwargs
    )
    members_to_verify = scratch_table(
        unresolved.frame.join(isolated_nodes, "node", "left_anti")
    )
    return connected_components(find_edges(members_to_verify).union(components.frame))


def _unresolved_bucket_members(
    bucket_members: DataFrame, components: Measured
) -> DataFrame:
    """Return the members of buckets that span several clusters and still contain unverified pairs.

    Buckets with the same largest cluster are merged to avoid shuffling a very large cluster once per band.
    """
    members = _with_component_labels(
        bucket_members.where("n_members > 2").select("bucket", "node"), components
    )
    largest_clusters = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("label", struct("count", "label")).alias("group"),
            count("*").alias("n_classes"),
        )
        .where("n_classes > 1")
    )
    unresolved = (
        join_lookup(members, largest_clusters, ["bucket"], "inner")
        .select("group", "node", "label")
        .distinct()
    )
    return unresolved.withColumn("probe", col("label") != col("group"))


def _with_component_labels(df: DataFrame, components: Measured) -> DataFrame:
    joined = join_lookup(df, components, ["node"])
    return joined.withColumn("label", coalesce("least", "node")).drop("least")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], nearness: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit shingle digest, shingle count and LSH bucket for every band."""
    n_slots = nearness.n_bands * nearness.band_slots
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            bags = ShingleBags(batch["text"][chunk], nearness.shingle_words)
            occurrences, offsets = bags.occurrences(), start_offsets(bags.sizes)
            digest = [
                np.add.reduceat(mix(hashes), offsets).view(np.int64)
                for hashes in (occurrences, ~occurrences)
            ]
            slot_hashes = mix(
                compute_signatures(bags, n_slots)
                + np.arange(n_slots, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            buckets = (
                slot_hashes.reshape(-1, nearness.band_slots).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name][chunk] for name in ROW_KEY},
                    **dict(zip(_BAG_HASH_COLUMNS, digest)),
                    "size": bags.sizes,
                    "buckets": to_list_array(
                        buckets, np.full(len(offsets), nearness.n_bands)
                    ),
                }
            )
