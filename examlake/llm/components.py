"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from examlake.operators.joins import join_lookup
from examlake.shipping import register_module_by_value
from examlake.workspace import Measured, checkpoint_with_metrics, scratch_table

register_module_by_value(__name__)

_BATCHES_PER_CHUNK = 100


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 100_000
) -> Measured:
    """Map each ``node`` in the edges (``a``, ``b``) to ``least``, the minimum node of its component.

    The minimum node itself is omitted. Each task first computes components over its local edges, which
    saves most iterations. The edge count never grows, a chain of n nodes takes about log(n) iterations,
    and no node's adjacency list is collected in one place. Every iteration is checkpointed, so losing
    an executor recomputes at most one.
    """
    input_checkpoint = checkpoint_with_metrics(input_edges, scratch_table)
    directed_edges = input_checkpoint.frame.coalesce(
        input_checkpoint.n_rows // edges_per_task + 1
    ).mapInArrow(_find_local_components, "node long, least long")
    while True:
        edge_checkpoint = checkpoint_with_metrics(directed_edges, scratch_table)
        edges = edge_checkpoint.frame
        node_stats = checkpoint_with_metrics(
            edges.union(edges.select("least", "node"))
            .groupBy("node")
            .agg(
                least(F.min("least"), "node").alias("lowest"),
                count("*").alias("degree"),
            ),
            unsettled=count_if((col("lowest") < col("node")) & (col("degree") > 1)),
        )
        if not node_stats.metrics["unsettled"]:
            return edge_checkpoint
        # Connect each node's larger (large-star), then smaller (small-star) neighbours to its neighbourhood minimum.
        edges = join_lookup(edges.toDF("larger", "node"), node_stats, ["node"])
        edges = edges.select(col("larger").alias("node"), col("lowest").alias("least"))
        min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
        source_node = when(col("least") == col("lowest"), col("node")).otherwise(
            col("least")
        )
        directed_edges = (
            join_lookup(edges, min_neighbours, ["node"])
            .select(source_node, "lowest")
            .toDF("node", "least")
            .distinct()
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Connect each node directly to its component's minimum node within a bounded chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[node_indices].reshape(2, -1), axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        is_non_root = nodes != nodes[parents]
        yield pa.record_batch(
            {"node": nodes[is_non_root], "least": nodes[parents][is_non_root]}
        )
