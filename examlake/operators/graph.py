"""Iterative graph algorithms. Each iteration is checkpointed, so executor loss costs at most one iteration."""

from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    try_add,
    when,
)

from examlake.operators.joins import (
    SALT_COLUMN,
    replicate_per_salt,
    find_hot_keys,
    join_lookup,
    assign_salt,
)
from examlake.session import get_shuffle_partitions
from examlake.workspace import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each unique ``node`` by following ``parent`` references.

    A node whose parent is null or unknown is a root. Nodes on or leading into a cycle get nulls.
    Uses pointer jumping, so a chain of n nodes takes log2(n) iterations.
    ``nodes`` is read several times and should be materialized.
    """
    children = nodes.select("node", col("parent").alias("ancestor")).dropna()
    known_nodes = nodes.select(col("node").alias("ancestor"))
    edges = join_lookup(children, known_nodes, ["ancestor"], "left_semi")
    n_unresolved = count_if(~col("done"))
    state = checkpoint_with_metrics(
        edges.withColumns({"depth": lit(1), "done": lit(False)}), open=n_unresolved
    )
    # Each iteration resolves at least one node, until only nodes on or leading into a cycle remain.
    prev_unresolved = None
    while state.metrics["open"] not in (0, prev_unresolved):
        prev_unresolved = state.metrics["open"]
        ancestors = state.derive(
            state.frame.toDF("ancestor", "_next", "_depth", "_done")
        )
        advanced = join_lookup(
            state.frame.where("NOT done"), ancestors, ["ancestor"]
        ).select(
            "node",
            coalesce("_next", "ancestor"),
            try_add("depth", coalesce("_depth", lit(0))),
            coalesce("_done", lit(True)),
        )
        next_state = state.frame.where("done").union(advanced).hint("rebalance")
        state = checkpoint_with_metrics(next_state, scratch_table, open=n_unresolved)
    is_root = col("done").isNull()
    return (
        nodes.select("node")
        .join(state.frame, "node", "left")
        .select(
            "node",
            when(is_root, col("node")).when(col("done"), col("ancestor")).alias("root"),
            when(is_root, 0).when(col("done"), col("depth")).alias("depth"),
        )
    )


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` in ``links`` (``source``, ``target``, ``weight``).

    A rank is a base rank common to all nodes plus the inflow from incoming links. Ranks sum to one, so
    the base rank is derived from the total inflow, and dangling nodes need no separate pass.
    Only nodes with incoming links are carried between iterations.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration.")
    links = checkpoint(links)
    nodes = checkpoint_with_metrics(
        links.select(explode(array("source", "target")).alias("node")).distinct()
    )
    if not nodes.n_rows:
        return nodes.frame.withColumn("rank", lit(0.0))
    outgoing_weights = links.groupBy("source").agg(F.sum("weight").alias("_total"))
    transitions = checkpoint(
        join_lookup(links, outgoing_weights, ["source"]).select(
            col("source").alias("node"),
            "target",
            (damping * col("weight") / col("_total")).alias("share"),
        )
    )

    base_rank, inflow = 1 / nodes.n_rows, None
    with closing(_OutgoingLinks(transitions)) as outgoing:
        for _ in range(iterations):
            sources = (
                outgoing.with_inflow(inflow)
                if inflow
                else transitions.withColumn("inflow", lit(0.0))
            )
            contribution = col("share") * _rank(base_rank)
            next_inflow = (
                sources.groupBy("target")
                .agg(F.sum(contribution))
                .toDF("node", "inflow")
            )
            inflow = checkpoint_with_metrics(next_inflow, total=F.sum("inflow"))
            base_rank = (1 - inflow.metrics["total"]) / nodes.n_rows
    return nodes.frame.join(inflow.frame, "node", "left").select(
        "node", _rank(base_rank).alias("rank")
    )


def _rank(base_rank: float) -> Column:
    return base_rank + coalesce("inflow", lit(0.0))


class _OutgoingLinks:
    """Joins each iteration's inflow to the links, shuffling the links at most once across all iterations."""

    def __init__(self, links: DataFrame):
        self._links = links
        self._hot_sources = self._placed = None

    def with_inflow(self, inflow: Measured) -> DataFrame:
        if inflow.fits_broadcast:
            return self._links.join(broadcast(inflow.frame), "node", "left")
        join_keys = ["node", SALT_COLUMN]
        if self._placed is None:
            self._hot_sources = find_hot_keys(self._links, ["node"])
            salted = assign_salt(self._links, ["node"], self._hot_sources)
            partitioned = salted.repartition(
                get_shuffle_partitions(salted.sparkSession), *join_keys
            )
            # Cache only to preserve the partitioning. Lost partitions are recomputed from the checkpointed links.
            self._placed = partitioned.sortWithinPartitions(*join_keys).persist()
            self._placed.count()
        return self._placed.join(
            replicate_per_salt(inflow.frame, ["node"], self._hot_sources),
            join_keys,
            "left",
        )

    def close(self) -> None:
        if self._placed is not None:
            self._placed.unpersist()
