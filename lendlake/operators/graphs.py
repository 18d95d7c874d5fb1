"""Graph traversals of unbounded depth, with an iteration count logarithmic in the path length.

Each iteration is checkpointed to shared storage. This truncates lineage, tolerates executor
loss, and lets adaptive query execution (AQE) split skewed joins on high-degree nodes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.sets import union_all
from lendlake.session import checkpoint_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) labels for the undirected ``edges`` (``a``, ``b``).

    Each component is labelled with one of its nodes. Nodes with only a self-loop are omitted.

    Each iteration merges every node into the minimum of itself and its neighbours. Odd iterations
    compare hashes, which shrinks any graph by a constant factor on average, so the total cost is
    a small multiple of the first iteration (randomised contraction; Bögeholz, Brand and Todor,
    ICDE 2020). Even iterations compare node IDs, which contracts a star centred on its minimum
    node in one step.
    """
    contractions = []
    edges = _canonicalize_edges(edges)
    for seed in count():
        contractions.append(checkpoint_as_table(_label_by_min_neighbour(edges, seed)))
        edges = _canonicalize_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    while contractions:
        labels = _relabel(contractions.pop(), "component", labels)
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_as_table(ordered.filter(F.col("a") != F.col("b")).distinct())


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column):
        return F.xxhash64(F.lit(seed), column) if seed % 2 else F.col(column)

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Find the terminal node for each node in ``edges`` (``node``, ``next``; one row per node).

    Returns (``node``, ``end``, ``hops``), where ``end`` is the first node reached that has no
    outgoing edge. Both ``end`` and ``hops`` are null if the path enters a cycle.

    Uses pointer jumping: each iteration doubles the length of the unresolved paths. If any of
    them has a terminal node, at least one resolves in the next iteration, so an iteration that
    resolves none proves that all remaining paths enter a cycle.
    """
    non_terminal_nodes = edges.select(
        F.col("node").alias("end"), F.lit(True).alias("continues")
    )
    paths = checkpoint_as_table(
        edges.select(
            "node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops")
        )
        .join(non_terminal_nodes, "end", "left")
        .select("node", "end", "hops", F.col("continues").isNull().alias("finished"))
    )
    resolved = []
    previous_unresolved_count = None
    while True:
        resolved.append(paths.filter("finished"))
        unresolved = paths.filter(~F.col("finished"))
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_unresolved_count):
            return union_all([*resolved, unresolved.select("node")]).drop("finished")
        previous_unresolved_count = unresolved_count
        paths = checkpoint_as_table(
            _extend_paths(unresolved, union_all([*resolved, unresolved]))
        )


def _extend_paths(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    joined = unresolved.alias("head").join(
        all_paths.alias("tail"), F.col("head.end") == F.col("tail.node")
    )
    hops = F.col("head.hops") + F.col("tail.hops")
    return joined.select("head.node", "tail.end", hops.alias("hops"), "tail.finished")
