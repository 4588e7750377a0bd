"""Connected components of large graphs with DataFrames.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in O(log^2 n)
rounds. Each round is a few grouped aggregates and joins on the node id, and
the edge list is written to the shared work folder every round, so that lineage stays short and a
lost executor recomputes at most one round.

Grouped items are linked as a star to their smallest member, never as all
pairs, so a value shared by a third of all nodes adds one edge per node.

The star centres are hot join keys. Each per-key minimum carries its key as an aggregate
(``key``), which Spark shuffles anew for the join; with both sides shuffled for the join,
adaptive execution can split a hot centre over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.sources.workspace import stored


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (a, b) linking each member of a group to the group's smallest member."""
    low = memberships.groupBy(group).agg(F.min(group).alias("__key"), F.min(node).alias("__low")).drop(group)
    return (memberships.join(low, F.col(group) == F.col("__key"))
            .where(F.col(node) != F.col("__low"))
            .select(F.col(node).alias("a"), F.col("__low").alias("b")))


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _directed(edges)
    m = d.groupBy("u").agg(F.min("u").alias("key"), F.least(F.min("v"), F.min("u")).alias("m")).drop("u")
    out = d.join(m, F.col("u") == F.col("key")).where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _directed(edges).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("u").alias("key"), F.min("v").alias("m")).drop("u")
    out = (d.join(m, F.col("u") == F.col("key")).select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select(F.col("key").alias("a"), F.col("m").alias("b"))))
    out = out.where(F.col("a") != F.col("b"))
    return out.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", max_rounds: int = 100) -> DataFrame:
    """Rows (node, component) where component is the smallest node id of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``.
    Nodes without edges are their own component.
    """
    e = (edges.where(F.col("a") != F.col("b"))
         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    e = stored(e, "graph-edges")
    previous = None
    for _ in range(max_rounds):
        e = stored(_small_star(_large_star(e)), "graph-edges")
        signature = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).collect()[0]
        current = (signature["n"], signature["h"])
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge is (member, smallest id of its component).
    labels = e.groupBy("a").agg(F.min("b").alias("component"))
    return (nodes.join(labels, nodes[node] == labels["a"], "left")
            .select(nodes[node].alias(node), F.coalesce(F.col("component"), nodes[node]).alias("component")))
