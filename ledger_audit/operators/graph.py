"""Connected components of a graph given as edges, by alternating stars.

Each round ties every node's larger neighbours to its smallest one, then its smaller
neighbours likewise.  Chains shorten by a factor each round, so a chain of a thousand
nodes takes a few rounds, not a thousand.  Only aggregations with map-side combine and
joins on the node are used: a node with millions of edges costs partial aggregates, and
its join partition can be split.  Edges are checkpointed every round, which cuts the
loop's lineage and lets a lost executor repeat only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.session import checkpoint_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` with ``root``, the smallest of ``src`` and all its ``dst``."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("least"))
    return edges.join(smallest, "src").select("src", "dst", F.least("src", "least").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` (undirected) -> ``(id, component)`` where
    ``component`` is the smallest id of the node's component.

    Runs until the edges no longer change: then each points at its component's smallest node.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = _with_smallest(both).where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        starred = _with_smallest(larger.distinct())
        edges = (starred.select(F.col("dst").alias("src"), F.col("root").alias("dst"))
                 .unionByName(starred.select("src", F.col("root").alias("dst")))
                 .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    return nodes.select("id").distinct().join(edges, F.col("id") == F.col("src"), "left").select(
        "id", F.coalesce("dst", "id").alias("component"))
