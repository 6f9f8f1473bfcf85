"""Connected components of a graph of any size, by alternating star steps.

A large-star step links each node's larger neighbours to the smallest node
around it, a small-star step does so for the smaller ones. Repeated in turn, they
turn every component into a star around its smallest node. Hubs never gather in
one task: the smallest neighbour is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    pairs = edges.union(turned) if large else edges.union(turned).where("a > b")
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = pairs.join(least, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b: bigint); a component is its smallest node.

    Each round's edges are checkpointed in the session's shared checkpoint folder.
    Nodes without an edge to another node are left out.
    """
    edges = edges.where("a != b").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if (row.n, row.x) == state:
            break
        state = (row.n, row.x)
        edges = _star(_star(edges, large=True), large=False).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
