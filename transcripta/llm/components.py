"""Connected components of an edge list by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transcripta.llm.scratch import Scratch


def _to_smallest(edges: DataFrame) -> DataFrame:
    """(node, near, least): every directed edge with the smallest id among the node and its neighbours."""
    least = edges.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns a, b): the smallest id reachable from it.

    Each step links the larger neighbours of a node (large star), then the
    smaller ones (small star), to its smallest neighbour, until every node
    hangs directly below its component's smallest id.  Minima are aggregated
    before the shuffle and joined back, so a node with very many neighbours is
    never gathered in one task.  Self-edges, repeated edges and nulls are
    ignored.
    """
    edges = scratch.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())

    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (_to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .where("node <> near").distinct())
        small = _to_smallest(large)
        edges = scratch.keep(
            small.select(F.explode(F.array("near", "node")).alias("node"), F.col("least").alias("near"))
            .where("node <> near").distinct())
        now = state(edges)
        if now == before:
            roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return edges.select("node", F.col("near").alias("component")).union(roots)
        before = now
