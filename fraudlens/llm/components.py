"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.tables import stored


def _to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Hangs the neighbours of each node ``a`` on the least node among them and ``a``.

    With ``larger_only`` only those neighbours that are larger than ``a`` move.
    """
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = pairs.where("b > a") if larger_only else pairs
    moved = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = moved if larger_only else moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("above")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("above")))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return nodes.where("above > 1 or (above = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) for every node that ``edges`` (a, b) names.

    Alternates two steps until a star remains for each component: hang all larger neighbours
    of a node on its least neighbour, then hang each node and its smaller neighbours on the
    least of them. The rounds needed grow with the logarithm of a component's size, and every
    round is written to shared storage. Edges that are such stars already need none.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while not _finished(edges := stored(edges, "component-edges")):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, larger_only=True)
        edges = _to_least(larger, larger_only=False)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
