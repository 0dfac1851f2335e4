"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b), component being its smallest node.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. The number of rounds grows with the logarithm of
    the longest path. A node's neighbours are joined, never gathered, so one may have any number.
    Self-loops keep a lone node in the result.
    """
    loops = edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct()
    current = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            least.select("a", F.col("m").alias("b")))
        current = materialize(small.where("a <> b").distinct(), "edges")
        # Every round lowers the sum of the edges' smaller ends or leaves the stars as they are.
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return loops.join(current.select(F.col("a").alias("node"), F.col("b").alias("component")),
                      "node", "left").select("node", F.coalesce("component", "node").alias(
                          "component"))
