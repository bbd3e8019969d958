"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the edges ``(a, b)`` that isn't the least of its component with that least node.

    Returns ``node`` and ``label``. Alternating stars: each node first links its larger neighbours to its
    least neighbour, then its smaller ones, until only stars around the least nodes remain. That takes about
    as many passes as the logarithm of the longest path; each pass is written to shared storage. No node's
    neighbours are gathered in one place: both steps are a minimum by key and a join.
    """
    stars = written(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).where("node <> label").distinct(), "edges"
    )
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("label").alias("node"), F.col("node").alias("label")))
        # Written, so that the join can split a node with very many neighbours.
        least = written(both.groupBy("node").agg(F.min("label").alias("least")).withColumn("least", F.least("node", "least")), "least-neighbours")
        large = both.where("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label")).distinct()
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        pairs = large.join(least, "node")
        small = pairs.select(F.col("label").alias("node"), F.col("least").alias("label")).where("node <> label")
        stars = written(small.unionByName(least.select("node", F.col("least").alias("label"))).distinct(), "stars")
    return stars


def _digest(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    hashed = F.xxhash64("node", "label")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 8))).first())
