"""Connected components of a graph of any size, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest one."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
    return both.join(least, both["a"] == least["node"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest one."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
    near = edges.join(least, edges["a"] == least["node"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least).where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots.

    ``root`` is the smallest node that can be reached. Large-star and small-star
    steps alternate until every node points at its root (Kiveris et al.,
    *Connected Components in MapReduce and Beyond*, 2014); each round is cut off
    by a checkpoint in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
