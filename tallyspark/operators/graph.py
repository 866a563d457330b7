"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """Give every node in ``links`` (columns a, b; a link has no direction) its component.

    Returns (node, component), where component is the smallest node reachable.
    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, so the links shrink to stars after about log(n) rounds.
    Only minimums per node are aggregated; no neighbour list is ever gathered.
    Links of a node with itself are ignored, so such a node alone is absent.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        after = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        edges = joined.select("a", F.col("low").alias("b")).unionByName(
            joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct().checkpoint()
