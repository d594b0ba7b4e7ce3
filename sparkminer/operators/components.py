"""Connected components of an edge table by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkminer.session import cut_lineage

#: Up to so many edges take their steps in one partition, without a shuffle.
FEW_EDGES = 100_000


def both_ways(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) and its reverse; unlike a union, this leaves the rows in their partitions."""
    return edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))


def connected_components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) for every end of the edges (a, b).

    Each step re-hangs a node's neighbours onto its smallest one, so the number of steps grows with the
    logarithm of the longest path.  Every step is a partial aggregation and an equi-join, never a collected
    neighbour list.  ``few_edges`` or less stay in one partition, since shuffling them at each step takes longer than
    the work.  Loops and repeated edges do no harm; edges with a null end are ignored.
    """
    stars = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        mark = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if mark == seen or not mark[0]:
            break
        seen = mark
        few = mark[0] <= few_edges
        both = both_ways(stars.coalesce(1) if few else stars)
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(F.broadcast(least) if few else least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        # a node's neighbours and the node itself hang onto its smallest one
        hung = large.join(F.broadcast(low) if few else low, "u").select(F.inline(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))))
        stars = cut_lineage(hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
