"""Connected components of links between documents, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` holds pairs of integers in its first two columns. Returns ``node,
    component`` (the smallest node reachable) for every node that has a link to
    another and is not itself the smallest. Each round hangs the neighbours of
    every node on the smallest of them, first the larger ones, then the smaller
    ones, until nothing moves; the number of rounds grows with the logarithm of
    the longest chain. Rounds are checkpointed, so a lost executor costs one.
    """
    shared_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .distinct().checkpoint())
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if found == state:
            return edges
        state = found
        both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        hung = (both.join(least, "node").where("component > node")
                .select(F.col("component").alias("node"), F.least("least", "node").alias("component")).distinct())
        least = hung.groupBy("node").agg(F.min("component").alias("least"))
        edges = (hung.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("component")),
                                           F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("e"))
                 .select("e.*").where("node != component").distinct().checkpoint())
