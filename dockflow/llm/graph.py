"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones.  Chains
    shorten by half or more in each round, and every step groups by node with
    partial sums, so no task holds a component.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(pairs, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large, "large-star")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")), "least")
        small = large.join(least.where("n > 1"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(least.select("a", F.col("m").alias("b")).union(small).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b")).distinct()
