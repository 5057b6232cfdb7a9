"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolbook.session import stable


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that has a link.

    ``links`` holds pairs of node numbers in ``a`` and ``b``; the root is the
    smallest node that links lead to. Each round ties the larger neighbours of
    every node to its smallest one, then ties what is left to the smallest
    neighbour below (large-star and small-star), until nothing changes. The
    number of rounds grows with the logarithm of the largest component. A hub
    with very many links only meets one row of the other side in its joins,
    so Spark can split it. Null and self links count for nothing.
    """
    links = stable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stable(small.union(below).distinct())
