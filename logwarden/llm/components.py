"""Connected components of a link table, by rounds of joins on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.tables import stored


def _pairs(df: DataFrame, a, b) -> DataFrame:
    return df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (node, root), without the roots themselves.

    ``links`` has two id columns, in any order and with repeats. Each round ties every node's
    larger neighbours, then its smaller ones, to its least neighbour. The links shrink to stars
    in a number of rounds that grows with the logarithm of the longest chain."""
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(_pairs(links, a, b), "links")
    state = _state(edges)
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stored(_pairs(both.where("b > a").join(least, "a"), F.col("b"), F.col("m")), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a")
        edges = stored(_pairs(tied.select("b", "m").union(tied.select("a", "m")), F.col("b"), F.col("m")), "links")
        if (now := _state(edges)) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
