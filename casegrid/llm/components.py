"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrid.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` of one type. The result has ``node`` and ``root``;
    nodes without a link to another node are absent. Each round links every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, which shortens paths by
    half or more, so the rounds grow with the logarithm of the longest path. Only minima are
    taken per node, before and after the shuffle, so a node with very many links is no burden.
    Every round is checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_least(large), "a").select("a", "b", "low")
        after = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(small.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        if _mark(after) == _mark(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = after


def _least(edges: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
