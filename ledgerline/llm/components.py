"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import checked_broadcast
from ..storage import materialize


def _known(least: DataFrame) -> DataFrame:
    """The smallest neighbours, written so that their size is known: while they are few, the edges of a hub stay where they are; beyond that, Spark splits a hub's partition."""
    return checked_broadcast(materialize(least, "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(_known(least), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Join a node and all its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = _known(down.groupBy("a").agg(F.min("b").alias("low")))
    return down.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node in ``edges`` (columns ``a``, ``b``).

    Alternates two star contractions until nothing changes; each result is written to the shared work folder, so a lost executor costs no earlier round.  The number of rounds grows with the logarithm of the longest path."""
    edges = edges.toDF("a", "b").filter("a <> b")
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct(), "stars")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.toDF("node", "root")
        before = now
