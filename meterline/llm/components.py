"""Connected components of a graph held as a table of links.

The links are rewired in rounds: every node's larger neighbours are attached to the
smallest node it knows, then its smaller ones, until each component is a star around its
smallest node.  The number of rounds grows with the logarithm of the graph's size.  Each
round is stored on shared storage, and no task holds more than one node's minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (``a`` long, ``b`` long): ``node`` and ``root``, the smallest node it can reach.

    Links may come in either direction, repeated, or from a node to itself; rows with a null
    are ignored.  Only nodes that are not their component's smallest are returned.
    """
    stars = stored(_downward(links), "components")
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = stored(_attach_smaller(_attach_larger(stars)), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """The links from the larger to the smaller node, once each."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mark)).first())


def _attach_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("_least", "a"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _attach_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.union(least).distinct()
