"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node is connected to.

    ``links`` has the long columns ``a`` and ``b``, in any direction. Each pass
    ties a node's larger neighbours, then its smaller ones, to the smallest of
    them (alternating large-star and small-star steps), until the links stand
    still as stars around their smallest nodes. Passes are checkpointed, so a
    lost executor costs one pass at most. Nodes without a link are not returned.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node != low")
    stars = saved(stars.distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = saved(_tie_smaller(_tie_larger(stars)))
    return stars.select("node", F.col("low").alias("component"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    centre = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("centre"))
    return both.join(centre, "node").filter("low > node").select(F.col("low").alias("node"), F.col("centre").alias("low")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    centre = links.groupBy("node").agg(F.min("low").alias("centre"))
    tied = links.join(centre, "node").filter("low != centre").select(F.col("low").alias("node"), F.col("centre").alias("low"))
    return tied.unionByName(centre.select("node", F.col("centre").alias("low"))).distinct()
