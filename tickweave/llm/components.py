"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links ``a``, ``b``.

    Each round points the neighbours of every node at the smallest node around it, first
    those above the node and then those below, until only stars around the smallest nodes
    are left. The rounds grow with the logarithm of the longest chain. No group is gathered:
    every step is a minimum per node and a join.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = saved(links.filter(F.col("a") != F.col("b"))
                  .select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    before = None
    while (now := _signature(links)) != before:
        before = now
        around = links.union(links.select("b", "a"))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = (around.join(lowest, "a").filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = (above.join(lowest, "a").filter(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = saved(below.union(lowest).distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _signature(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes; equal sums mean an unchanged table."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())
