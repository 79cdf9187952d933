"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of the links ``(a, b)``; the smallest node names the component.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest neighbour. Links never become more, and the rounds grow with
    the logarithm of the longest chain. They end when no link changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(smallest.select("a", F.col("low").alias("b"))).distinct())
        links = small.checkpoint()
        before, state = state, _state(links)
        if state == before:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum that changes with any of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())
