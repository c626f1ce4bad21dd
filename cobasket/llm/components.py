"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.llm.stored import stored


def _with_lowest(links: DataFrame, lowest: str) -> DataFrame:
    """``links`` (a, b) with ``low``, the smallest of a and all its b."""
    # Stored, so that a node with very many links can be split over tasks.
    lows = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), lowest)
    return links.join(lows, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for all nodes of ``links``.

    ``links`` has the integer columns ``a`` and ``b``; null, repeated and self links
    don't matter. Each large-star step links a node's larger neighbours with its
    smallest one, each small-star step the smaller ones and the node itself. Both
    keep components as they are, and end with a star around each root.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both, "lowest").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "large-star")
        lower = _with_lowest(large, "lowest")
        small = lower.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        small = stored(small, "small-star")
        # Equal sums of hashes: nothing has changed.
        if _sum(small) == _sum(links):
            return small.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = small


def _sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
