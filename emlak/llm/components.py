"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _point_to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node of its neighbourhood, itself included.

    upward: of all neighbours, re-link the larger ones. Otherwise look at smaller
    neighbours only and re-link them and the node itself.
    """
    if upward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    joined = links.join(smallest, "a")
    if upward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of integer ids, each linked node and the smallest id it can reach: (node, component).

    Alternates the two star operations of Kiveris et al. (2014), which shrink paths
    to stars in a logarithmic number of steps. Each step is a grouped minimum and a
    join, and is written before the next one.
    """
    links = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, now = None, _checksum(links)
    while now != before:
        links = stored(_point_to_smallest(_point_to_smallest(links, upward=True), upward=False), "links")
        before, now = now, _checksum(links)
    smallest = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(smallest)
