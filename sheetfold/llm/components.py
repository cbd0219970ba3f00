"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.work import staged


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours.

    The hash beside the node makes the following join shuffle both of its sides anew, so
    adaptive execution can split the links of a node that has very many.
    """
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")).select(
        F.col("a").alias("node"), F.xxhash64("a").alias("node_hash"), "low")


def _relinked(links: DataFrame, kept) -> DataFrame:
    low = _lowest_neighbour(links)
    return links.join(low, (F.xxhash64("a") == F.col("node_hash")) & (F.col("a") == F.col("node"))
                      ).where(kept).select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links(a, b)`` to the smallest node of its component.

    Returns ``node, component`` for every node that has a link. Links have no direction and may
    repeat; links from a node to itself and links with a null end are ignored. Each round hangs
    the larger neighbours of a node below its smallest one, then the smaller ones likewise, until
    every component is a star around its smallest node. Rounds grow with the logarithm of the
    largest component, and each is written to the shared checkpoint folder.
    """
    stars = staged(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _relinked(both, F.col("b") > F.col("a")).distinct()
        small = _relinked(large, F.col("b") != F.col("low")).unionByName(
            _lowest_neighbour(large).select(F.col("node").alias("a"), F.col("low").alias("b")))
        stars = staged(small.where(F.col("a") != F.col("b")).distinct(), "links")
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
