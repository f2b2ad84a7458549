"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame, wide: bool) -> DataFrame:
    """One round: each node hands its larger (``wide``) or its smaller neighbours to the smallest of them all."""
    ways = _both_ways(links) if wide else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = ways.join(least, "a").where("b > a" if wide else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not wide:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``, whole numbers.  Alternates two kinds
    of star rounds, which need about log-squared many however long a chain is;
    the links of a round never outnumber those of the last.
    """
    links = saved(links.where("a <> b").distinct())
    before = None
    while True:
        links = saved(_stars(_stars(links, wide=True), wide=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
