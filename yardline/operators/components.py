"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.session import cut_lineage


def _to_lowest(links: DataFrame) -> DataFrame:
    """Point every node and its higher neighbours at the lowest node next to them."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _to_lower(links: DataFrame) -> DataFrame:
    """Point every node and its lower neighbours at the lowest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    return (down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest node of its component, as ``root``, for every ``node`` above it in ``links`` (a, b).

    Alternates the two star operations until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest path. Each round is written to the
    shared checkpoint folder. Lowest nodes themselves, and nodes without links, have no row.
    """
    state = None
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        mark = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if mark == state or mark["n"] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = mark
        links = cut_lineage(_to_lower(_to_lowest(links)).where("a <> b").distinct())
