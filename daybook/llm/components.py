"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import new_workspace

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for the nodes of links (a, b), roots left out.

    Each round ties all larger neighbours of a node to its smallest neighbour, then all
    smaller ones. Rounds grow with the logarithm of the longest path; each is written to the
    shared folder, so lost executors cost one round at most. Nothing is gathered in one task.
    """
    folder = new_workspace(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, number = None, 0
    while True:
        links = stored(links, f"{folder}/{number}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, number = now, number + 1
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.where("low < a"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest).where("a <> b").distinct()
