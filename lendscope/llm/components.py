"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Join linked nodes: from links ``a``, ``b`` to one row per linked ``node`` with its smallest reachable ``component``.

    Each round ties every node to the smallest of its neighbours, first the larger ones and
    then the smaller ones, until each component is a star around its smallest node. Paths
    shrink by about half a round. All of it is joins and minima, which Spark combines before
    it shuffles, and each round is written to the shared folder. Null ends and loops are left out.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    before = None
    while True:
        size, mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, mark) == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = size, mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low")).select("at", F.least("at", "low").alias("low"))
        # Every larger neighbour of a node is tied to the smallest node around it.
        large = both.join(lowest, F.col("a") == F.col("at")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
        # Then a node and its smaller neighbours are tied to the smallest of these.
        small = large.join(lowest, F.col("a") == F.col("at")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
