"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec.llm.texts import staged


def components(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` (columns a, b) with the least node that it can reach.

    Nodes are re-linked to the least neighbour, first those above and then
    those below them, until nothing changes; every pass halves long chains.
    Tables are merged, never broadcast, so they take no memory of the driver.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        lowest = above.groupBy("a").agg(F.min("b").alias("least"))
        below = above.join(lowest.hint("merge"), "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(below.unionAll(lowest.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        before = now
