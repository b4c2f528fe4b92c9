"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from helioguard.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``: long) with the smallest node it can reach.

    Alternates two steps that hang each node's neighbours on its smallest neighbour until
    every component is a star.  The number of rounds grows with the logarithm of the
    component size, no neighbour list is ever gathered, and each round is written to the
    shared work folder.  Joins are merge joins: links take so little room in a file that Spark would
    broadcast tables far too large for the driver.  Returns ``node`` and ``component``; no links give no rows.
    """
    stars = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(least.hint("merge"), "a")
                 .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("l"))
                 .select("l.a", "l.b").where("a <> b").distinct())
        stars = staged(small, "links")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
