"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sinks.stores import write_and_reread


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one type): the smallest reachable node.

    Each pass hangs all neighbours of a node under the smallest of them, first the
    larger neighbours, then the smaller ones; the link table never grows, and a
    component of n nodes is done after about log n passes. Every pass is written to
    ``folder``, so a lost executor costs one pass at most.
    """
    left, right = links.columns
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = write_and_reread(links.where("a <> b").distinct(), f"{folder}/links-0")
    before, step = None, 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        links = write_and_reread(small.union(lowest).where("a <> b").distinct(), f"{folder}/links-{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
