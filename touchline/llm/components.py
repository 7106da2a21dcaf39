"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import publish


def _fold(links: DataFrame) -> DataFrame:
    """One round: tie larger neighbours to the smallest one, then smaller ones too.

    ``links`` has rows a > b. Both halves replace a link by others between the
    same connected nodes, so components never merge or fall apart.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node it reaches.

    The number of rounds grows with the logarithm of the longest path. Each
    round is written to the session's shared folder, so a lost executor costs
    one round at most. Null ends, loops and repeated links change nothing.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = publish(ends.where("a > b").distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        now, state = publish(_fold(now), "links"), seen
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
