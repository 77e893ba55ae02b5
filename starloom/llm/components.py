"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) of every node with a link to another.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  That
    keeps components connected and ends in one star around each smallest
    node, after a number of rounds that grows with the logarithm of the
    graph.  Minima are partial aggregates and large stars are joined as skewed
    keys, so no node's links must fit in one task.  Each round is cut off by a
    checkpoint in the shared folder.  Links with a null node are left out.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    links = links.filter(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written out, the minima are plain tables, and Spark can split their joins at large stars.
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        smaller = larger.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.unionByName(least.withColumnRenamed("m", "v")).filter("u != v").distinct().checkpoint()
    stars = links.withColumnsRenamed({"u": "node", "v": "component"})
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
