"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.tables import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest member of the component of every linked node.

    `links` holds pairs of integer ids.  Returns `node` and `component`, one
    row per node that has a link to another node.  Links with a null end or
    from a node to itself are ignored, and repeated links count once.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise.  Paths shrink to stars in a number of
    rounds that grows with the logarithm of their length.  A node with very
    many neighbours is aggregated in parts before the shuffle and met again
    in a join, which adaptive execution can split.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = written(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = written(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
            .union(least.select("u", "m")).distinct(), "links")
        # Stars keep the same links from round to round.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
