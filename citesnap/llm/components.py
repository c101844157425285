"""Connected groups of a graph given as links, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citesnap.llm.storage import discard, stored


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a group's root is its smallest node.

    ``links`` has two columns of one type, in any order and with repeats. Each
    pass points the larger neighbours of a node at its smallest one, then does
    the same for the smaller ones, until only stars are left; the passes grow
    with the logarithm of the longest chain. The driver sees two numbers a pass.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while (now := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = stars.union(stars.select("root", "node")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node").where("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        last, stars = stars, stored(small.union(least).distinct(), "links")
        discard(last)
    return stars
