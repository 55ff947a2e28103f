"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of
    ``edges`` (columns a and b). The root itself is left out.

    Large-star and small-star steps alternate: each hangs all neighbours of a node
    under the smallest one, until every node hangs under its root. That takes
    about log2 of the longest path, and each step is a join of thin rows. Links that
    already hang so, such as single pairs, take no step at all.
    """
    def stars(links: DataFrame, larger: bool) -> DataFrame:
        """Hang each node's neighbours, those above it or those below it, under the smallest."""
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both if larger else both.where("b < a")
        least = around.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("c"), F.least("low", "a").alias("low"))
        # Merged, as both sides grow with the links: small ones would each pass through the driver.
        moved = (both if larger else around).join(least.hint("merge"), F.col("a") == F.col("c"))
        hung = moved.where("b > a") if larger else moved
        out = hung.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            out = out.unionByName(least.select(F.col("c").alias("a"), F.col("low").alias("b")))
        return out.where("a <> b")

    def settled(links: DataFrame) -> bool:
        """Whether every node hangs under one other, which hangs under none."""
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("end"))
        return not ends.groupBy("end.node").agg(F.sum("end.hangs").alias("above"), F.min("end.hangs").alias("least")).agg(
            F.count_if((F.col("above") > 1) | (F.col("above") > F.col("least")))).first()[0]

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not settled(links):
        links = stars(stars(links, True), False).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
