"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``a``–``b`` links.

    In each round every node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows. Links shrink to stars within a number of rounds that grows with the
    logarithm of the nodes. Each round is written to the shared folder, and a node with very
    many links is only ever counted and joined, never gathered.
    """
    turned = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges, before = stored(links.where("a != b").select(*turned).distinct(), "links"), None
    while True:
        told = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if told == before or not told[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = told
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least.select("u", "m")).distinct(), "links")
