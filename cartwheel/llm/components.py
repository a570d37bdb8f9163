"""Connected components of a graph of links, in rounds that only group and join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(smallest.select("a", F.col("m").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and links to itself don't matter.
    Ids without links are not in the result, nor is the smallest id of a component.
    """
    # Stored first: links that were worked out twice might come out as two different forests.
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    seen = None
    while True:
        before, edges = edges, stored(_small_star(_large_star(edges)).distinct(), "component-links")
        discard(before)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now
