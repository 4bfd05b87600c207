"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.session import stored


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Alternates two steps until the links stop changing: each node hands its
    larger neighbours to its smallest one, then each node hands its smaller
    neighbours, and itself, to the smallest of them. Every step replaces links
    one for one, so a node with very many neighbours never gathers them; only
    their minimum is taken. Each round is stored, which cuts the lineage.
    """
    links = stored(spark, _distinct(links.select("a", "b")), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        handed = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
        links = _distinct(handed)
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        handed = links.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = stored(spark, _distinct(handed), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return roots.distinct().unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("component")))


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the smaller to the larger node, without loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
