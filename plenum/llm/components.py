"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.llm.frames import keep


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them: its larger ones, or it and its smaller ones.

    Both sides of the join grow with the graph, so neither is gathered in the driver to be broadcast.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger:
        linked = edges.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node that has an edge; the root is the smallest node of its component.

    ``edges`` has columns a and b of one type. Rounds of two star steps halve
    the depth of each component's tree until every node hangs on its root.
    Each round is written as a table; only its size and checksum reach the driver.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = keep(edges, "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        edges, before = keep(_stars(_stars(edges, True), False), "edges"), now
