"""Groups of pages that can all be reached from each other.

Vertices that nothing leads to, or that lead nowhere, lie on no cycle and are
taken off first, as long as that removes many. Then every vertex takes the
smallest id that leads to it (its colour). A vertex with its own id as colour is
the smallest of its component, which is what leads back to it inside its colour.
The rest goes through the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: Vertices are taken off one by one along chains as long as a step removes this share of them.
LEAST_REMOVED = 0.02


class _Tables:
    """Intermediate tables in new folders: each is written, counted and read back, which cuts its lineage."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.n = spark, folder, 0

    def keep(self, rows: DataFrame, counted: str = "true") -> tuple[DataFrame, int]:
        """``rows`` as written, and how many of them meet the condition ``counted``."""
        self.n += 1
        seen, path = Observation(f"components_{self.n}"), f"{self.folder}/{self.n:05d}"
        rows.observe(seen, F.count_if(F.expr(counted)).alias("n")).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path), seen.get["n"]


def strongly_connected(vertices: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """id, component (its smallest id), size, and is_trap: no link leads out of the component."""
    tables = _Tables(vertices.sparkSession, work_dir)
    # Numbers in the order of the ids, so that the smallest number stands for the smallest id.
    names, _ = tables.keep(vertices.select("id").repartitionByRange("id").sortWithinPartitions("id")
                           .withColumn("v", F.monotonically_increasing_id()))
    links, _ = tables.keep(edges.where("src <> dst").join(names.select(F.col("id").alias("src"), F.col("v").alias("a")), "src")
                           .join(names.select(F.col("id").alias("dst"), F.col("v").alias("b")), "dst").select("a", "b"))
    found = [names.select("v", F.col("v").alias("c")).limit(0)]
    left, n = names.select("v"), names.count()
    inner = links
    while n:
        ends = inner.select(F.col("a").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            inner.select(F.col("b").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("into")))
        on_way = ends.groupBy("v").agg(F.max("out").alias("out"), F.max("into").alias("into")).where("out + into = 2").select("v")
        core, n_core = tables.keep(left.join(on_way, "v", "left_semi"))
        if n_core < n:
            found.append(tables.keep(left.join(core, "v", "left_anti").select("v", F.col("v").alias("c")))[0])
            inner, _ = tables.keep(_within(inner, core))
        removed, left, n = n - n_core, core, n_core
        if n and removed <= LEAST_REMOVED * n:
            group = _smallest_components(tables, left, inner)
            found.append(group)
            left, n = tables.keep(left.join(group, "v", "left_anti"))
            inner, _ = tables.keep(_within(inner, left))
    parts = found[0]
    for part in found[1:]:
        parts = parts.unionByName(part)
    parts, _ = tables.keep(parts)
    of = lambda v, c: parts.select(F.col("v").alias(v), F.col("c").alias(c))
    leaving = links.join(of("a", "c"), "a").join(of("b", "d"), "b").where("c <> d").select("c").distinct().withColumn("leaves", F.lit(True))
    sizes = parts.groupBy("c").agg(F.count(F.lit(1)).alias("size")).join(leaving, "c", "left").join(
        names.select(F.col("v").alias("c"), F.col("id").alias("component")), "c")
    return names.join(parts, "v").join(sizes, "c").select("id", "component", "size", F.col("leaves").isNull().alias("is_trap"))


def _within(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Links with both ends among ``vertices``."""
    return links.join(vertices.select(F.col("v").alias("a")), "a", "left_semi").join(
        vertices.select(F.col("v").alias("b")), "b", "left_semi").select("a", "b")


def _smallest_components(tables: _Tables, vertices: DataFrame, links: DataFrame) -> DataFrame:
    """The component (v, c) of each vertex that no smaller one leads to."""
    colours, changed = tables.keep(vertices.select("v", F.col("v").alias("c"), F.lit(True).alias("new")))
    while changed:
        sent = links.join(colours.where("new").select(F.col("v").alias("a"), "c"), "a").groupBy(F.col("b").alias("v")).agg(
            F.min("c").alias("least"))
        smaller = F.coalesce(F.col("least") < F.col("c"), F.lit(False))
        colours, changed = tables.keep(colours.join(sent, "v", "left").select(
            "v", F.when(smaller, F.col("least")).otherwise(F.col("c")).alias("c"), smaller.alias("new")), "new")
    of = lambda v, c: colours.select(F.col("v").alias(v), F.col("c").alias(c))
    inside, _ = tables.keep(links.join(of("a", "c"), "a").join(of("b", "d"), "b").where("c = d").select("a", "b", "c"))
    group, added = tables.keep(colours.where("v = c").select("v", "c", F.lit(True).alias("new")))
    while added:
        back = inside.join(group.where("new").select(F.col("v").alias("b")), "b", "left_semi").select(F.col("a").alias("v"), "c").distinct()
        more = back.join(group.select("v"), "v", "left_anti").withColumn("new", F.lit(True))
        group, added = tables.keep(group.withColumn("new", F.lit(False)).unionByName(more), "new")
    return group.select("v", "c")
