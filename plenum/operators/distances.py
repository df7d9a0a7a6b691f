"""Distances in the link graph: how many links lead from a start page to every other."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def link_distances(vertices: DataFrame, edges: DataFrame, start: str | None, work_dir: str) -> DataFrame:
    """id, distance and ``via`` of every vertex; via is the vertex before it on a shortest way (ties: the smallest).

    The search goes one link further in each step, over ``edges(src, dst)``
    that stay partitioned by source. Each step writes what it reached to
    ``work_dir`` (new) and reads it back; only a count reaches the driver.
    Both columns are NULL for a vertex that no way leads to, and for all of
    them if ``start`` is not a vertex.
    """
    spark, levels, distance = vertices.sparkSession, f"{work_dir}/levels", 0

    def reached() -> DataFrame:
        return spark.read.schema("id string, via string, distance int").parquet(levels)

    edges = edges.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = vertices.where(F.col("id") == F.lit(start)).select("id", F.lit(None).cast("string").alias("via"))
        while True:
            size = Observation(f"distance_{distance}")
            found.observe(size, F.count(F.lit(1)).alias("n")).write.parquet(f"{levels}/distance={distance}")
            if not size.get["n"]:
                break
            last = reached().where(F.col("distance") == distance).select(F.col("id").alias("src"))
            found = (edges.join(last, "src").groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("via"))
                     .join(reached().select("id"), "id", "left_anti"))
            distance += 1
    finally:
        edges.unpersist()
    return vertices.select("id").join(reached(), "id", "left").select("id", "distance", "via")
