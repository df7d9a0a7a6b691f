"""How closely the neighbours of each page are linked among themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.operators.pagerank import prepare_graph


def page_triangles(vertices: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """id, neighbours, triangles and clustering of every vertex, directions and self-links ignored.

    Each link is directed from the vertex with fewer neighbours to the one with
    more. A vertex then has few links of its own, a hub too (at most the root of
    twice the number of links), and each triangle is found once: where both
    ends of a link point to the same third vertex. Titles are replaced by
    numbers first, as lists of neighbours are sent along many links. What
    several steps read is written to ``work_dir`` (new).
    """
    spark = vertices.sparkSession
    graph_dir, _, _ = prepare_graph(spark, vertices, edges, work_dir)
    names = spark.read.schema("id string, vid long").parquet(f"{graph_dir}/vertices")
    numbered = spark.read.schema("s long, d long").parquet(f"{graph_dir}/edges")
    numbered.where("s <> d").select(F.least("s", "d").alias("a"), F.greatest("s", "d").alias("b")).distinct().write.parquet(
        f"{work_dir}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{work_dir}/pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    ends.groupBy("id").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work_dir}/neighbours")
    counts = spark.read.schema("id long, n long").parquet(f"{work_dir}/neighbours")
    sized = pairs.join(counts.select(F.col("id").alias("a"), F.struct("n", F.col("id").alias("v")).alias("x")), "a").join(
        counts.select(F.col("id").alias("b"), F.struct("n", F.col("id").alias("v")).alias("y")), "b")
    sized.select(F.least("x", "y")["v"].alias("low"), F.greatest("x", "y")["v"].alias("high")).write.parquet(f"{work_dir}/links")
    links = spark.read.schema("low long, high long").parquet(f"{work_dir}/links")
    outs = links.groupBy("low").agg(F.collect_list("high").alias("outs"))
    # A vertex to which nothing points further closes no triangle, so both joins may drop links.
    both = links.join(outs, "low").join(outs.select(F.col("low").alias("high"), F.col("outs").alias("others")), "high")
    third = both.select("low", "high", F.array_intersect("outs", "others").alias("third")).where(F.size("third") > 0)
    size = F.size("third").cast("long")
    corners = third.select(F.inline(F.concat(
        F.array(F.struct(F.col("low").alias("id"), size.alias("t")), F.struct(F.col("high").alias("id"), size.alias("t"))),
        F.transform("third", lambda v: F.struct(v.alias("id"), F.lit(1).cast("long").alias("t"))))))
    counted = counts.join(corners.groupBy("id").agg(F.sum("t").alias("t")), "id", "left").withColumnRenamed("id", "vid")
    found = names.join(counted, "vid", "left")
    n, t = F.coalesce("n", F.lit(0)), F.coalesce("t", F.lit(0))
    return found.select("id", n.alias("neighbours"), t.alias("triangles"),
                        F.when(n >= 2, t / (n * (n - 1) / 2)).alias("clustering"))
