"""PageRank with teleport, iterated to an L1 stop rule, with durable iterations.

One iteration is

    new(v) = (1 - t) * (sum over u -> v of rank(u) / out_degree(u) + D / N) + t / N

with D the rank held by dangling vertices (no out-links) and N the number of
vertices. The loop stops after the first iteration whose L1 distance to the
previous ranks is strictly below ``delta`` (at least one iteration runs) and
fails after ``max_iter`` iterations without stopping.

Plan, per iteration:

- Vertex titles are replaced once by 64-bit ids, so each iteration shuffles
  numbers, not strings. Edges are hash-partitioned by source once and cached,
  so the edge side of the join never moves again; only the rank vector (one
  row per vertex) is shuffled.
- Contributions are summed per destination with a map-side combine, so hub
  pages that draw a quarter of all links cost one partial row per task.
- Dangling rank is one scalar carried from the previous iteration, never a
  pairwise spread.
- Every iteration is written as a new table under ``state_dir``; reading it
  back cuts the lineage, and a restarted run continues from the last
  committed iteration with the same result. Nothing is overwritten: a write
  that did not commit is simply ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plenum import workdir


# Columns of the written tables. Naming them saves a job per read that would look them up in a file.
_VERTICES = "id string, out_degree bigint, vid bigint"
_EDGES = "s bigint, d bigint"
_RANKS = "vid bigint, out_degree bigint, rank double, prev_rank double"


@dataclass(frozen=True)
class IterationStats:
    iteration: int
    distance: float
    mass: float
    dangling: float


class PageRankDidNotConverge(RuntimeError):
    """Raised when the stop rule is not met within ``max_iter`` iterations."""


def _iter_dir(graph_dir: str, i: int) -> str:
    return f"{graph_dir}/iter={i:05d}"


def _iteration(spark: SparkSession, graph_dir: str, i: int) -> str | None:
    """Path of the committed table of iteration ``i``, or None."""
    done = workdir.complete_children(spark, _iter_dir(graph_dir, i))
    return done[0] if done else None


# Sums run in 64-bit fixed point (units of 2**-60): integer addition is exact,
# so a sum does not depend on the order in which Spark merges partial results.
# Two runs over the same input, or a run and its resumed continuation, give
# identical ranks and take the same stop decision. Ranks, shares and their
# sums lie in [0, 2] (the L1 distance of two distributions is at most 2), far
# below the 2**63 / 2**60 = 8 the format holds, and a unit of 2**-60 (about
# 8.7e-19) is far below any rank of a graph of realistic size. Long sums also
# keep Spark's fixed-width hash aggregation, unlike wide decimals.
FIXED_POINT = float(2 ** 60)


def exact_sum(c) -> F.Column:
    """Order-independent sum of a double column in [0, 2], returned as a double."""
    return F.sum(F.rint(c * F.lit(FIXED_POINT)).cast("bigint")).cast("double") / F.lit(FIXED_POINT)


def _stat_columns() -> list:
    return [F.coalesce(exact_sum(F.abs(F.col("rank") - F.col("prev_rank"))), F.lit(0.0)).alias("distance"),
            F.coalesce(exact_sum(F.col("rank")), F.lit(0.0)).alias("mass"),
            F.coalesce(exact_sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling")]


def _stats(spark: SparkSession, path: str, i: int) -> IterationStats:
    """Statistics of a written iteration, recomputed from its table."""
    row = spark.read.schema(_RANKS).parquet(path).agg(*_stat_columns()).first()
    return IterationStats(i, float(row["distance"]), float(row["mass"]), float(row["dangling"]))


def _write_observed(df: DataFrame, path: str, i: int) -> IterationStats:
    """Write an iteration and gather its statistics in the same job.

    The metrics are observed in the final (result) stage of the write, where
    Spark applies each task's update once even when tasks are retried.
    """
    obs = Observation(f"pagerank_iteration_{i}")
    df.observe(obs, *_stat_columns()).write.mode("errorifexists").parquet(path)
    row = obs.get
    return IterationStats(i, float(row["distance"]), float(row["mass"]), float(row["dangling"]))


def prepare_graph(spark: SparkSession, vertices: DataFrame, edges: DataFrame, state_dir: str) -> tuple[str, int, int]:
    """Numbered vertices and id-mapped edges, written once; (folder, vertices, dangling).

    The graph goes to a fresh folder marked ready only after both tables are
    written; a later run reuses the first ready folder, so every iteration of
    a resumed run uses the same vertex numbering. Counts are observed while
    the vertex table is written, or read back on reuse.
    """
    root = f"{state_dir}/graph"
    counts = [F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling")]
    ready = [f"{root}/{n}" for n in workdir.child_names(spark, root) if workdir.exists(spark, f"{root}/{n}/_READY")]
    if ready:
        graph_dir = ready[0]
        row = spark.read.schema(_VERTICES).parquet(f"{graph_dir}/vertices").agg(*counts).first()
        return graph_dir, int(row["n"]), int(row["dangling"])
    graph_dir = f"{root}/{workdir.attempt_name()}"
    obs = Observation("pagerank_vertices")
    (vertices.select("id", "out_degree").withColumn("vid", F.monotonically_increasing_id())
     .observe(obs, *counts).write.mode("errorifexists").parquet(f"{graph_dir}/vertices"))
    row = obs.get
    v = spark.read.schema(_VERTICES).parquet(f"{graph_dir}/vertices")
    (edges.join(v.select(F.col("id").alias("src"), F.col("vid").alias("s")), "src")
     .join(v.select(F.col("id").alias("dst"), F.col("vid").alias("d")), "dst")
     .select("s", "d")
     .write.mode("errorifexists").parquet(f"{graph_dir}/edges"))
    workdir.write_marker(spark, f"{graph_dir}/_READY")
    return graph_dir, int(row["n"]), int(row["dangling"])


def _last_complete_iteration(spark: SparkSession, graph_dir: str) -> int:
    last = 0
    for name in workdir.child_names(spark, graph_dir):
        if name.startswith("iter="):
            i = int(name.split("=", 1)[1])
            if i > last and _iteration(spark, graph_dir, i) is not None:
                last = i
    return last


def run_pagerank(spark: SparkSession, vertices: DataFrame, edges: DataFrame, state_dir: str,
                 t: float = 0.15, delta: float = 0.01, max_iter: int = 100) -> tuple[DataFrame, list[IterationStats]]:
    """Rank ``vertices(id, out_degree)`` over ``edges(src, dst)``; resumable in ``state_dir``.

    Returns the final ranks (id, rank) and the statistics of every iteration.
    Every target of ``edges`` must be a vertex (as :func:`graph_vertices`
    guarantees). Calling again with the same ``state_dir`` continues from the
    last committed iteration, or returns the finished result at once.
    """
    if not 0.0 <= t <= 1.0:
        raise ValueError("teleport probability t must lie in [0, 1]")
    if delta <= 0:
        raise ValueError("delta must be positive")
    graph_dir, n, n_dangling = prepare_graph(spark, vertices, edges, state_dir)
    if n == 0:
        return spark.createDataFrame([], "id string, rank double"), []

    steps = f"{graph_dir}/t={t!r}-delta={delta!r}"  # other parameters never continue these iterations
    last = _last_complete_iteration(spark, steps)
    trace = [_stats(spark, _iteration(spark, steps, i), i) for i in range(1, last + 1)]
    if trace and trace[-1].distance < delta:
        return _final(spark, graph_dir, steps, last), trace

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = (spark.read.schema(_EDGES).parquet(f"{graph_dir}/edges").repartition(parts, "s").sortWithinPartitions("s")
         .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        dangling = trace[-1].dangling if trace else n_dangling / n
        i = last
        while True:
            if i >= max_iter:
                raise PageRankDidNotConverge(f"no convergence within {max_iter} iterations")
            i += 1
            if i == 1:
                prev = (spark.read.schema(_VERTICES).parquet(f"{graph_dir}/vertices")
                        .select("vid", "out_degree", F.lit(1.0 / n).alias("rank")))
            else:
                prev = spark.read.schema(_RANKS).parquet(_iteration(spark, steps, i - 1)).select("vid", "out_degree", "rank")
            # One shuffle of the rank vector by vertex id serves both joins below. Filters stand before it, so
            # that the optimizer adds none to one of the two uses; vertices without links meet no edge anyway.
            prev = prev.where(F.col("vid").isNotNull()).repartition(parts, "vid")
            shares = prev.select(F.col("vid").alias("s"), F.try_divide("rank", "out_degree").alias("share"))
            inflow = e.join(shares, "s").groupBy(F.col("d").alias("vid")).agg(exact_sum(F.col("share")).alias("inflow"))
            base = dangling / n
            new_rank = (F.lit(1.0 - t) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(base))
                        + F.lit(t / n))
            stats = _write_observed(
                prev.join(inflow, "vid", "left")
                .select("vid", "out_degree", new_rank.alias("rank"), F.col("rank").alias("prev_rank")),
                f"{_iter_dir(steps, i)}/{workdir.attempt_name()}", i)
            trace.append(stats)
            dangling = stats.dangling
            if stats.distance < delta:
                return _final(spark, graph_dir, steps, i), trace
    finally:
        e.unpersist()


def _final(spark: SparkSession, graph_dir: str, steps: str, i: int) -> DataFrame:
    v = spark.read.schema(_VERTICES).parquet(f"{graph_dir}/vertices")
    r = spark.read.schema(_RANKS).parquet(_iteration(spark, steps, i))
    return v.join(r.select("vid", "rank"), "vid").select("id", "rank")


def trace_frame(spark: SparkSession, trace: list[IterationStats]) -> DataFrame:
    """Per-iteration statistics as a DataFrame: iteration, distance, mass."""
    rows = [(s.iteration, s.distance, s.mass) for s in trace]
    return spark.createDataFrame(rows, "iteration int, distance double, mass double")
