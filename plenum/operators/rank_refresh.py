"""Bring PageRank up to date after links changed, starting from the ranks before.

Ranks solve, up to their scale, ``y = b + (1 - t) * inflow(y)`` with the same
``b`` for every vertex: rank that dangling vertices spread evenly only raises
``b``, so scaling the solution to a sum of 1 takes care of it. The stored ranks
solve this but for vertices near changed links. Each vertex has a residual, by
which it misses its equation. In each step vertices with a large residual take
it into their rank and send it on over their links; what arrives is sent on in
the next step.

Only the amounts on their way are shuffled and written in a step. Links are
cached by vertex, and all ranks are written once per run of steps. Then the
amounts of a run are also weighed: the weights that leave the least residual
often do the work of many more steps. Where amounts hardly meet again, as after
a small change, they gain little and spread small residuals, so all weights stay 1.

Vertices without out-links send nothing, so the ranks kept between runs leave
them out. Their ranks follow from the final ranks of the others at once.

If no residual is above ``e * b``, each ``y`` is within the share ``e`` of its
solution, as the residuals are then at most ``e`` times the input that makes up
the whole solution.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plenum.operators.pagerank import PageRankDidNotConverge

RUN_STEPS = 12  # steps between two writes of the ranks


def id_number(vertex_id: Column, salt: int) -> Column:
    """A 64-bit number for an id; other salts give other numbers."""
    return F.xxhash64(F.lit(salt), vertex_id)


def _numbered(vertices: DataFrame, folder: str) -> tuple[DataFrame, int, Callable[[str], Column]]:
    """The distinct ids with a number each (vid, id), how many they are, and the function that numbers them.

    Numbers come from the ids alone, so links get theirs without a join. Should
    two ids share a number, another salt is taken.
    """
    ids = vertices.select("id").where("id IS NOT NULL").distinct()
    for salt in count():
        ids.select(id_number(F.col("id"), salt).alias("vid"), "id").write.mode("errorifexists").parquet(f"{folder}/{salt}")
        names = vertices.sparkSession.read.schema("vid long, id string").parquet(f"{folder}/{salt}")
        n, n_numbers = names.agg(F.count("vid"), F.count_distinct("vid")).first()
        if n == n_numbers:
            return names, n, lambda column, salt=salt: id_number(F.col(column), salt)


def _best_weights(dots: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the changes that leave the least residual, and its norm.

    ``dots`` holds the inner products of the residual (first) and the changes.
    """
    among, with_first = dots[1:, 1:], dots[1:, 0]
    size = np.sqrt(np.maximum(np.diag(among), np.finfo(float).tiny))
    weights = np.linalg.lstsq(among / np.outer(size, size), with_first / size, rcond=1e-13)[0] / size
    left = dots[0, 0] - 2 * weights @ with_first + weights @ among @ weights
    return weights, float(np.sqrt(max(left, 0.0)))


def refresh_ranks(vertices: DataFrame, edges: DataFrame, stored: DataFrame | None, work_dir: str, t: float = 0.15,
                  error: float = 1e-4, max_steps: int = 1000) -> tuple[DataFrame, list[int]]:
    """Ranks (id, rank, out_degree) of a graph, each within the relative ``error``, and the vertices that sent in each step.

    ``vertices`` has every id and ``edges`` every link (src, dst); repeated rows
    count once. ``stored`` is an earlier result, or None to start from nothing.
    """
    spark = vertices.sparkSession
    names, n, number = _numbered(vertices, f"{work_dir}/names")
    if not n:
        return spark.createDataFrame([], "id string, rank double, out_degree long"), []
    base, old = 1.0 / n, None
    if stored is not None:
        n_old, silent = stored.agg(F.count(F.lit(1)), F.sum(F.when(F.col("out_degree") == 0, F.col("rank")))).first()
        if n_old:
            base = (t + (1 - t) * (silent or 0.0)) / n_old
            old = stored.groupBy(number("id").alias("vid")).agg(F.max("rank").alias("rank"))
    least = error / 2.5 * base  # scaling to a sum of 1 may double the error
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cached = []

    def kept(frame: DataFrame) -> DataFrame:
        cached.append(frame.persist(StorageLevel.MEMORY_AND_DISK))
        return frame

    def sends(amount: str) -> Column:
        return F.abs(amount) > F.lit(least / 10)  # so that what stays behind in a run hardly adds up to more

    def received(senders: DataFrame, amount: str) -> DataFrame:
        shares = senders.select(F.col("vid").alias("s"), (F.col(amount) * (1 - t) / F.col("out_degree")).alias("x"))
        return links.join(shares, "s").groupBy(F.col("d").alias("vid")).agg(F.sum("x").alias("inflow"))

    def written(frame: DataFrame, name: str, amount: str = "residual") -> tuple[DataFrame, dict]:
        """The frame, written and dealt by vertex; how many amounts are too large, how many will be sent, and the sum of their sizes."""
        seen, path = Observation(name), f"{work_dir}/{name}"
        frame.observe(seen, F.count_if(F.abs(amount) > F.lit(least)).alias("large"), F.count_if(sends(amount)).alias("sent"),
                      F.coalesce(F.sum(F.abs(amount)), F.lit(0.0)).alias("size")).write.mode("errorifexists").parquet(path)
        return spark.read.schema(frame.schema).parquet(path).repartition(parts, "vid").sortWithinPartitions("vid"), seen.get

    try:
        links = kept(edges.where("src IS NOT NULL AND dst IS NOT NULL").select(number("src").alias("s"), number("dst").alias("d"))
                     .repartition(parts, "s").distinct().sortWithinPartitions("s"))
        senders = kept(links.groupBy(F.col("s").alias("vid")).agg(F.count(F.lit(1)).alias("out_degree")))
        residual = F.lit(base)
        first = senders.withColumn("rank", F.lit(0.0))
        if old is not None:
            ranked = senders.join(old, "vid", "left").select("vid", "out_degree", F.coalesce("rank", F.lit(0.0)).alias("rank"))
            first = ranked.join(received(ranked, "rank"), "vid", "left")
            residual = residual + F.coalesce("inflow", F.lit(0.0)) - F.col("rank")
        state, seen = written(first.select("vid", "out_degree", "rank", residual.alias("residual")), "steps/00000")
        sent, lasting = [], len(cached)
        while seen["large"]:
            state = kept(state)
            flow, run = state.select("vid", "out_degree", F.col("residual").alias("amount")), state.withColumnRenamed("residual", "a0")
            steps = 0
            while seen["sent"] and steps < RUN_STEPS:
                if len(sent) == max_steps:
                    raise PageRankDidNotConverge(f"residuals left after {max_steps} steps")
                sent.append(seen["sent"])
                steps += 1
                arrived = senders.join(received(flow.where(sends("amount")), "amount"), "vid")
                flow, seen = written(arrived.select("vid", "out_degree", F.col("inflow").alias("amount")),
                                     f"amounts/{len(sent):05d}", "amount")
                flow = kept(flow)
                run = run.join(flow.select("vid", F.col("amount").alias(f"a{steps}")), "vid", "left")
            state, seen = _after_run(run, steps, sends, written, f"steps/{len(sent):05d}")
            for frame in cached[lasting:]:
                frame.unpersist()
            del cached[lasting:]
        inflow = received(state, "rank")
        ranks = (names.select("vid").join(inflow, "vid", "left").join(state.select("vid", "out_degree", "rank"), "vid", "left")
                 .select("vid", F.coalesce("rank", F.lit(base) + F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                         F.coalesce("out_degree", F.lit(0)).alias("out_degree")))
        total = Observation("refresh_total")
        ranks.observe(total, F.sum("rank").alias("sum")).write.mode("errorifexists").parquet(f"{work_dir}/ranks")
    finally:
        for frame in cached:
            frame.unpersist()
    ranks = spark.read.schema("vid long, rank double, out_degree long").parquet(f"{work_dir}/ranks")
    return names.join(ranks, "vid").select("id", (F.col("rank") / F.lit(total.get["sum"])).alias("rank"), "out_degree"), sent


def _after_run(run: DataFrame, steps: int, sends: Callable[[str], Column], written: Callable, name: str) -> tuple[DataFrame, dict]:
    """The state after a run of steps, written, from the amounts a0, a1, ... that each vertex had before each."""
    amount = [F.coalesce(f"a{i}", F.lit(0.0)) for i in range(steps + 1)]
    taken = [F.when(sends(f"a{i}"), F.col(f"a{i}")).otherwise(0.0) for i in range(steps)]
    run = run.select("vid", "out_degree", "rank", amount[0].alias("c0"), *[x.alias(f"t{i}") for i, x in enumerate(taken, 1)],
                     *[(x - amount[i]).alias(f"c{i}") for i, x in enumerate(taken, 1)])  # by c, taking t changes the residual

    def total(kind: str, weights: np.ndarray) -> Column:
        return sum((F.col(f"{kind}{i}") * float(w) for i, w in enumerate(weights, 1)), F.lit(0.0))

    ones = np.ones(steps)
    pairs = [(i, k) for i in range(steps + 1) for k in range(i + 1)]
    plain = F.col("c0") - total("c", ones)
    *found, plain_norm, plain_sum = run.agg(*[F.sum(F.col(f"c{i}") * F.col(f"c{k}")) for i, k in pairs],
                                            F.sqrt(F.sum(plain * plain)), F.sum(F.abs(plain))).first()
    dots = np.zeros((steps + 1, steps + 1))
    for (i, k), x in zip(pairs, found, strict=True):
        dots[i, k] = dots[k, i] = x
    best, norm = _best_weights(dots)

    def weighed(weights: np.ndarray) -> DataFrame:
        return run.select("vid", "out_degree", (F.col("rank") + total("t", weights)).alias("rank"),
                          (F.col("c0") - total("c", weights)).alias("residual"))

    # Amounts that never meet again gain less than half. The sum of all sizes always falls in plain steps, so no run may end above them.
    if norm < plain_norm / 2:
        state, seen = written(weighed(best), name)
        if seen["size"] <= plain_sum:
            return state, seen
        name += "-plain"
    return written(weighed(ones), name)
