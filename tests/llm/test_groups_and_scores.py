"""Near-duplicate groups against a comparison of all pairs, and the network's accuracy on held-out rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from plenum.llm import components, quality_net, simhash


def brute_groups(values: list[int], bits: int = 3) -> list[int]:
    """Smallest position that each value reaches over links of at most ``bits`` bits."""
    group = list(range(len(values)))
    near = [[j for j, b in enumerate(values) if (a ^ b).bit_count() <= bits] for a in values]
    while True:
        new = [min(group[j] for j in js) for js in near]
        if new == group:
            return group
        group = new


def test_links_find_every_close_pair(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**64, 30, np.uint64).tolist() + [0, 2**64 - 1]
    for _ in range(500):  # chains of close values
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        values.append(int(values[rng.integers(len(values))]) ^ sum(1 << int(b) for b in flips))
    values = sorted(set(values))
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components.components(simhash.links(frame)).collect()}
    found = [roots.get(r := int(np.uint64(v).view(np.int64)), r) for v in values]
    wanted = brute_groups(values)
    assert len(set(zip(found, wanted, strict=True))) == len(set(found)) == len(set(wanted))


def test_large_anchors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    frame = spark.createDataFrame([(v,) for v in range(256)], "fingerprint long")
    roots = components.components(simhash.links(frame)).collect()
    assert {r.root for r in roots} == {0} and len(roots) == 256


def test_fingerprints(spark):
    text = "The quick  brown\tFox jumps"
    shingles = ["the quick brown", "quick brown fox", "brown fox jumps"]
    frame = spark.createDataFrame([(s,) for s in shingles], "s string")
    hashes = [r[0] % 2**64 for r in frame.select(F.xxhash64("s")).collect()]
    wanted = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text.encode()) == wanted and simhash.fingerprint(b" \n") == 0


def test_near_duplicates_on_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(9, " ".join(words), 1), (4, " ".join(words[:-1]), 1), (5, None, 1), (3, "", 1), (7, "alone", 1), (7, "alone", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, root int")
    groups = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect())
    assert groups == [(3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (9, 4)]
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_no_table_of_near_duplicates_passes_through_the_driver(spark, monkeypatch):
    plans, keep = [], components.keep

    def spy(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, name)

    monkeypatch.setattr(components, "keep", spy)
    monkeypatch.setattr(simhash, "keep", spy)
    frame = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e")], "doc_id long, text string")
    found = simhash.near_duplicates(frame)
    assert sorted(r.component_id for r in found.collect()) == [1, 1, 3]
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


def test_network_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = quality_net.document_quality_scores(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    table = {(r.quality, r.predicted): r["count"] for r in
             scores.join(truth, "doc_id").groupBy("quality", "predicted").count().collect()}
    caught = table.get((0, 0), 0) / (table.get((0, 0), 0) + table.get((0, 1), 0))
    spared = table.get((1, 1), 0) / (table.get((1, 1), 0) + table.get((1, 0), 0))
    assert caught > 0.85 and spared > 0.97, table


def test_chunks_cover_every_place():
    texts = [b"", b"ab", bytes(range(256)) * 2, b"x" * (quality_net.CHUNK + quality_net.WIDTH - 1)]
    rows, first = quality_net.chunks(texts)
    assert [*np.diff([*first, len(rows)])] == [1, 1, 4, 1]
    assert rows[first[2]:first[3], :quality_net.CHUNK].tobytes().rstrip(b"\0") == texts[2].rstrip(b"\0")
