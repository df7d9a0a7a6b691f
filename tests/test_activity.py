"""As-of joins, reach sketches and refreshed ranks against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from conftest import lines_frame
from pyspark.sql import functions as F

from plenum.operators import graph, rank_refresh
from plenum.operators.as_of import with_last_before
from plenum.operators.components import strongly_connected
from plenum.operators.rank_refresh import refresh_ranks
from plenum.operators.triangles import page_triangles
from plenum.plans import graph as G
from plenum.plans import ingest_jobs as J
from plenum.plans import tweets as T


@pytest.mark.parametrize("period_days", [1, 7, 10_000])
def test_last_fact_before_each_event(spark, period_days):
    rng, start = random.Random(5), dt.datetime(2021, 1, 1)
    time = lambda: start + dt.timedelta(hours=rng.randrange(24 * 60))
    facts = [(rng.choice("ab"), time(), i, f"name {i}") for i in range(200)]
    events = [(i, rng.choice("abc"), time()) for i in range(300)]
    found = with_last_before(spark.createDataFrame(events, "n int, key string, at timestamp"),
                             spark.createDataFrame(facts, "key string, at timestamp, id int, name string"),
                             "key", "at", "id", "known", period_days).collect()
    last = lambda key, at: max((f[1:] for f in facts if f[0] == key and f[1] < at), default=None)
    assert sorted((r.n, r.key, r.at, r.known and tuple(r.known)) for r in found) == [(*e, last(*e[1:])) for e in events]


def test_reach_of_any_period_from_daily_summaries(spark, sf001):
    tweets = T.parsed_tweets(spark, sf001).where("created_at IS NOT NULL")
    month = F.date_format(F.from_utc_timestamp("created_at", "Europe/Berlin"), "yyyy-MM").alias("month")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in tweets.select(month, "party", "user_id").cube("month", "party").agg(
        F.count("*"), F.count_distinct("user_id")).collect()}
    rows = T.party_reach(spark, sf001).collect()
    assert {(r.month, r.party): r.tweets for r in rows} == {k: v[0] for k, v in exact.items()} and len(rows) == len(exact)
    assert all(abs(r.members_est - exact[r.month, r.party][1]) <= 0.1 * exact[r.month, r.party][1] for r in rows)


def solved(links: dict) -> dict:
    """PageRank's limit as the solution of its equations."""
    names = {v: i for i, v in enumerate(links)}
    step = np.full((len(links), len(links)), 0.0)
    for v, targets in links.items():
        step[[names[x] for x in targets] if targets else slice(None), names[v]] = 1 / (len(targets) or len(links))
    ranks = np.linalg.solve(np.eye(len(links)) - 0.85 * step, np.full(len(links), 0.15 / len(links)))
    return dict(zip(links, ranks, strict=True))


def test_refreshed_ranks_solve_the_equations(spark, odd, tmp_path):
    pages = G.pages(spark, odd)
    earlier = pages.where("pageid % 40 <> 3")  # some pages, and what only they link to, come later
    of = lambda p: solved({r["id"]: r["targets"] for r in graph.extract_links(p).collect()})
    state, before, after = str(tmp_path / "ranks"), of(earlier), of(pages)
    first = {r["id"]: r["rank"] for r in G.refresh_pagerank(earlier, state).collect()}
    assert first.keys() == before.keys() and all(abs(first[v] - before[v]) < 1e-4 * before[v] for v in before)
    rows = G.refresh_pagerank(pages, state).collect()
    assert {r["id"] for r in rows} == after.keys()
    assert all(abs(r["rank"] - after[r["id"]]) < 1e-4 * after[r["id"]] and r["previous_rank"] == first.get(r["id"]) for r in rows)


def test_few_vertices_send_after_a_small_change(spark, tmp_path):
    """Pages far behind a changed link keep their ranks; an unchanged graph sends nothing."""
    ring = spark.range(600).select(F.col("id").cast("string").alias("src"), ((F.col("id") + 1) % 600).cast("string").alias("dst"))
    vertices = lambda e: graph.graph_vertices(e.select(F.col("src").alias("title")), e)
    ranks, from_nothing = refresh_ranks(vertices(ring), ring, None, str(tmp_path / "a"))
    ranks.write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    assert refresh_ranks(vertices(ring), ring, stored, str(tmp_path / "b"))[1] == []
    changed = ring.union(spark.createDataFrame([("5", "300")], ring.schema))
    _, sent = refresh_ranks(vertices(changed), changed, stored, str(tmp_path / "c"))
    assert 0 < sum(sent) < sum(from_nothing) / 20


def test_steps_leave_out_vertices_without_links(spark, tmp_path):
    """Three pages link to each other and to forty titles without a page; all ranks solve their equations."""
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")] + [("abc"[i % 3], f"missing {i}") for i in range(40)]
    edges = spark.createDataFrame(links, "src string, dst string")
    vertices = graph.graph_vertices(edges.select(F.col("src").alias("title")), edges)
    ranks = {r.id: r.rank for r in refresh_ranks(vertices, edges, None, str(tmp_path / "w"))[0].collect()}
    assert {spark.read.parquet(str(p)).count() for p in (tmp_path / "w" / "steps").iterdir()} == {3}
    out = {s: sum(s == x for x, _ in links) for s in "abc"}
    spread = sum(r for v, r in ranks.items() if v not in out) / len(ranks)
    assert len(ranks) == 43 and abs(sum(ranks.values()) - 1) < 1e-9
    for v, rank in ranks.items():
        wanted = 0.85 * (sum(ranks[s] / out[s] for s, d in links if d == v) + spread) + 0.15 / len(ranks)
        assert abs(rank - wanted) < 1e-4 * wanted


def test_ranks_are_written_once_for_many_steps(spark, tmp_path, monkeypatch):
    """Steps write only amounts on their way. Repeated links count once, and ids that get the same number get others."""
    number = rank_refresh.id_number
    monkeypatch.setattr(rank_refresh, "id_number", lambda c, salt: number(c, salt) if salt else F.length(c).cast("long"))
    links = {"a": ["b", "c"], "b": ["c"], "c": ["a", "dd"], "dd": []}
    edges = spark.createDataFrame([(s, d) for s in links for d in links[s]] + [("a", "b")], "src string, dst string")
    ranks, sent = refresh_ranks(spark.createDataFrame([(v,) for v in links], "id string"), edges, None, str(tmp_path))
    found, wanted = {r.id: r.rank for r in ranks.collect()}, solved(links)
    assert found.keys() == wanted.keys() and all(abs(found[v] - wanted[v]) < 1e-4 * wanted[v] for v in wanted)
    assert len(sent) > 5 and len(list((tmp_path / "steps").iterdir())) <= 2 + len(sent) // 10


def test_triangles_send_numbers_not_titles(spark, tmp_path):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d")], "src string, dst string")
    found = page_triangles(graph.graph_vertices(edges.select(F.col("src").alias("title")), edges), edges, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1, 1.0), ("b", 2, 1, 1.0), ("c", 3, 1, 1 / 3), ("d", 1, 0, None)]
    assert {kind for _, kind in spark.read.parquet(str(tmp_path / "links")).dtypes} == {"bigint"}


def test_published_rows_carry_the_batch_that_changed_them(spark, tmp_path):
    # Made-up lines for the test.
    line = lambda i, day, likes: f'{{"id":{i},"user_id":1,"partei":"P","likes_count":{likes},"created_at":"2021-05-{day} 12:00:00 CEST"}}'
    batch = lambda landed, *lines: J.tweet_versions(lines_frame(spark, list(lines), landed))
    state = str(tmp_path / "published")
    first, second = batch("2021-05-20 00:00:00", line(1, 10, 1), line(2, 11, 1)), batch("2021-06-20 00:00:00", line(2, 11, 5), line(3, 12, 0))
    for frame, label in ((first, "a"), (second, "b"), (second, "c"), (first, "d")):
        rows = spark.read.parquet(J.publish_batch(spark, state, frame, label)).orderBy("local_day").collect()
        found = [(r.local_day[-2:], r.tweets, r.likes, r.changed_in) for r in rows]
        assert found == ([("10", 1, 1, "a"), ("11", 1, 1, "a")] if label == "a" else
                         [("10", 1, 1, "a"), ("11", 1, 5, "b"), ("12", 1, 0, "b")])


def test_components_of_chains_and_rings(spark, tmp_path):
    """Two rings joined one way, a chain into the first, a page that links to itself and one without links."""
    ring = lambda name, n: [(f"{name}{i:02d}", f"{name}{(i + 1) % n:02d}") for i in range(n)]
    links = ring("m", 9) + ring("b", 5) + [("m03", "b02"), ("self", "self"), ("m01", "m07")] + [(f"c{i}", f"c{i + 1}") for i in range(6)] + [("c6", "m00")]
    edges = spark.createDataFrame(links, "src string, dst string")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).union(spark.createDataFrame([("alone",)], "id string")).distinct()
    found = {r.id: (r.component, r.size, r.is_trap) for r in strongly_connected(vertices, edges, str(tmp_path / "scc")).collect()}
    expected = {f"m{i:02d}": ("m00", 9, False) for i in range(9)} | {f"b{i:02d}": ("b00", 5, True) for i in range(5)}
    expected |= {f"c{i}": (f"c{i}", 1, False) for i in range(7)} | {"self": ("self", 1, True), "alone": ("alone", 1, True)}
    assert found == expected
    assert strongly_connected(vertices.limit(0), edges.limit(0), str(tmp_path / "none")).count() == 0
