"""Link extraction, single rank steps and PageRank against small graphs and a brute-force power iteration."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenum.operators import graph as G
from plenum.operators.pagerank import PageRankDidNotConverge, run_pagerank
from plenum.sources.tables import load_table


def pages_frame(spark, pages):
    rows = [(i, title, None if links is None else [(0, t) for t in links]) for i, (title, links) in enumerate(pages)]
    return spark.createDataFrame(rows, "pageid bigint, title string, links array<struct<ns:int,title:string>>")


def graph_of(spark, adjacency):
    pages = pages_frame(spark, list(adjacency.items()))
    edges = G.link_edges(pages)
    return G.graph_vertices(pages, edges), edges


def as_dict(df, key="id", value="rank"):
    return {r[key]: r[value] for r in df.collect()}


def test_extract_links_merges_and_adds_targets(spark):
    pages = pages_frame(spark, [("A", ["B", "C", "B"]), ("B", ["C", "D"]), ("A", ["A"]), ("E", None), ("F", [])])
    got = {r["id"]: list(r["targets"]) for r in G.extract_links(pages).collect()}
    assert got == {"A": ["A", "B", "C"], "B": ["C", "D"], "C": [], "D": [], "E": [], "F": []}


def test_titles_match_exactly(spark):
    pages = pages_frame(spark, [("A  B", ["A B"]), ("A B", ["x\ty"])])
    got = {r["id"]: list(r["targets"]) for r in G.extract_links(pages).collect()}
    assert got == {"A  B": ["A B"], "A B": ["x\ty"], "x\ty": []}
    urls = as_dict(G.page_urls(pages), "title", "url")
    assert urls == {"A  B": "https://en.wikipedia.org/wiki/A_B", "A B": "https://en.wikipedia.org/wiki/A_B"}


@pytest.mark.parametrize("adjacency,ranks,expected", [
    ({"A": ["A", "B"], "B": []}, {"A": .5, "B": .5},
     {("A", "A"): .25, ("A", "B"): .25, ("B", "A"): .25, ("B", "B"): .25}),
    ({"A": ["B"], "B": []}, {"A": .5, "B": .5},
     {("A", "B"): .5, ("A", "A"): 0.0, ("B", "A"): .25, ("B", "B"): .25}),
    ({"A": ["B", "C"], "B": ["A"], "C": []}, {"A": .5, "B": .3, "C": .2},
     {("A", "B"): .25, ("A", "C"): .25, ("A", "A"): 0.0, ("B", "A"): .3, ("B", "B"): 0.0,
      ("C", "A"): .2 / 3, ("C", "B"): .2 / 3, ("C", "C"): .2 / 3}),
])
def test_rank_contributions(spark, adjacency, ranks, expected):
    vertices, edges = graph_of(spark, adjacency)
    r = spark.createDataFrame(list(ranks.items()), "id string, rank double")
    rows = G.rank_contributions(r, edges, vertices).collect()
    got = {(x["src"], x["dst"]): x["contribution"] for x in rows}
    assert len(rows) == len(got)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


def test_update_from_contributions_and_distance(spark):
    contributions = spark.createDataFrame([("x", "A", .25), ("x", "B", .25), ("y", "B", .5)],
                                          "src string, dst string, contribution double")
    assert as_dict(G.update_ranks_from_contributions(contributions, 2, 0.0)) == pytest.approx({"A": .25, "B": .75})
    got = as_dict(G.update_ranks_from_contributions(contributions, 2, 0.1))
    assert got == pytest.approx({"A": .275, "B": .725})
    a = spark.createDataFrame([("A", .5), ("B", .7), ("C", .2)], "id string, rank double")
    b = spark.createDataFrame([("A", .6), ("B", .85), ("C", .8)], "id string, rank double")
    assert G.rank_distance(a, b).first()["distance"] == pytest.approx(0.85)
    only = spark.createDataFrame([("D", .4)], "id string, rank double")
    assert G.rank_distance(a, only).first()["distance"] == pytest.approx(1.8)
    empty = spark.createDataFrame([], "id string, rank double")
    assert G.rank_distance(empty, empty).first()["distance"] == 0.0


def test_compact_step_equals_pairwise_step(spark):
    vertices, edges = graph_of(spark, {"A": ["B", "C"], "B": ["A", "D"], "C": ["C"], "D": [], "E": ["A"]})
    start = G.initial_ranks(vertices)
    n = vertices.count()
    pairwise = as_dict(G.update_ranks_from_contributions(G.rank_contributions(start, edges, vertices), n, 0.15))
    compact = as_dict(G.update_ranks(start, edges, vertices, 0.15))
    assert compact == pytest.approx(pairwise)


def _run(spark, tmp_path, adjacency, t, **kw):
    vertices, edges = graph_of(spark, adjacency)
    ranks, trace = run_pagerank(spark, vertices, edges, str(tmp_path / "state"), t=t, **kw)
    return as_dict(ranks), trace


@pytest.mark.parametrize("adjacency,t,expected,iterations", [
    ({"A": ["A", "B"], "B": ["A", "B"]}, 0.0, {"A": .5, "B": .5}, 1),
    ({"A": ["A", "B"], "B": ["A", "B"]}, 0.15, {"A": .5, "B": .5}, 1),
    ({"A": ["B"], "B": []}, 0.0, {"A": .332031, "B": .667969}, 7),
    ({"A": ["B"], "B": []}, 0.15, {"A": .351756, "B": .648244}, 6),
    ({"A": ["A", "B"], "B": ["A"]}, 0.0, {"A": .667969, "B": .332031}, 7),
    ({"A": ["A", "B"], "B": ["A"]}, 0.15, {"A": .648244, "B": .351756}, 6),
    ({"A": ["B", "C"], "B": ["A", "B"], "C": ["C"]}, 0.2, {"A": .154732, "B": .217324, "C": .627943}, 8),
])
def test_pagerank_small_graphs(spark, tmp_path, adjacency, t, expected, iterations):
    ranks, trace = _run(spark, tmp_path, adjacency, t)
    assert ranks == pytest.approx(expected, abs=1e-6)
    assert len(trace) == iterations
    assert all(s.distance >= 0.01 for s in trace[:-1]) and trace[-1].distance < 0.01


def test_pagerank_fails_without_convergence(spark, tmp_path):
    with pytest.raises(PageRankDidNotConverge):
        _run(spark, tmp_path, {"A": ["B", "C"], "B": ["A"], "C": ["A"]}, 0.0)


def test_pagerank_empty_graph(spark, tmp_path):
    ranks, trace = _run(spark, tmp_path, {}, 0.15)
    assert ranks == {} and trace == []


def brute_force_pagerank(adjacency: dict[str, set[str]], t=0.15, delta=0.01, max_iter=100):
    ids = sorted(set(adjacency) | {d for ts in adjacency.values() for d in ts})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    r = np.full(n, 1.0 / n)
    out = np.array([len(adjacency.get(v, ())) for v in ids])
    src = np.array([index[s] for s, ts in adjacency.items() for _ in ts], dtype=int)
    dst = np.array([index[d] for s, ts in adjacency.items() for d in ts], dtype=int)
    for i in range(1, max_iter + 1):
        inflow = np.zeros(n)
        np.add.at(inflow, dst, r[src] / out[src])
        new = (1 - t) * (inflow + r[out == 0].sum() / n) + t / n
        dist = np.abs(new - r).sum()
        r = new
        if dist < delta:
            return dict(zip(ids, r)), i
    raise AssertionError("no convergence")


def test_pagerank_matches_brute_force_on_wiki(spark, sf001, tmp_path):
    pages = load_table(spark, sf001, "wiki_pages")
    adjacency = {r["id"]: set(r["targets"]) for r in G.extract_links(pages).collect()}
    expected, iterations = brute_force_pagerank(adjacency)
    edges = G.link_edges(pages)
    ranks, trace = run_pagerank(spark, G.graph_vertices(pages, edges), edges, str(tmp_path / "wiki"))
    got = as_dict(ranks)
    assert len(trace) == iterations
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_resume_continues_from_last_iteration(spark, sf001, tmp_path):
    pages = load_table(spark, sf001, "wiki_pages")
    edges = G.link_edges(pages)
    vertices = G.graph_vertices(pages, edges)
    straight, straight_trace = run_pagerank(spark, vertices, edges, str(tmp_path / "straight"))
    state = str(tmp_path / "stopped")
    with pytest.raises(PageRankDidNotConverge):
        run_pagerank(spark, vertices, edges, state, max_iter=2)
    resumed, resumed_trace = run_pagerank(spark, vertices, edges, state)
    assert [s.iteration for s in resumed_trace] == [s.iteration for s in straight_trace]
    assert as_dict(resumed) == as_dict(straight)
    again, _ = run_pagerank(spark, vertices, edges, state)
    assert as_dict(again) == as_dict(straight)


def test_top_pages_and_mass(spark):
    ranks = spark.createDataFrame([("A b", 0.4), ("C\tD", 0.3), ("E", 0.3), ("F", 0.00123455)],
                                  "id string, rank double")
    rows = G.top_pages(ranks, 3).collect()
    assert [(r["pos"], r["id"], r["url"], r["rank_text"]) for r in rows] == [
        (1, "A b", "https://en.wikipedia.org/wiki/A_b", "0.4000000"),
        (2, "C\tD", "https://en.wikipedia.org/wiki/C_D", "0.3000000"),
        (3, "E", "https://en.wikipedia.org/wiki/E", "0.3000000")]
    assert G.top_pages(ranks, 4).collect()[3]["rank_text"] == "0.0012346"
    check = G.rank_mass_check(ranks).first()
    assert check["ok"] is True and check["total"] == pytest.approx(1.00123455)
    heavy = ranks.unionByName(spark.createDataFrame([("G", 0.02)], "id string, rank double"))
    check = G.rank_mass_check(heavy).first()
    assert check["ok"] is False and check["total"] == pytest.approx(1.02123455)
    empty = G.rank_mass_check(spark.createDataFrame([], "id string, rank double")).first()
    assert (empty["total"], empty["ok"]) == (0.0, False)


def test_degrees_sum_to_edge_count(spark, sf001):
    pages = load_table(spark, sf001, "wiki_pages")
    totals = G.page_degrees(pages).agg(F.sum("out_degree").alias("o"), F.sum("in_degree").alias("i")).first()
    assert totals["o"] == totals["i"] == G.link_edges(pages).count()


def test_pagerank_from_adjacency_adds_missing_targets(spark, tmp_path):
    adjacency = spark.createDataFrame([("A", ["B", "C", "B"]), ("B", ["A"])], "id string, targets array<string>")
    vertices = G.adjacency_vertices(adjacency)
    assert {r["id"]: r["out_degree"] for r in vertices.collect()} == {"A": 2, "B": 1, "C": 0}
    ranks, _ = run_pagerank(spark, vertices, G.adjacency_edges(adjacency).distinct(), str(tmp_path / "adj"))
    got = as_dict(ranks)
    assert set(got) == {"A", "B", "C"}
    assert sum(got.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("kw", [{"t": -0.1}, {"t": 1.5}, {"delta": 0.0}])
def test_pagerank_rejects_bad_parameters(spark, tmp_path, kw):
    vertices, edges = graph_of(spark, {"A": ["B"], "B": []})
    with pytest.raises(ValueError):
        run_pagerank(spark, vertices, edges, str(tmp_path / "bad"), **kw)
