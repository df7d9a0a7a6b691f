"""Strict ingest, tweet history, mentions and link distances on small made-up inputs."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest
from conftest import lines_frame
from oracle_compare import assert_same
from pyspark.sql import functions as F

from plenum.operators import ingest, tweets_sql
from plenum.operators.distances import link_distances
from plenum.plans import graph as G
from plenum.plans import ingest_jobs as J


def test_strict_ingest_loads_or_refuses_whole_files(spark, sf001, tmp_path):
    out = str(tmp_path / "strict")
    first = J.ingest_tweets_strict(spark, sf001, out).count()
    assert J.ingest_tweets_strict(spark, sf001, out).count() == first
    assert_same(J.strict_outputs(spark, out)[1], sf001, tweets_sql.REFUSED_FILES_SQL)


def test_own_defaults_only_fill_what_is_missing(spark):
    # Made-up lines for the test.
    lines = lines_frame(spark, ['{"user_id":1}', '{"user_id":1,"hashtags":[],"partei":"","created_at":""}'])
    own = ingest.classify_tweet_lines(lines, defaults={"partei": "P", "hashtags": ["a", "b"]}, fallback_time=F.col("landed_at"))
    rows = own.orderBy("line_no").select("party", "hashtags", F.col("created_at") == F.lit("2021-05-10 06:00:00")).collect()
    assert [tuple(r) for r in rows] == [("P", ["a", "b"], False), ("", [], True)]
    with pytest.raises(ValueError, match="user_id"):
        ingest.classify_tweet_lines(lines, defaults={"user_id": 1})


def test_history_is_the_same_for_any_order_of_batches(spark, sf001, tmp_path):
    versions = J.tweet_versions(J.load_table(spark, sf001, "tweet_lines"))
    parts = [versions.where(F.pmod(F.hash("file_name", "line_no"), F.lit(3)) == i) for i in range(3)]
    table = str(tmp_path / "history")
    for i in (2, 0, 1, 0):
        J.merge_history_batch(spark, table, parts[i])
    assert_same(J.history_table(spark, table), sf001, tweets_sql.TWEET_HISTORY_SQL)


def test_mentions_skip_what_is_no_handle(spark):
    # Made-up lines for the test.
    lines = lines_frame(spark, ['{"user_id":1,"username":"a","mentions":["b",1,null,{"c":1},"b"]}',
                                '{"user_id":1,"username":"b","mentions":"c"}', '{"user_id":1,"username":"c"}', "x"])
    assert sorted(map(tuple, ingest.tweet_mentions(lines).fillna("").collect())) == [("a", "b"), ("a", "b"), ("b", ""), ("c", "")]


def test_mentioned_accounts_sum_to_one(spark, odd):
    rows = G.rank_mentioned_accounts(spark, odd).collect()
    assert abs(sum(r["rank"] for r in rows) - 1) < 1e-6
    assert len({r["user_name"] for r in rows}) == len(rows)
    assert sum(r["mentioned_by"] for r in rows) == ingest.tweet_mentions(
        J.load_table(spark, odd, "tweet_lines")).where("handle IS NOT NULL").distinct().count()


@pytest.mark.parametrize("start", [None, "no such page"])
def test_page_distances_match_a_search_in_memory(spark, odd, start):
    links = {r["id"]: r["targets"] for r in G.extract_links(spark, odd).collect()}
    first = start or min((r["pageid"], r["title"]) for r in G.pages(spark, odd).collect())[1]
    expected = {first: 0} if first in links else {}
    waiting = deque(expected)
    while waiting:
        page = waiting.popleft()
        for target in links[page]:
            if target not in expected:
                expected[target] = expected[page] + 1
                waiting.append(target)
    via: dict = {}
    for page, targets in links.items():
        for target in targets:
            if page in expected and expected[target] == expected[page] + 1:
                via[target] = min(page, via.get(target, page))
    got = {r["id"]: (r["distance"], r["via"]) for r in G.page_distances(spark, odd, start).collect()}
    assert got == {v: (expected.get(v), via.get(v)) for v in links}


def test_distances_along_a_chain(spark, tmp_path):
    chain = spark.range(12).select(F.format_string("%02d", "id").alias("src"), F.format_string("%02d", F.col("id") + 1).alias("dst"))
    vertices = chain.select(F.col("src").alias("id")).union(chain.select("dst")).distinct()
    rows = link_distances(vertices, chain, "00", str(tmp_path / "chain")).collect()
    assert {int(r["id"]): r["distance"] for r in rows} == {i: i for i in range(13)}


def test_converged_ranks_solve_the_equations(spark, odd):
    ranks = {r["id"]: r["rank"] for r in G.converged_pagerank(spark, odd).collect()}
    links = {r["id"]: r["targets"] for r in G.extract_links(spark, odd).collect()}
    names = {v: i for i, v in enumerate(links)}
    r = np.array([ranks[v] for v in links])
    inflow = np.zeros(len(r))
    for v, targets in links.items():
        if targets:
            inflow[[names[t] for t in targets]] += ranks[v] / len(targets)
        else:
            inflow += ranks[v] / len(r)
    assert np.allclose(0.85 * inflow + 0.15 / len(r), r, rtol=1e-4, atol=0)
