"""Plan properties: no Python in any plan, no pairwise product in PageRank, partition-count independence."""

from __future__ import annotations

import os

import pytest

from plenum.plans import graph as G
from plenum.plans import keyed as K
from plenum.plans import tweets as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY = [
    T.read_tweet_lines, T.decode_json_lines, T.parse_tweets, T.normalize_timestamps, T.tweet_rejects,
    T.tweet_reject_summary, T.duplicate_tweet_lines, T.tweet_local_time, T.landing_delays, T.top_users,
    T.top_users_by_id_count, T.top_users_per_party, T.user_activity_summary, T.renamed_users,
    T.party_switchers, T.party_names, T.party_member_names, T.party_member_directory, T.tweets_per_party,
    T.tweets_per_party_by_name, T.members_per_party, T.avg_tweets_per_member, T.party_share,
    T.top_hashtags, T.top_hashtags_per_party, T.hashtag_daily_trend, T.hashtag_top_days, T.busiest_days,
    T.hourly_party_profile, T.peak_hour_per_party, T.daily_party_activity, T.approx_members_per_party,
    T.approx_distinct_hashtags_per_party, T.approx_top_hashtags,
    G.extract_links, G.page_degrees, G.dangling_pages, G.missing_link_targets, G.page_urls,
    G.repeated_page_titles, G.initial_ranks, G.update_ranks, G.rank_distance,
    K.keyed_multiples, K.keyed_multiples_summary, K.first_rows, K.count_where, K.sum_where, K.sum_by_key,
    K.count_by_key, K.typed_projection,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_pagerank_iteration_has_no_pairwise_product(spark, data_dir, tmp_path):
    import plenum.operators.pagerank as M

    plans = []
    original = M._write_observed

    def spy(df, path, i):
        plans.append(_plan(df))
        return original(df, path, i)

    M._write_observed = spy
    try:
        G._pagerank(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "state"))
    finally:
        M._write_observed = original
    assert plans
    for plan in plans:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_pairwise_contributions_are_not_shuffled(spark, data_dir):
    """The rows that dangling vertices pay join the summed ones at the very end."""
    plan = G.rank_contributions(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Join Cross") + plan.count("Join Inner\n") == 1


@pytest.mark.parametrize("fn", [T.top_hashtags_per_party, T.peak_hour_per_party, T.party_share,
                                G.extract_links, K.sum_by_key], ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partition_count(spark, data_dir, fn):
    folder = os.path.join(data_dir, "sf0.01")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(repr(tuple(r)) for r in fn(spark, folder).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
