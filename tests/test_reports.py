"""End-to-end reports agree with the individual queries they gather."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from plenum.plans import graph as G
from plenum.plans import keyed as K
from plenum.plans import tweets as T


def test_statistics_report_matches_each_statistic(spark, sf001, tmp_path):
    report = T.tweet_statistics_report(spark, sf001, str(tmp_path / "report"))
    by_name = {}
    for r in report.collect():
        by_name.setdefault(r["statistic"], []).append(json.loads(r["row"]))
    assert set(by_name) == set(T.STATISTICS)
    singles = {
        "top_users": T.top_users, "party_names": T.party_names, "tweets_per_party": T.tweets_per_party,
        "members_per_party": T.members_per_party, "busiest_days": T.busiest_days,
        "party_share": T.party_share, "peak_hour_per_party": T.peak_hour_per_party,
        "hashtag_top_days": T.hashtag_top_days, "top_hashtags": T.top_hashtags,
    }
    for name, fn in singles.items():
        expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in fn(spark, sf001).collect())
        got = sorted(json.dumps(r, sort_keys=True) for r in by_name[name])
        assert got == expected, name


def test_pagerank_report_writes_ranks_and_reports_top_five(spark, sf001, tmp_path):
    out = str(tmp_path / "pr")
    top = G.pagerank_report(spark, sf001, out)
    assert top.columns == ["pos", "id", "url", "rank_text"]
    ranks = spark.read.parquet(f"{out}/ranks")
    assert ranks.count() == G.extract_links(spark, sf001).count()
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1.0) < 1e-9
    best = ranks.orderBy(F.desc("rank"), "id").limit(5).collect()
    rows = top.orderBy("pos").collect()
    assert [r["id"] for r in rows] == [b["id"] for b in best]
    assert [r["rank_text"] for r in rows] == [f"{round(b['rank'], 7):.7f}" for b in best]


def test_keyed_tutorial_report_sections(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    report = K.keyed_tutorial_report(spark, folder).collect()
    sections = {}
    for r in report:
        sections.setdefault(r["section"], []).append(r)
    assert [r["pos"] for r in sections["first_rows"]] == list(range(1, 21))
    counts = {r["key"]: r["value"] for r in sections["count_by_key"]}
    sums = {r["key"]: r["value"] for r in sections["sum_by_key"]}
    summary = {r["key"]: (r["n"], r["total"]) for r in K.keyed_multiples_summary(spark, folder).collect()}
    assert {k: (counts[k], sums[k]) for k in counts} == {k: v for k, v in summary.items() if v[0] > 0}
    (one_count,) = sections["count_where"]
    (one_sum,) = sections["sum_where"]
    assert one_count["key"] == one_sum["key"] == min(summary)
    assert (one_count["value"], one_sum["total"]) == (summary[one_count["key"]][0], float(summary[one_count["key"]][1]))
