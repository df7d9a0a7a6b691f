"""Tweet statistics on small made-up tables: ties, empty input, local time and session zones."""

from __future__ import annotations

import datetime as dt

import pytest

from plenum.operators import tweets as T
from plenum.schemas import TWEETS

UTC = dt.timezone.utc


def tweets_frame(spark, rows):
    """Made-up tweets: (user_id, user_name, name, party, hashtags, created_at)."""
    full = [("f", i, 100 + i, ts, uid, handle, name, "text", tags, party)
            for i, (uid, handle, name, party, tags, ts) in enumerate(rows)]
    return spark.createDataFrame(full, TWEETS)


T0 = dt.datetime(2021, 3, 27, 23, 30, tzinfo=UTC)  # 00:30 in Berlin on 28 March, before the clock change


@pytest.fixture
def sample(spark):
    return tweets_frame(spark, [
        (1, "ada", "Ada", "Blau", ["x", "x", "y"], T0),
        (1, "ada", "Ada M", "Blau", ["y"], T0 + dt.timedelta(hours=1)),
        (2, "bob", "Bob", "Blau", [], T0 + dt.timedelta(hours=2)),
        (3, "cy", "Cy", "Rot", ["z", None], None),
        (3, "cy", "Cy", "rot", ["HASHTAG"], dt.datetime(2021, 10, 31, 0, 30, tzinfo=UTC)),
        (4, "dee", "Dee", "Grün", [], dt.datetime(2021, 10, 31, 1, 30, tzinfo=UTC)),
    ])


def test_empty_input_gives_empty_results(spark):
    empty = spark.createDataFrame([], TWEETS)
    assert T.top_hashtags(empty).count() == 0
    assert T.top_users(empty).count() == 0
    assert T.top_hashtags_per_party(empty).count() == 0
    assert T.busiest_days(empty).count() == 0
    assert T.party_share(empty).count() == 0


def test_local_time_across_clock_changes_in_any_session_zone(spark, sample):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = {r["line_no"]: (r["local_day"], r["local_hour"]) for r in T.tweet_local_time(sample).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == {0: ("2021-03-28", 0), 1: ("2021-03-28", 1), 2: ("2021-03-28", 3), 3: (None, None),
                       4: ("2021-10-31", 2), 5: ("2021-10-31", 2)}


def test_top_hashtags_ties_descending_and_repeats_counted(spark, sample):
    rows = [tuple(r) for r in T.top_hashtags(sample, 3).collect()]
    assert rows == [(1, "y", 2), (2, "x", 2), (3, "z", 1)]
    asc = [tuple(r) for r in T.top_hashtags(sample, 2, tag_order="asc").collect()]
    assert asc == [(1, "x", 2), (2, "y", 2)]


def test_top_hashtags_per_party_keeps_tagless_parties(spark, sample):
    got = {r["party"]: [(t["tag"], t["n"]) for t in r["top"]] for r in T.top_hashtags_per_party(sample, 1).collect()}
    assert got == {"Blau": [("x", 2)], "Grün": [], "Rot": [("z", 1)], "rot": [("HASHTAG", 1)]}


def test_party_share_rounds_half_up_in_stated_order(spark):
    rows = [(i, f"u{i}", "n", "A" if i < 29 else "B", [], None) for i in range(200)]
    shares = {r["party"]: r["pct"] for r in T.party_share(tweets_frame(spark, rows)).collect()}
    assert shares == {"A": 14, "B": 86}
    eighth = [(i, f"u{i}", "n", "A" if i < 1 else "B", [], None) for i in range(8)]
    assert {r["party"]: r["pct"] for r in T.party_share(tweets_frame(spark, eighth)).collect()} == {"A": 13, "B": 88}


def test_peak_hour_lowest_on_ties(spark, sample):
    got = {r["party"]: r["hour"] for r in T.peak_hour_per_party(sample).collect()}
    assert got == {"Blau": 0, "rot": 2, "Grün": 2}


def test_members_and_switchers(spark, sample):
    members = {r["party"]: r["members"] for r in T.members_per_party(sample).collect()}
    assert members == {"Blau": 2, "Rot": 1, "rot": 1, "Grün": 1}
    assert {r["user_id"]: list(r["parties"]) for r in T.party_switchers(sample).collect()} == {3: ["Rot", "rot"]}
    assert {r["user_id"]: list(r["names"]) for r in T.renamed_users(sample).collect()} == {1: ["Ada", "Ada M"]}


def test_hashtag_top_days_counts_repeats(spark, sample):
    rows = [tuple(r) for r in T.hashtag_top_days(sample, "x").collect()]
    assert rows == [(1, "2021-03-28", 2)]
    rows = [tuple(r) for r in T.hashtag_top_days_of_top_tag(sample).collect()]
    assert rows == [(1, "2021-03-28", 2)]


def test_approximate_counts_within_bounds(spark, sf001):
    from pyspark.sql import functions as F

    from plenum.plans import tweets as P

    tweets = P.parsed_tweets(spark, sf001).persist()
    exact = {r["party"]: r["members"] for r in T.members_per_party(tweets).collect()}
    for r in T.approx_members_per_party(tweets).collect():
        assert abs(r["members_est"] - exact[r["party"]]) <= 0.1 * exact[r["party"]]
    counts = {r["tag"]: r["n"] for r in T.hashtag_counts(tweets).collect()}
    total = sum(counts.values())
    reported = {r["tag"]: r["n_est"] for r in T.approx_top_hashtags(tweets).collect()}
    for tag, n in counts.items():
        if n >= 0.01 * total:
            assert tag in reported
        if n < 0.005 * total:
            assert tag not in reported
    for tag, est in reported.items():
        assert abs(est - counts[tag]) <= 0.001 * total
    distinct = {r["party"]: r["d"] for r in T.tag_occurrences(tweets, "party").groupBy("party")
                .agg(F.count_distinct("tag").alias("d")).collect()}
    for r in T.approx_distinct_hashtags_per_party(tweets).collect():
        assert abs(r["tags_est"] - distinct[r["party"]]) <= 0.1 * distinct[r["party"]]
    tweets.unpersist()
