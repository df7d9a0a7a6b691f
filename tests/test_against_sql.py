"""Every query that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from oracle_compare import assert_same

from plenum.operators import graph_sql, keyed_sql, tweets_sql
from plenum.plans import graph as G
from plenum.plans import ingest_jobs as J
from plenum.plans import keyed as K
from plenum.plans import streams as S
from plenum.plans import tweets as T

CASES = {
    "read_tweet_lines": (T.read_tweet_lines, tweets_sql.READ_TWEET_LINES_SQL),
    "parse_tweets": (T.parse_tweets, tweets_sql.PARSED_TWEETS_SQL),
    "tweet_rejects": (T.tweet_rejects, tweets_sql.TWEET_REJECTS_SQL),
    "tweet_reject_summary": (T.tweet_reject_summary, tweets_sql.TWEET_REJECT_SUMMARY_SQL),
    "normalize_timestamps": (T.normalize_timestamps, tweets_sql.NORMALIZED_TIMESTAMPS_SQL),
    "decode_json_lines": (T.decode_json_lines, tweets_sql.DECODED_JSON_LINES_SQL),
    "duplicate_tweet_lines": (T.duplicate_tweet_lines, tweets_sql.DUPLICATE_TWEET_LINES_SQL),
    "tweet_local_time": (T.tweet_local_time, tweets_sql.TWEET_LOCAL_TIME_SQL),
    "landing_delays": (T.landing_delays, tweets_sql.LANDING_DELAYS_SQL),
    "top_users": (T.top_users, tweets_sql.TOP_USERS_SQL),
    "top_users_by_id_count": (T.top_users_by_id_count, tweets_sql.TOP_USERS_BY_ID_COUNT_SQL),
    "party_names": (T.party_names, tweets_sql.PARTY_NAMES_SQL),
    "party_member_names": (T.party_member_names, tweets_sql.PARTY_MEMBER_NAMES_SQL),
    "tweets_per_party": (T.tweets_per_party, tweets_sql.TWEETS_PER_PARTY_SQL),
    "tweets_per_party_by_name": (T.tweets_per_party_by_name, tweets_sql.TWEETS_PER_PARTY_BY_NAME_SQL),
    "members_per_party": (T.members_per_party, tweets_sql.MEMBERS_PER_PARTY_SQL),
    "avg_tweets_per_member": (T.avg_tweets_per_member, tweets_sql.AVG_TWEETS_PER_MEMBER_SQL),
    "party_share": (T.party_share, tweets_sql.PARTY_SHARE_SQL),
    "top_hashtags": (T.top_hashtags, tweets_sql.TOP_HASHTAGS_SQL),
    "top_hashtags_per_party": (T.top_hashtags_per_party, tweets_sql.TOP_HASHTAGS_PER_PARTY_SQL),
    "hashtag_top_days": (T.hashtag_top_days, tweets_sql.HASHTAG_TOP_DAYS_SQL),
    "busiest_days": (T.busiest_days, tweets_sql.BUSIEST_DAYS_SQL),
    "peak_hour_per_party": (T.peak_hour_per_party, tweets_sql.PEAK_HOUR_PER_PARTY_SQL),
    "daily_party_activity": (T.daily_party_activity, tweets_sql.DAILY_PARTY_ACTIVITY_SQL),
    "hourly_party_profile": (T.hourly_party_profile, tweets_sql.HOURLY_PARTY_PROFILE_SQL),
    "hashtag_daily_trend": (T.hashtag_daily_trend, tweets_sql.HASHTAG_DAILY_TREND_SQL),
    "user_activity_summary": (T.user_activity_summary, tweets_sql.USER_ACTIVITY_SUMMARY_SQL),
    "renamed_users": (T.renamed_users, tweets_sql.RENAMED_USERS_SQL),
    "party_switchers": (T.party_switchers, tweets_sql.PARTY_SWITCHERS_SQL),
    "party_member_directory": (T.party_member_directory, tweets_sql.PARTY_MEMBER_DIRECTORY_SQL),
    "top_users_per_party": (T.top_users_per_party, tweets_sql.TOP_USERS_PER_PARTY_SQL),
    "party_scoreboard": (T.party_scoreboard, tweets_sql.PARTY_SCOREBOARD_SQL),
    "trending_hashtags": (T.trending_hashtags, tweets_sql.TRENDING_HASHTAGS_SQL),
    "tweet_history": (J.tweet_history, tweets_sql.TWEET_HISTORY_SQL),
    "ingest_tweets_strict": (J.ingest_tweets_strict, tweets_sql.TWEETS_OF_SOUND_FILES_SQL),
    "ingest_tweets_own_defaults": (J.ingest_tweets_own_defaults, tweets_sql.TWEETS_OWN_DEFAULTS_SQL),
    "resolve_mentions": (T.resolve_mentions, tweets_sql.RESOLVED_MENTIONS_SQL),
    "party_words": (T.party_words, tweets_sql.PARTY_WORDS_SQL),
    "party_dialogue": (T.party_dialogue, tweets_sql.PARTY_DIALOGUE_SQL),
    "hashtag_storms": (T.hashtag_storms, tweets_sql.HASHTAG_STORMS_SQL),
    "typical_engagement": (T.typical_engagement, tweets_sql.TYPICAL_ENGAGEMENT_SQL),
    "compact_tweet_files": (J.compact_tweet_files, tweets_sql.LINES_PER_MONTH_SQL),
    "reload_wiki_dump": (J.reload_wiki_dump, graph_sql.WIKI_PAGES_SQL),
    "page_triangles": (G.page_triangles, graph_sql.PAGE_TRIANGLES_SQL),
    "extract_links": (G.extract_links, graph_sql.EXTRACT_LINKS_SQL),
    "initial_ranks": (G.initial_ranks, graph_sql.INITIAL_RANKS_SQL),
    "update_ranks": (G.update_ranks, graph_sql.UPDATE_RANKS_SQL),
    "rank_distance": (G.rank_distance, graph_sql.RANK_DISTANCE_SQL),
    "pagerank": (G.pagerank, graph_sql.PAGERANK_SQL),
    "pagerank_iteration_trace": (G.pagerank_iteration_trace, graph_sql.PAGERANK_ITERATION_TRACE_SQL),
    "rank_mass_check": (G.rank_mass_check, graph_sql.RANK_MASS_CHECK_SQL),
    "top_pages": (G.top_pages, graph_sql.TOP_PAGES_SQL),
    "pagerank_report": (G.pagerank_report, graph_sql.PAGERANK_REPORT_SQL),
    "resume_pagerank": (G.resume_pagerank, graph_sql.PAGERANK_SQL),
    "page_degrees": (G.page_degrees, graph_sql.PAGE_DEGREES_SQL),
    "dangling_pages": (G.dangling_pages, graph_sql.DANGLING_PAGES_SQL),
    "missing_link_targets": (G.missing_link_targets, graph_sql.MISSING_LINK_TARGETS_SQL),
    "page_urls": (G.page_urls, graph_sql.PAGE_URLS_SQL),
    "repeated_page_titles": (G.repeated_page_titles, graph_sql.REPEATED_PAGE_TITLES_SQL),
    "keyed_multiples": (K.keyed_multiples, keyed_sql.KEYED_MULTIPLES_SQL),
    "keyed_multiples_summary": (K.keyed_multiples_summary, keyed_sql.KEYED_MULTIPLES_SUMMARY_SQL),
    "first_rows": (K.first_rows, keyed_sql.FIRST_ROWS_SQL),
    "count_where": (K.count_where, keyed_sql.COUNT_WHERE_SQL),
    "sum_where": (K.sum_where, keyed_sql.SUM_WHERE_SQL),
    "sum_by_key": (K.sum_by_key, keyed_sql.SUM_BY_KEY_SQL),
    "count_by_key": (K.count_by_key, keyed_sql.COUNT_BY_KEY_SQL),
    "typed_projection": (K.typed_projection, keyed_sql.TYPED_PROJECTION_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder_name, name):
    fn, sql = CASES[name]
    folder = os.path.join(data_dir, folder_name)
    assert_same(fn(spark, folder), folder, sql)


def test_rank_contributions_match_reference_sql(spark, odd):
    assert_same(G.rank_contributions(spark, odd), odd, graph_sql.RANK_CONTRIBUTIONS_SQL)


def test_strongly_connected_pages_match_reference_sql(spark, odd):
    assert_same(G.strongly_connected_pages(spark, odd), odd, graph_sql.STRONGLY_CONNECTED_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_published_statistics_match_reference_sql(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    assert_same(J.publish_party_statistics(spark, folder).drop("changed_in"), folder, tweets_sql.DAILY_PARTY_STATISTICS_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_posting_sessions_match_reference_sql(spark, data_dir, tmp_path, folder_name):
    folder = os.path.join(data_dir, folder_name)
    assert_same(S.stream_posting_sessions(spark, folder, str(tmp_path / "state")), folder, tweets_sql.POSTING_SESSIONS_SQL)
