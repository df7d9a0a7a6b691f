"""Streaming jobs over the tweet_lines table of a folder.

Each job reads the landed lines as a stream, runs until every available line
is processed (``availableNow``), and returns the current content of its sink.
State lives under the shared checkpoint folder, named after the table's path, so
running a job again resumes from its checkpoint and takes only files that have
landed since: lines already processed are neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenum import workdir
from plenum.sources.tables import table_path
from plenum.streaming import tweets as S

LINES_FILE = "tweet_lines.parquet"


def _run(spark: SparkSession, folder: str, job: str, state_dir: str | None) -> S.StreamRun:
    state = state_dir or workdir.growing_state_dir(spark, job, table_path(folder, "tweet_lines"))
    return S.StreamRun(state)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of files."""
    path = table_path(folder, "tweet_lines")
    if workdir.is_folder(spark, path):
        return S.line_stream(spark, path)
    return S.line_stream(spark, folder, glob=LINES_FILE)


def stream_ingest_tweets(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    run = _run(spark, folder, "stream_ingest_tweets", state_dir)
    S.start_ingest(_lines(spark, folder), run)
    return S.ingest_tables(spark, run)[0]


def _counts(spark: SparkSession, folder: str, name: str, state_dir: str | None) -> DataFrame:
    run = _run(spark, folder, f"stream_{name}", state_dir)
    S.start_counts(_lines(spark, folder), run, name)
    return S.current_counts(spark, run, name)


def stream_tweets_per_party(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _counts(spark, folder, "party_counts", state_dir)


def stream_daily_tweet_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _counts(spark, folder, "daily_counts", state_dir)


def stream_hashtag_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _counts(spark, folder, "hashtag_counts", state_dir)


def stream_members_per_party(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _counts(spark, folder, "member_counts", state_dir)


def stream_windowed_party_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _counts(spark, folder, "windowed_party_counts", state_dir)


def stream_posting_sessions(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Each account's runs of tweets without a pause of over six hours."""
    return S.sessions(_counts(spark, folder, "session_parts", state_dir))
