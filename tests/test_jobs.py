"""Jobs that write tables: batch and incremental ingest, versioned merge, JSON export."""

from __future__ import annotations

import datetime as dt
import os

from conftest import lines_frame
from oracle_compare import assert_same
from pyspark.sql import functions as F

from plenum import schemas, workdir
from plenum.operators import ingest, tweets_sql
from plenum.plans import ingest_jobs as J
from plenum.sources.tables import load_table


def _keyed(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_ingest_splits_every_line_once_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    first = J.ingest_tweet_files(spark, sf001, out)
    n_lines = load_table(spark, sf001, "tweet_lines").count()
    rejects = J.ingest_outputs(spark, out)[1]
    assert first.count() + rejects.count() == n_lines
    assert_same(first, sf001, tweets_sql.PARSED_TWEETS_SQL)
    assert_same(rejects, sf001, tweets_sql.TWEET_REJECTS_SQL)
    n_first = first.count()
    again = J.ingest_tweet_files(spark, sf001, out)
    assert again.count() == n_first
    assert J.ingest_outputs(spark, out)[1].count() == n_lines - n_first


def test_incremental_runs_equal_one_batch(spark, sf001, tmp_path):
    state = str(tmp_path / "incremental")
    lines = load_table(spark, sf001, "tweet_lines")
    n_runs = 0
    while J.ingest_run(spark, lines, state, max_files=700) > 0:
        n_runs += 1
    assert n_runs >= 3
    tweets, rejects = J.incremental_tables(spark, state)
    assert_same(tweets, sf001, tweets_sql.PARSED_TWEETS_SQL)
    assert_same(rejects, sf001, tweets_sql.TWEET_REJECTS_SQL)
    assert J.ingest_run(spark, lines, state) == 0


def test_incremental_run_stopped_before_commit_is_redone(spark, tmp_path):
    state = str(tmp_path / "stopped")
    # Made-up lines for the test: two landed files.
    a = lines_frame(spark, ['{"id":1,"user_id":1}', '{"id":2,"user_id":2}']).withColumn("file_name", F.lit("a.jsonl"))
    b = lines_frame(spark, ['{"id":3,"user_id":3}', "oops"]).withColumn("file_name", F.lit("b.jsonl"))
    lines = a.unionByName(b)
    # A run that wrote its outputs but stopped before its commit marker.
    run = "00000000000000-stopped"
    lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed")) \
        .write.parquet(f"{state}/taken/run={run}")
    J.write_tweets_and_rejects(lines, f"{state}/lines/run={run}")
    assert J.incremental_tables(spark, state)[0].count() == 0
    assert J.ingest_run(spark, lines, state) == 2
    tweets, rejects = J.incremental_tables(spark, state)
    assert sorted(r["tweet_id"] for r in tweets.collect()) == [1, 2, 3]
    assert [r["reason"] for r in rejects.collect()] == ["not_json"]


def test_merge_keeps_newest_version_in_any_batch_order(spark, sf001, tmp_path):
    versions = J.tweet_versions(load_table(spark, sf001, "tweet_lines")).persist()
    one = str(tmp_path / "one")
    J.merge_batch(spark, one, versions)
    expected = _keyed(J.merged_table(spark, one))
    parts = versions.randomSplit([0.3, 0.3, 0.4], seed=7)
    backwards = str(tmp_path / "backwards")
    for part in reversed(parts):
        J.merge_batch(spark, backwards, part)
    assert _keyed(J.merged_table(spark, backwards)) == expected
    J.merge_batch(spark, backwards, parts[0])
    assert _keyed(J.merged_table(spark, backwards)) == expected
    assert_same(J.merged_table(spark, one), sf001, tweets_sql.NEWEST_TWEET_VERSIONS_SQL)
    versions.unpersist()


def test_merge_job_matches_reference(spark, sf001, tmp_path):
    merged = J.merge_tweet_versions(spark, sf001, str(tmp_path / "merged"))
    assert_same(merged, sf001, tweets_sql.NEWEST_TWEET_VERSIONS_SQL)


def test_export_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "export")
    written = J.export_tweets_json(spark, odd, out)
    tweets = ingest.parse_tweets(load_table(spark, odd, "tweet_lines"))
    back = J.read_exported(spark, out)
    assert _keyed(back) == _keyed(tweets)
    assert written.count() == tweets.count()
    sample = written.where(F.col("json").contains('"created_at":null')).count()
    null_times = tweets.where(F.col("created_at").isNull()).count()
    assert sample == null_times
    assert back.schema == schemas.TWEETS


def test_workdir_markers(spark, tmp_path):
    path = str(tmp_path / "m" / "marker")
    workdir.write_marker(spark, path, "hello")
    assert workdir.read_marker(spark, path) == "hello"
    assert workdir.exists(spark, path)


def test_merge_rewrites_only_touched_days(spark, tmp_path):
    import datetime as dt

    from plenum.plans.ingest_jobs import MERGED_COLUMNS, _manifest

    day_ms = 86_400_000
    # Made-up tweet ids whose time bits fall on two different days.
    id_a = (10 * day_ms) << 22
    id_b = (20 * day_ms) << 22
    landed = dt.datetime(2021, 6, 1)

    def batch(rows):
        full = [(f, n, tid, None, 1, "u", "n", "t", [], "P", None, None, c, landed + dt.timedelta(minutes=n))
                for f, n, tid, c in rows]
        return spark.createDataFrame(full, "file_name string, line_no bigint, " + ", ".join(
            f"{c} {t}" for c, t in zip(MERGED_COLUMNS, [
                "bigint", "timestamp", "bigint", "string", "string", "string", "array<string>", "string",
                "bigint", "bigint", "bigint", "timestamp"])))

    table = str(tmp_path / "merged")
    J.merge_batch(spark, table, batch([("a", 1, id_a, 1), ("a", 2, id_b, 1)]))
    first = _manifest(workdir.Versions(spark, table).current())
    J.merge_batch(spark, table, batch([("b", 3, id_b, 7)]))
    second = _manifest(workdir.Versions(spark, table).current())
    day_a, day_b = sorted(first)
    assert second[day_a] == first[day_a]
    assert second[day_b] != first[day_b]
    got = {r["tweet_id"]: r["likes_count"] for r in J.merged_table(spark, table).collect()}
    assert got == {id_a: 1, id_b: 7}


def test_a_merge_parses_its_batch_once(spark, tmp_path):
    """The days that a batch touches come from the written batch, not from its lines."""
    parsed = spark.sparkContext.accumulator(0)

    def count(rows):
        for batch in rows:
            parsed.add(batch.num_rows)
            yield batch

    lines = lines_frame(spark, [f'{{"id":{i << 50},"user_id":1}}' for i in range(1, 9)])
    lines = lines.mapInArrow(count, lines.schema)
    J.merge_batch(spark, str(tmp_path / "merged"), J.tweet_versions(lines))
    assert parsed.value == 8 and J.merged_table(spark, str(tmp_path / "merged")).count() == 8
