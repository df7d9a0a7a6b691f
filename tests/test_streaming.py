"""Streaming ingest and running counts: equal to the batch results, across restarts."""

from __future__ import annotations

import os

from conftest import lines_frame
from oracle_compare import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from plenum import workdir
from plenum.operators import tweets_sql
from plenum.sources.tables import load_table
from plenum.streaming import tweets as S


def _land_in_parts(spark, source_folder, landing, parts):
    """Copy tweet_lines into ``parts`` folders, ordered by landing time (built by the test)."""
    lines = load_table(spark, source_folder, "tweet_lines")
    order = Window.orderBy("landed_at", "file_name", "line_no")
    ordered = lines.withColumn("_b", F.ntile(parts).over(order))
    for b in range(1, parts + 1):
        (ordered.where(F.col("_b") == b).drop("_b").coalesce(1)
         .write.parquet(os.path.join(landing, f"part-{b:03d}")))


def _stream(spark, landing):
    return S.line_stream(spark, landing + "/*", max_files_per_trigger=1)


def test_stream_ingest_and_counts_survive_restart(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, sf001, landing, 4)
    run = S.StreamRun(str(tmp_path / "state"))
    first = sorted(os.listdir(landing))
    # First start sees only some of the files: the others land later.
    later = tmp_path / "later"
    later.mkdir()
    hidden = [(os.path.join(landing, f), str(later / f)) for f in first[2:]]
    for src, dst in hidden:
        os.rename(src, dst)
    S.start_ingest(_stream(spark, landing), run)
    for name in ("party_counts", "daily_counts", "hashtag_counts", "member_counts"):
        S.start_counts(_stream(spark, landing), run, name)
    for src, dst in hidden:
        os.rename(dst, src)
    S.start_ingest(_stream(spark, landing), run)
    for name in ("party_counts", "daily_counts", "hashtag_counts", "member_counts"):
        S.start_counts(_stream(spark, landing), run, name)
    tweets, rejects = S.ingest_tables(spark, run)
    assert_same(tweets, sf001, tweets_sql.PARSED_TWEETS_SQL)
    assert_same(rejects, sf001, tweets_sql.TWEET_REJECTS_SQL)
    assert_same(S.current_counts(spark, run, "party_counts"), sf001, tweets_sql.PARTY_COUNTS_SQL)
    assert_same(S.current_counts(spark, run, "daily_counts"), sf001, tweets_sql.DAILY_COUNTS_SQL)
    assert_same(S.current_counts(spark, run, "hashtag_counts"), sf001, tweets_sql.HASHTAG_COUNTS_SQL)
    assert_same(S.current_counts(spark, run, "member_counts"), sf001, tweets_sql.MEMBER_COUNTS_SQL)
    # A restart with nothing new changes nothing.
    S.start_counts(_stream(spark, landing), run, "party_counts")
    assert_same(S.current_counts(spark, run, "party_counts"), sf001, tweets_sql.PARTY_COUNTS_SQL)


def test_ingest_keeps_no_micro_batch_in_memory(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("a micro-batch was cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    monkeypatch.setattr(type(spark.range(1)), "cache", refuse)
    landing, run = str(tmp_path / "landing"), S.StreamRun(str(tmp_path / "state"))
    # Made-up lines for the test: a batch without rejects, one without tweets, one with both.
    for i, lines in enumerate([['{"id":1,"user_id":1}'], ["no object"], ['{"id":2,"user_id":1}', "[]"]]):
        lines_frame(spark, lines).coalesce(1).write.parquet(f"{landing}/part-{i}")
    S.start_ingest(_stream(spark, landing), run)
    tweets, rejects = S.ingest_tables(spark, run)
    assert sorted(r.tweet_id for r in tweets.collect()) == [1, 2]
    assert sorted(r.value for r in rejects.collect()) == ["[]", "no object"]


def test_counts_are_read_from_the_newest_snapshot_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 2)
    landing, run = str(tmp_path / "landing"), S.StreamRun(str(tmp_path / "state"))
    # Made-up lines for the test: party A tweets in every batch, B and C in one each.
    for i, parties in enumerate(["AB", "A", "A", "AC", "A"]):
        lines = [f'{{"id":{10 * i + k},"user_id":1,"partei":"{p}"}}' for k, p in enumerate(parties)]
        lines_frame(spark, lines).coalesce(1).write.parquet(f"{landing}/part-{i}")
        S.start_counts(_stream(spark, landing), run, "party_counts")
        counts = S.current_counts(spark, run, "party_counts")
        assert {r["party"]: r["n"] for r in counts.collect()} == {
            p: n for p, n in (("A", i + 1), ("B", 1), ("C", int(i >= 3))) if n}
    opened = {f.split("/party_counts/")[1].split("/")[0] for f in counts.inputFiles()}
    assert opened == {"snapshot=000000003", "batch_id=000000004"}
    # A snapshot that was not committed is passed over.
    (tmp_path / "state" / "party_counts" / "snapshot=000000004" / "unfinished").mkdir(parents=True)
    assert S.newest_snapshot(spark, run.sink("party_counts"))[0] == 3


def test_windowed_counts_equal_a_batch_query(spark, sf001, tmp_path):
    """Every line that landed in time is counted, however the lines fall into batches."""
    landing = str(tmp_path / "landing")
    _land_in_parts(spark, sf001, landing, 5)
    run = S.StreamRun(str(tmp_path / "state"))
    S.start_counts(_stream(spark, landing), run, "windowed_party_counts")
    found = {tuple(r) for r in S.current_counts(spark, run, "windowed_party_counts")
             .select("window_start", "party", "n").collect()}
    tweets = S.on_time(load_table(spark, sf001, "tweet_lines"))
    hour = F.date_trunc("hour", "created_at")
    assert found == {tuple(r) for r in tweets.groupBy(hour, "party").count().collect()}
    assert tweets.select(F.month("created_at")).distinct().count() == 12


def test_default_state_takes_only_new_files(spark, sf001, tmp_path):
    """Streams and incremental ingest go on where they were when more files land in the table."""
    from plenum.plans import ingest_jobs, streams

    _land_in_parts(spark, sf001, str(tmp_path / "parts"), 2)
    table = tmp_path / "folder" / "tweet_lines.parquet"
    table.mkdir(parents=True)
    jobs = {"stream_party_counts": streams.stream_tweets_per_party,
            "ingest_tweets_incremental": ingest_jobs.ingest_tweets_incremental}
    states = []
    for part in ("part-001", "part-002"):
        for file in (tmp_path / "parts" / part).glob("part-*.parquet"):
            os.link(file, table / f"{part}-{file.name}")
        results = {name: job(spark, str(tmp_path / "folder")) for name, job in jobs.items()}
        states.append([workdir.growing_state_dir(spark, name, str(table)) for name in jobs])
    assert states[0] == states[1]
    assert_same(results["stream_party_counts"], sf001, tweets_sql.PARTY_COUNTS_SQL)
    assert len(S.committed_batches(spark, f"{states[0][0]}/party_counts")) >= 2


def test_stream_plans_over_table_folder(spark, data_dir, tmp_path):
    from plenum.plans import streams

    folder = os.path.join(data_dir, "sf0.001")
    counts = streams.stream_tweets_per_party(spark, folder, str(tmp_path / "counts"))
    assert_same(counts, folder, tweets_sql.PARTY_COUNTS_SQL)
    tweets = streams.stream_ingest_tweets(spark, folder, str(tmp_path / "ingest"))
    assert_same(tweets, folder, tweets_sql.PARSED_TWEETS_SQL)


def test_sessions_are_corrected_by_late_lines_after_a_stop(spark, tmp_path):
    """A tweet that lands last joins two sessions; repeated lines and newer versions add nothing."""
    # Made-up lines for the test.
    line = lambda i, hour: f'{{"id":{i},"user_id":1,"created_at":"2021-05-{10 + hour // 24} {hour % 24:02d}:00:00 CEST"}}'
    run, landing = S.StreamRun(str(tmp_path / "state")), tmp_path / "in"
    found = []
    for n, lines in enumerate([[line(1, 1), line(2, 7), line(3, 16)], [line(2, 7), line(3, 16)], [line(4, 11), line(5, 30)]]):
        frame = lines_frame(spark, lines).withColumn("file_name", F.lit(f"{n}.jsonl"))
        frame.coalesce(1).write.mode("append").parquet(str(landing))
        S.start_counts(S.line_stream(spark, str(landing)), run, "session_parts")
        rows = S.sessions(S.current_counts(spark, run, "session_parts")).orderBy("started_at").collect()
        found.append([((r.ended_at - r.started_at).seconds // 3600, r.tweets) for r in rows])
    assert found == [[(6, 2), (0, 1)], [(6, 2), (0, 1)], [(15, 4), (0, 1)]]
