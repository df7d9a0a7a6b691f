"""Structured Streaming over landed tweet lines: ingest and running counts.

Sinks are folders with one sub-folder per micro-batch (``batch_id=<n>``),
written by ``foreachBatch``. Each write goes to a new attempt folder inside
it; a micro-batch replayed after a restart writes the same rows again, and
readers take one committed attempt per batch, so a stop at any point followed
by a restart from the checkpoint neither loses nor repeats a line. Nothing is
overwritten or deleted.

Running counts use Spark's state store with ``update`` output: each batch
writes the groups whose counts changed, and the current result is the row
from the newest batch per group. Every so many batches the current result is
written as a snapshot, so that reading it opens only the newest snapshot and
the batches behind it, however long the stream has run. The state is checkpointed with the query, so
a restart continues the counts instead of starting over. No watermark is set
on the running counts, so late lines always count into their own group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum import schemas, workdir
from plenum.functions.timefmt import DEFAULT_TZ, local_day
from plenum.operators import ingest
from plenum.sources.ingested import write_tweets_and_rejects

_BATCH = "batch_id"
_SNAPSHOT = "snapshot"

#: Micro-batches of a running count from one snapshot of its current result to the next.
SNAPSHOT_EVERY = 20

#: Hours without a tweet after which an account's posting session is over.
SESSION_GAP_HOURS = 6


def line_stream(spark: SparkSession, path: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of tweet lines from Parquet files landing under ``path``.

    ``glob`` restricts the files (for a folder shared with other tables);
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.TWEET_LINES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _batch_path(sink: str, batch_id: int, kind: str = _BATCH) -> str:
    """A new attempt folder for one micro-batch of a sink, or for the snapshot behind it."""
    return f"{sink}/{kind}={batch_id:09d}/{workdir.attempt_name()}"


def _numbers(names: list[str], kind: str) -> list[int]:
    return sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{kind}="))


def committed_batches(spark: SparkSession, sink: str, after: int = -1) -> list[str]:
    """One committed attempt folder per micro-batch of a sink with a number above ``after``.

    A micro-batch replayed after a restart writes a new attempt with the same
    rows, so any committed attempt of a batch stands for it; attempts that did
    not commit are ignored.
    """
    numbers = [n for n in _numbers(workdir.child_names(spark, sink), _BATCH) if n > after]
    attempts = [workdir.complete_children(spark, f"{sink}/{_BATCH}={n:09d}") for n in numbers]
    return [done[0] for done in attempts if done]


def newest_snapshot(spark: SparkSession, sink: str) -> tuple[int, str | None]:
    """Number of the last micro-batch that the newest committed snapshot covers, and its folder; (-1, None) without one."""
    for n in reversed(_numbers(workdir.child_names(spark, sink), _SNAPSHOT)):
        done = workdir.complete_children(spark, f"{sink}/{_SNAPSHOT}={n:09d}")
        if done:
            return n, done[0]
    return -1, None


def read_sink(spark: SparkSession, sink: str, schema, after: int = -1, part: str | None = None) -> DataFrame:
    """All rows of a per-batch sink or one ``part`` of it (committed batches above ``after`` only), with their batch id."""
    paths = committed_batches(spark, sink, after)
    if part:  # a batch without such rows has no folder for them
        paths = [f"{p}/part={part}" for p in paths if f"part={part}" in workdir.child_names(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema).withColumn(_BATCH, F.lit(None).cast("bigint"))
    return (spark.read.schema(schema).parquet(*paths)
            .withColumn(_BATCH, F.regexp_extract(F.input_file_name(), rf"{_BATCH}=(\d+)", 1).cast("bigint")))


def read_latest(spark: SparkSession, sink: str, schema, keys: list[str]) -> DataFrame:
    """Current result of an update-mode sink: per key, the row of the newest batch, from the newest snapshot on."""
    covered, snapshot = newest_snapshot(spark, sink)
    rows = read_sink(spark, sink, schema, covered)
    if snapshot:
        rows = rows.unionByName(spark.read.schema(schema).parquet(snapshot).withColumn(_BATCH, F.lit(covered).cast("bigint")))
    values = [c for c in rows.columns if c not in keys and c != _BATCH]
    best = F.max_by(F.struct(*values), F.col(_BATCH)).alias("_v")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its checkpoint and sinks."""

    state_dir: str

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.state_dir}/{name}"


def _run(query_builder, available_now: bool = True, timeout_s: float | None = None):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination(timeout_s)
    return q


def start_ingest(lines: DataFrame, run: StreamRun, available_now: bool = True):
    """Start the streaming ingest: accepted lines to the sink part ``tweets``, rejects to ``rejects``.

    Each micro-batch is classified and written in one pass and never held in memory.
    """
    sink = run.sink("ingest")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_tweets_and_rejects(batch, _batch_path(sink, batch_id))

    builder = (lines.writeStream.foreachBatch(write_batch)
               .option("checkpointLocation", run.checkpoint + "/ingest"))
    return _run(builder, available_now)


def ingest_tables(spark: SparkSession, run: StreamRun) -> tuple[DataFrame, DataFrame]:
    """The tweets and rejects written so far by :func:`start_ingest`."""
    tweets = read_sink(spark, run.sink("ingest"), schemas.TWEETS, part="tweets").drop(_BATCH)
    rejects = read_sink(spark, run.sink("ingest"), schemas.REJECTS, part="rejects").drop(_BATCH)
    return tweets, rejects


def _accepted(lines: DataFrame) -> DataFrame:
    return ingest.parse_tweets(lines)


def _start_update_log(counts: DataFrame, run: StreamRun, name: str, available_now: bool = True):
    sink = run.sink(name)
    _, schema, keys = COUNTS[name]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_batch_path(sink, batch_id))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            current = read_latest(batch.sparkSession, sink, schema, keys)
            current.write.mode("errorifexists").parquet(_batch_path(sink, batch_id, _SNAPSHOT))

    builder = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
               .option("checkpointLocation", f"{run.checkpoint}/{name}"))
    return _run(builder, available_now)


def party_counts(lines: DataFrame) -> DataFrame:
    """Running accepted-line counts per party."""
    return _accepted(lines).groupBy("party").agg(F.count(F.lit(1)).alias("n"))


def daily_counts(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Running accepted-line counts per local day of creation; late lines update old days."""
    timed = _accepted(lines).where(F.col("created_at").isNotNull())
    return timed.groupBy(local_day(F.col("created_at"), tz).alias("local_day")).agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(lines: DataFrame) -> DataFrame:
    """Running occurrence counts per hashtag."""
    tags = _accepted(lines).select(F.explode("hashtags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def member_counts(lines: DataFrame) -> DataFrame:
    """Running exact distinct-member counts per party.

    Seen (party, user_id) pairs are kept in checkpointed state by the
    deduplication, so a member seen in an earlier batch is not counted again.
    """
    pairs = _accepted(lines).select("party", "user_id").dropDuplicates(["party", "user_id"])
    return pairs.groupBy("party").agg(F.count(F.lit(1)).alias("members"))


def on_time(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Accepted lines that landed at most ``lateness`` after their creation.

    Each line is judged by its own times, so the result does not depend on how
    lines fall into batches. A line that seems to be created after it landed,
    such as one that took the default time, has no usable creation time.
    """
    classified = ingest.classify_tweet_lines(lines, keep=("landed_at",)).where(F.col("reason").isNull())
    landed = F.col("landed_at")
    return classified.where(F.col("created_at").between(landed - F.expr(f"INTERVAL {lateness}"), landed))


def windowed_party_counts(lines: DataFrame, window: str = "1 hour", lateness: str = "2 days") -> DataFrame:
    """Tweets per party and hourly window of creation, without lines that landed too late.

    The watermark only clears old state: of lines that land in order, none
    that is :func:`on_time` is older than the newest creation time by more
    than ``lateness``.
    """
    timed = on_time(lines, lateness).withWatermark("created_at", lateness)
    return (timed.groupBy(F.window("created_at", window).alias("w"), "party")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "party", "n"))


def session_parts(lines: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """First and last tweet and the tweet ids of each account in every period as long as the gap that ends a session.

    All tweets of one period belong to one session, so late lines change one
    row, whatever sessions they begin, lengthen or join.
    """
    timed = _accepted(lines).where(F.col("created_at").isNotNull())
    part = F.floor(F.unix_micros("created_at") / F.lit(gap_hours * 3_600_000_000))
    return timed.groupBy("user_id", part.alias("part")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.collect_set("tweet_id").alias("ids"))


def sessions(parts: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Posting sessions from rows of :func:`session_parts`: user_id, started_at, ended_at and distinct tweets."""
    in_order = Window.partitionBy("user_id").orderBy("part")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(pause > gap_hours * 3_600_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).cast("bigint").alias("tweets")).drop("session")


COUNTS = {
    "party_counts": (party_counts, "party string, n bigint", ["party"]),
    "daily_counts": (daily_counts, "local_day string, n bigint", ["local_day"]),
    "hashtag_counts": (hashtag_counts, "tag string, n bigint", ["tag"]),
    "member_counts": (member_counts, "party string, members bigint", ["party"]),
    "session_parts": (session_parts, "user_id bigint, part bigint, first timestamp, last timestamp, ids array<bigint>",
                      ["user_id", "part"]),
    "windowed_party_counts": (windowed_party_counts,
                              "window_start timestamp, window_end timestamp, party string, n bigint",
                              ["window_start", "window_end", "party"]),
}


def start_counts(lines: DataFrame, run: StreamRun, name: str, available_now: bool = True):
    """Start the running count ``name`` of :data:`COUNTS` over ``lines``."""
    build, _, _ = COUNTS[name]
    return _start_update_log(build(lines), run, name, available_now)


def current_counts(spark: SparkSession, run: StreamRun, name: str) -> DataFrame:
    """Current result of the running count ``name``."""
    _, schema, keys = COUNTS[name]
    return read_latest(spark, run.sink(name), schema, keys)
