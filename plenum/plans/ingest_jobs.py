"""Tweet ingest jobs that write tables: batch, incremental, versioned merge and export.

Outputs go to folders the caller names or, by default, to folders under the
session's shared checkpoint folder keyed by the identity of the input, so a
rerun over the same input finds (and replaces or continues) its own output.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenum import schemas, workdir
from plenum.functions.jsonline import COUNTER_KEYS
from plenum.functions.timefmt import utc_day
from plenum.operators import ingest, tweets
from plenum.sources.ingested import write_tweets_and_rejects
from plenum.sources.json_files import JSON_OPTIONS, load_json_lines, write_json_lines
from plenum.sources.tables import load_table, table_path
from plenum.sources.text_files import read_numbered_lines, write_one_file_per_group


def _default_dir(spark: SparkSession, job: str, folder: str) -> str:
    return workdir.job_dir(spark, job, workdir.input_fingerprint(spark, table_path(folder, "tweet_lines")))


def _read_part(spark: SparkSession, root: str, paths: list[str], part: str, schema: T.StructType) -> DataFrame:
    """The tweets or the rejects of tables at or below ``root`` written by :func:`write_tweets_and_rejects`."""
    if not paths:
        return spark.createDataFrame([], schema)
    with_part = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    found = spark.read.schema(with_part).option("basePath", root).parquet(*paths)
    return found.where(F.col("part") == part).select(*schema.fieldNames())


def ingest_tweet_files(spark: SparkSession, folder: str, out_dir: str | None = None,
                       defaults: Mapping[str, object] | None = None,
                       fallback_time: Column | None = None) -> DataFrame:
    """Batch ingest: write ``tweets`` and ``rejects`` tables, return the tweets.

    Every line lands in exactly one table; rejects never fail the job. Each run
    writes a new version under ``out_dir`` and commits it last, so a rerun over
    the same input replaces the current output (earlier versions stay on disk
    and are no longer read) and a failed run leaves the previous one current.
    ``defaults`` and ``fallback_time`` replace the usual values for missing
    keys and for times that name no instant.
    """
    versions = workdir.Versions(spark, out_dir or _default_dir(spark, "ingest_tweet_files", folder))
    path = versions.new_path()
    write_tweets_and_rejects(load_table(spark, folder, "tweet_lines"), path, defaults, fallback_time)
    versions.commit(path)
    return ingest_outputs(spark, versions.root)[0]


def _current(spark: SparkSession, out_dir: str) -> str:
    path = workdir.Versions(spark, out_dir).current()
    if path is None:
        raise FileNotFoundError(f"no committed ingest output in {out_dir}")
    return path


def ingest_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current tweets and rejects tables written by :func:`ingest_tweet_files`."""
    path = _current(spark, out_dir)
    return (_read_part(spark, path, [path], "tweets", schemas.TWEETS),
            _read_part(spark, path, [path], "rejects", schemas.REJECTS))


def ingest_tweets_own_defaults(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest in which missing values stay recognisable and every tweet has a time.

    A tweet without hashtags has none, one without a party is 'unbekannt', and
    one whose creation time is missing or unreadable takes its landing time.
    """
    return ingest_tweet_files(spark, folder, out_dir or _default_dir(spark, "ingest_tweets_own_defaults", folder),
                              {"hashtags": [], "partei": "unbekannt", "created_at": "n/a"}, F.col("landed_at"))


def ingest_tweets_strict(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load each landed file whole, or refuse it whole if any of its lines is bad; return the tweets.

    Files are judged first and the refused ones written as a table, which then
    decides what is loaded. Missing keys take the usual defaults and refuse no file.
    """
    versions = workdir.Versions(spark, out_dir or _default_dir(spark, "ingest_tweets_strict", folder))
    path = versions.new_path()
    classified = ingest.classify_tweet_lines(load_table(spark, folder, "tweet_lines"))
    ingest.refused_files(classified).write.mode("errorifexists").parquet(f"{path}/refused_files")
    refused = spark.read.schema(schemas.REFUSED_FILES).parquet(f"{path}/refused_files").select("file_name")
    (ingest.accepted(classified).join(refused, "file_name", "left_anti").select(*schemas.TWEET_COLUMNS)
     .write.mode("errorifexists").parquet(f"{path}/tweets"))
    versions.commit(path)
    return strict_outputs(spark, versions.root)[0]


def strict_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current tweets and refused-files tables written by :func:`ingest_tweets_strict`."""
    path = _current(spark, out_dir)
    return (spark.read.schema(schemas.TWEETS).parquet(f"{path}/tweets"),
            spark.read.schema(schemas.REFUSED_FILES).parquet(f"{path}/refused_files"))


# Incremental ingest

def _committed_runs(spark: SparkSession, state: str) -> list[str]:
    return [n for n in workdir.child_names(spark, f"{state}/commits") if not n.endswith(".tmp")]


def _read_runs(spark: SparkSession, path: str, runs: list[str], schema) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/run={r}" for r in runs])


def incremental_tables(spark: SparkSession, state: str) -> tuple[DataFrame, DataFrame]:
    """The tweets and rejects tables of an incremental state folder (committed runs only)."""
    root = f"{state}/lines"
    paths = [f"{root}/run={r}" for r in _committed_runs(spark, state)]
    return (_read_part(spark, root, paths, "tweets", schemas.TWEETS),
            _read_part(spark, root, paths, "rejects", schemas.REJECTS))


def ingest_run(spark: SparkSession, lines: DataFrame, state: str, max_files: int | None = None) -> int:
    """One incremental run: take files not taken by a committed run, ingest them whole.

    The run writes, each under its own run id, the list of files it takes,
    their tweets and their rejects, and commits by writing a marker last.
    Readers see committed runs only, and only committed runs count as having
    taken a file, so a run that stops part way is invisible and its files are
    taken again by the next run. ``max_files`` bounds the files per run, oldest
    landing first. Returns the number of files taken (0 when none are new).
    """
    run = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    taken_before = _read_runs(spark, f"{state}/taken", _committed_runs(spark, state), "file_name string, first_landed timestamp")
    files = (lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
             .join(taken_before.select("file_name"), "file_name", "left_anti"))
    if max_files is not None:
        files = files.orderBy("first_landed", "file_name").limit(max_files)
    files.write.mode("errorifexists").parquet(f"{state}/taken/run={run}")
    taken = spark.read.parquet(f"{state}/taken/run={run}")
    n_files = taken.count()
    if n_files == 0:
        return 0
    batch = lines.join(taken.select("file_name"), "file_name", "left_semi")
    write_tweets_and_rejects(batch, f"{state}/lines/run={run}")
    workdir.write_marker(spark, f"{state}/commits/{run}", str(n_files))
    return n_files


def ingest_tweets_incremental(spark: SparkSession, folder: str, state_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Run incremental ingest until no new file is left; return the tweets table."""
    state = state_dir or workdir.growing_state_dir(spark, "ingest_tweets_incremental", table_path(folder, "tweet_lines"))
    lines = load_table(spark, folder, "tweet_lines")
    while ingest_run(spark, lines, state, max_files) > 0:
        pass
    return incremental_tables(spark, state)[0]


# Versioned merge of tweet versions

MERGED_COLUMNS = ["tweet_id", "created_at", "user_id", "user_name", "name", "text", "hashtags", "party",
                  *COUNTER_KEYS, "landed_at"]

_ORDER_FIELDS = ("landed_at", "file_name", "line_no")


def tweet_versions(lines: DataFrame, mentions: bool = False) -> DataFrame:
    """Accepted tweets with their landing time and counters (and ``mentions``), ids given explicitly only."""
    classified = ingest.classify_tweet_lines(lines, keep=("landed_at",), counters=COUNTER_KEYS, mentions=mentions)
    return (classified.where(F.col("reason").isNull() & F.col("id_present"))
            .select("file_name", "line_no", *MERGED_COLUMNS, *["mentions"] * mentions))


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per tweet_id, taken whole from its latest (landed_at, file_name, line_no).

    A max over a struct that leads with the ordering fields; it combines
    map-side, and being a max it gives the same result for any grouping and
    order of batches and when a batch is merged twice.
    """
    payload = [c for c in versions.columns if c not in _ORDER_FIELDS and c != "tweet_id"]
    best = F.max(F.struct(*_ORDER_FIELDS, *payload)).alias("_best")
    return (versions.groupBy("tweet_id").agg(best)
            .select("tweet_id", *[F.col(f"_best.{c}").alias(c) for c in (*_ORDER_FIELDS, *payload)]))


# Tweet ids carry their creation time: the bits above the lowest 22 count
# milliseconds since this epoch (in ms since 1970).
ID_EPOCH_MS = 1288834974657
_DAY_MS = 86_400_000


def id_day(tweet_id: F.Column) -> F.Column:
    """Day number of the creation time encoded in a tweet id (any 64-bit id maps to some day)."""
    return F.floor((F.shiftright(tweet_id, 22) + F.lit(ID_EPOCH_MS)) / F.lit(_DAY_MS)).cast("bigint")


def _manifest(text: str | None) -> dict[int, str]:
    if not text:
        return {}
    return {int(day): path for day, path in (line.split("\t", 1) for line in text.splitlines() if line)}


def _merge_days(spark: SparkSession, table_dir: str, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> str:
    """Merge ``batch`` into the day-partitioned table at ``table_dir``; returns the new version folder.

    The table is partitioned by the creation day encoded in the tweet id, and
    a commit marker holds its manifest: for every day, the folder holding that
    day's rows. A merge reads and rewrites only the days the batch touches
    (new tweets and a few late re-deliveries), writes them to a new folder and
    commits a new manifest; untouched days keep their folders. A failed merge
    leaves the previous manifest current, and nothing is deleted. ``combine``
    turns old and new rows together into the rows to store. The batch is
    written first, so that its lines are parsed once for both steps.
    """
    versions, landed = workdir.Versions(spark, table_dir), f"{table_dir}/batches/{workdir.attempt_name()}"
    batch.write.mode("errorifexists").parquet(landed)
    batch = spark.read.schema(batch.schema).parquet(landed)
    manifest = _manifest(versions.current())
    day = id_day(F.col("tweet_id"))
    days = [r[0] for r in batch.select(day).distinct().collect()]
    touched = [manifest[d] for d in days if d in manifest]
    rows = spark.read.parquet(*touched).select(*batch.columns).unionByName(batch) if touched else batch
    path = versions.new_path()
    # Rows of a day go to one task, or to several where Spark finds the day too large, not to every task.
    (combine(rows).withColumn("id_day", day).hint("rebalance", "id_day")
     .write.mode("errorifexists").partitionBy("id_day").parquet(path))
    for d in days:
        manifest[d] = f"{path}/id_day={d}"
    versions.commit("\n".join(f"{d}\t{p}" for d, p in sorted(manifest.items())))
    return path


def _merged_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of the current version of a table written by :func:`_merge_days`."""
    manifest = _manifest(workdir.Versions(spark, table_dir).current())
    if not manifest:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(*manifest.values())


def _landing_batches(lines: DataFrame, months: int) -> Iterator[DataFrame]:
    """The lines of every ``months`` landing months, oldest first, as they would arrive."""
    number = F.floor((F.year("landed_at") * 12 + F.month("landed_at") - 1) / F.lit(months)).cast("int")

    def start(batch: int) -> Column:
        month = batch * months
        return F.make_timestamp(*map(F.lit, (month // 12, month % 12 + 1, 1, 0, 0, 0)))

    for batch in sorted(r[0] for r in lines.select(number).distinct().collect()):
        yield lines.where((F.col("landed_at") >= start(batch)) & (F.col("landed_at") < start(batch + 1)))


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Merge a batch of versions into the table of newest versions at ``table_dir`` (see :func:`_merge_days`)."""
    return _merge_days(spark, table_dir, batch.select("file_name", "line_no", *MERGED_COLUMNS), newest_versions)


def merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current merged table: one row per tweet_id in :data:`MERGED_COLUMNS`."""
    return _merged_days(spark, table_dir).select(*MERGED_COLUMNS)


def merge_tweet_versions(spark: SparkSession, folder: str, table_dir: str | None = None,
                         batch_months: int = 3) -> DataFrame:
    """Merge all landed tweets into a one-row-per-id table, in landing-time batches.

    Lines are merged in batches of ``batch_months`` landing months, oldest
    first, as they would arrive; the result equals a single merge of all of
    them.
    """
    table = table_dir or workdir.new_run_dir(spark, "merge_tweet_versions")
    lines, path = load_table(spark, folder, "tweet_lines"), None
    for batch in _landing_batches(lines, batch_months):
        path = merge_batch(spark, table, tweet_versions(batch))
    return merged_table(spark, table) if path else tweet_versions(lines).select(*MERGED_COLUMNS)


# History of tweet versions

HISTORY_COLUMNS = ["tweet_id", "version", "valid_from", "valid_to", *MERGED_COLUMNS[1:-1]]


def numbered_versions(lines: DataFrame) -> DataFrame:
    """Lines of :func:`tweet_versions` with the version each belongs to; ``starts`` marks its first line.

    A line starts a version if any value but its landing time differs from the
    tweet's line before it. ``valid_to`` is when the next version landed.
    """
    in_order = Window.partitionBy("tweet_id").orderBy(*_ORDER_FIELDS)
    backwards = Window.partitionBy("tweet_id").orderBy(*[F.desc(c) for c in _ORDER_FIELDS])
    values, place = F.struct(*MERGED_COLUMNS[:-1]), F.struct("file_name", "line_no")
    before = F.lag(F.struct(values.alias("v"), place.alias("p"))).over(in_order)
    started = F.when(F.col("starts"), F.col("landed_at"))
    return (lines.withColumn("before", before).where(~F.col("before.p").eqNullSafe(place))  # merged once already
            .withColumn("starts", F.col("before").isNull() | ~F.col("before.v").eqNullSafe(values)).drop("before")
            .withColumn("version", F.sum(F.col("starts").cast("int")).over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .withColumn("valid_to", F.min(started).over(backwards.rowsBetween(Window.unboundedPreceding, -1))))


def merge_history_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> str:
    """Merge a batch of versions into the history at ``table_dir`` (see :func:`_merge_days`).

    The table keeps every line, also those that changed nothing: a batch that
    comes late may fall between two of them. So batches may come in any order
    and more than once.
    """
    return _merge_days(spark, table_dir, batch.select("file_name", "line_no", *MERGED_COLUMNS), numbered_versions)


def history_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: one row per version of each tweet in :data:`HISTORY_COLUMNS`."""
    return _history(_merged_days(spark, table_dir))


def _history(numbered: DataFrame) -> DataFrame:
    return numbered.where("starts").withColumn("valid_from", F.col("landed_at")).select(*HISTORY_COLUMNS)


def tweet_history(spark: SparkSession, folder: str, table_dir: str | None = None, batch_months: int = 3) -> DataFrame:
    """Every version of each tweet with the period in which it was current, merged in landing-time batches."""
    table = table_dir or workdir.new_run_dir(spark, "tweet_history")
    lines, path = load_table(spark, folder, "tweet_lines"), None
    for batch in _landing_batches(lines, batch_months):
        path = merge_history_batch(spark, table, tweet_versions(batch))
    return history_table(spark, table) if path else _history(numbered_versions(tweet_versions(lines)))


# JSON Lines export

def read_exported(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exported JSON Lines files read back under the tweets schema."""
    return spark.read.schema(schemas.TWEETS).options(**JSON_OPTIONS).json(out_dir)


def export_tweets_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export parsed tweets as JSON Lines; return each written object (file_name, line_no, json).

    Without ``out_dir`` the files go to a fresh folder under the shared
    checkpoint folder.
    """
    out = out_dir or workdir.new_run_dir(spark, "export_tweets_json")
    write_json_lines(ingest.parse_tweets(load_table(spark, folder, "tweet_lines")), out)
    written = spark.read.text(out)
    return written.select(F.get_json_object("value", "$.file_name").alias("file_name"),
                          F.get_json_object("value", "$.line_no").cast("bigint").alias("line_no"),
                          F.col("value").alias("json"))


# Compact text files and dumps

def compact_tweet_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed lines into one text file per UTC landing month; return their lines, numbered as read back.

    Columns: month, line_no and value. Lines are in landing order.
    """
    out = out_dir or workdir.new_run_dir(spark, "compact_tweet_files")
    month = F.substring(utc_day(F.col("landed_at")), 1, 7)
    write_one_file_per_group(load_table(spark, folder, "tweet_lines"), month, list(_ORDER_FIELDS), f"{out}/months",
                             f"{out}/sorted")
    lines = read_numbered_lines(spark, f"{out}/months", f"{out}/numbering")
    return lines.select(F.regexp_extract("file_name", r"group=(\d{4}-\d{2})/", 1).alias("month"), "line_no", "value")


def reload_wiki_dump(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the wiki's pages as a JSON Lines dump and load it under the page schema."""
    out = out_dir or workdir.new_run_dir(spark, "reload_wiki_dump")
    write_json_lines(load_table(spark, folder, "wiki_pages"), f"{out}/dump")
    return load_json_lines(spark, f"{out}/dump", schemas.WIKI_PAGES)


# Published statistics

_STATISTICS = ("tweets", "members", "replies", "retweets", "likes")


def publish_batch(spark: SparkSession, state_dir: str, batch: DataFrame, label: str) -> str:
    """Merge a batch of tweet versions and bring the published daily party statistics up to date.

    Rows that the batch created or changed carry ``label`` as changed_in; all
    others keep theirs, so only the former need to be published again. Merging
    the same batch again changes nothing. Returns the new table's folder.
    """
    merge_batch(spark, f"{state_dir}/tweets", batch)
    versions = workdir.Versions(spark, f"{state_dir}/statistics")
    new = tweets.daily_party_statistics(merged_table(spark, f"{state_dir}/tweets"))
    current, keys, path = versions.current(), ["local_day", "party"], versions.new_path()
    if current:
        old = spark.read.parquet(current).select(*keys, F.struct(*_STATISTICS).alias("old"), F.col("changed_in").alias("since"))
        same = F.col("old").eqNullSafe(F.struct(*_STATISTICS))
        new = new.join(old, keys, "left").withColumn("changed_in", F.when(same, F.col("since")).otherwise(label)).drop("old", "since")
    else:
        new = new.withColumn("changed_in", F.lit(label))
    new.write.mode("errorifexists").parquet(path)
    versions.commit(path)
    return path


def publish_party_statistics(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Daily statistics per party, brought up to date after each UTC landing month; returned as after the last one."""
    state, path = state_dir or workdir.new_run_dir(spark, "publish_party_statistics"), None
    lines = load_table(spark, folder, "tweet_lines")
    landed = F.col("landed_at")
    for label in sorted(r[0] for r in lines.select(F.substring(utc_day(landed), 1, 7)).distinct().collect()):
        # Plain bounds reach the scan, which then skips the files of other months.
        begin = F.to_timestamp(F.lit(f"{label}-01T00:00:00Z"))
        following = int(label[:4]) * 12 + int(label[5:])
        end = F.to_timestamp(F.lit(f"{following // 12:04d}-{following % 12 + 1:02d}-01T00:00:00Z"))
        path = publish_batch(spark, state, tweet_versions(lines.where((landed >= begin) & (landed < end))), label)
    if path is None:
        return tweets.daily_party_statistics(tweet_versions(lines)).withColumn("changed_in", F.lit(""))
    return spark.read.parquet(path)
