"""Tweet jobs over a folder of tables: each reads ``tweet_lines`` and runs one operator.

Every function takes the session and the folder that holds the tables and
returns a lazy DataFrame; the tweets are parsed from the landed lines inside
the same plan, so each job's work grows with the landed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum import workdir
from plenum.functions.timefmt import DEFAULT_TZ
from plenum.operators import activity, ingest, mentions, party_guess
from plenum.operators import tweets as T
from plenum.plans.ingest_jobs import newest_versions, tweet_versions
from plenum.sources import lines as L
from plenum.sources.tables import load_table


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The tweet_lines table of ``folder``."""
    return load_table(spark, folder, "tweet_lines")


def parsed_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tweets parsed from the landed lines of ``folder``."""
    return ingest.parse_tweets(landed_lines(spark, folder))


# Reading and ingest

def read_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.tweet_lines_table(landed_lines(spark, folder))


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_json_lines(landed_lines(spark, folder))


def decode_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.decode_json_lines(landed_lines(spark, folder))


def parse_tweets(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_tweets(spark, folder)


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.normalize_timestamps(landed_lines(spark, folder))


def tweet_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.tweet_rejects(landed_lines(spark, folder))


def tweet_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    classified = ingest.classify_tweet_lines(landed_lines(spark, folder), keep=("landed_at",))
    return ingest.reject_summary_from_classified(classified)


def duplicate_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_lines(landed_lines(spark, folder))


def tweet_local_time(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.tweet_local_time(parsed_tweets(spark, folder), tz)


# Statistics

def top_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return T.top_users(parsed_tweets(spark, folder), k)


def top_users_by_id_count(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return T.top_users_by_id_count(parsed_tweets(spark, folder), k)


def top_users_per_party(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return T.top_users_per_party(parsed_tweets(spark, folder), k)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.user_activity_summary(parsed_tweets(spark, folder))


def renamed_users(spark: SparkSession, folder: str) -> DataFrame:
    return T.renamed_users(parsed_tweets(spark, folder))


def party_switchers(spark: SparkSession, folder: str) -> DataFrame:
    return T.party_switchers(parsed_tweets(spark, folder))


def party_names(spark: SparkSession, folder: str) -> DataFrame:
    return T.party_names(parsed_tweets(spark, folder))


def all_parties(spark: SparkSession, folder: str) -> DataFrame:
    return T.party_names(parsed_tweets(spark, folder))


def party_member_names(spark: SparkSession, folder: str, party: str = "Mitte") -> DataFrame:
    return T.party_member_names(parsed_tweets(spark, folder), party)


def party_member_directory(spark: SparkSession, folder: str) -> DataFrame:
    return T.party_member_directory(parsed_tweets(spark, folder))


def tweets_per_party(spark: SparkSession, folder: str) -> DataFrame:
    return T.tweets_per_party(parsed_tweets(spark, folder))


def tweets_per_party_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return T.tweets_per_party_by_name(parsed_tweets(spark, folder))


def members_per_party(spark: SparkSession, folder: str) -> DataFrame:
    return T.members_per_party(parsed_tweets(spark, folder))


def avg_tweets_per_member(spark: SparkSession, folder: str) -> DataFrame:
    return T.avg_tweets_per_member(parsed_tweets(spark, folder))


def party_share(spark: SparkSession, folder: str) -> DataFrame:
    return T.party_share(parsed_tweets(spark, folder))


def top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return T.top_hashtags(parsed_tweets(spark, folder), k)


def top_hashtags_per_party(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return T.top_hashtags_per_party(parsed_tweets(spark, folder), k)


def hashtag_daily_trend(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.hashtag_daily_trend(parsed_tweets(spark, folder), tz)


def hashtag_top_days(spark: SparkSession, folder: str, tag: str | None = None, k: int = 10,
                     tz: str = DEFAULT_TZ) -> DataFrame:
    """Top days of ``tag``; without a tag, of the most used tag."""
    tweets = parsed_tweets(spark, folder)
    if tag is None:
        return T.hashtag_top_days_of_top_tag(tweets, k, tz)
    return T.hashtag_top_days(tweets, tag, k, tz)


def busiest_days(spark: SparkSession, folder: str, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.busiest_days(parsed_tweets(spark, folder), k, tz)


def hourly_party_profile(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.hourly_party_profile(parsed_tweets(spark, folder), tz)


def peak_hour_per_party(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.peak_hour_per_party(parsed_tweets(spark, folder), tz)


def daily_party_activity(spark: SparkSession, folder: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return T.daily_party_activity(parsed_tweets(spark, folder), tz)


def approx_members_per_party(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_members_per_party(parsed_tweets(spark, folder))


def approx_distinct_hashtags_per_party(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_distinct_hashtags_per_party(parsed_tweets(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_top_hashtags(parsed_tweets(spark, folder))


# The statistics run end to end

STATISTICS = (
    "top_users", "party_names", "party_member_names", "tweets_per_party", "members_per_party",
    "avg_tweets_per_member", "top_hashtags", "top_hashtags_per_party", "hashtag_top_days",
    "busiest_days", "party_share", "peak_hour_per_party",
)


def statistics(tweets: DataFrame, party: str = "Mitte", tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """The twelve tweet statistics over one tweets frame, by name."""
    return {
        "top_users": T.top_users(tweets),
        "party_names": T.party_names(tweets),
        "party_member_names": T.party_member_names(tweets, party),
        "tweets_per_party": T.tweets_per_party(tweets),
        "members_per_party": T.members_per_party(tweets),
        "avg_tweets_per_member": T.avg_tweets_per_member(tweets),
        "top_hashtags": T.top_hashtags(tweets),
        "top_hashtags_per_party": T.top_hashtags_per_party(tweets),
        "hashtag_top_days": T.hashtag_top_days_of_top_tag(tweets, 10, tz),
        "busiest_days": T.busiest_days(tweets, 10, tz),
        "party_share": T.party_share(tweets),
        "peak_hour_per_party": T.peak_hour_per_party(tweets, tz),
    }


def tweet_statistics_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                            party: str = "Mitte") -> DataFrame:
    """Load the tweets once, then compute all twelve statistics as one table.

    The landed lines are parsed once and written as a tweets table (under the
    shared checkpoint folder unless ``out_dir`` is given); every statistic
    reads that table. Result columns: statistic, pos (the statistic's own
    position, NULL where it has none) and row, the statistic's row as JSON.
    """
    out = out_dir or workdir.new_run_dir(spark, "tweet_statistics_report")
    parsed_tweets(spark, folder).write.mode("errorifexists").parquet(f"{out}/tweets")
    tweets = spark.read.parquet(f"{out}/tweets")
    parts = []
    for name, df in statistics(tweets, party).items():
        pos = F.col("pos").cast("int") if "pos" in df.columns else F.lit(None).cast("int")
        parts.append(df.select(F.lit(name).alias("statistic"), pos.alias("pos"),
                               F.to_json(F.struct(*df.columns)).alias("row")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC landing day: accepted lines, timed lines, late lines and the largest delay."""
    classified = ingest.classify_tweet_lines(landed_lines(spark, folder), keep=("landed_at",))
    return ingest.landing_delays(classified)


def party_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Activity and reach per party, every tweet counted once with its newest counters."""
    return T.party_scoreboard(newest_versions(tweet_versions(landed_lines(spark, folder))))


def trending_hashtags(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per local day, the k tags whose use rose most above their average of the week before."""
    return T.trending_hashtags(T.hashtag_daily_trend(parsed_tweets(spark, folder)), k)


def newest_tweets(spark: SparkSession, folder: str, job: str, with_mentions: bool = False) -> DataFrame:
    """One row per tweet with its newest counters, written once, as several steps of ``job`` read it."""
    path = f"{workdir.new_run_dir(spark, job)}/tweets"
    newest = newest_versions(tweet_versions(landed_lines(spark, folder), with_mentions))
    newest.write.mode("errorifexists").parquet(path)
    return spark.read.schema(newest.schema).parquet(path)


def resolve_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every mention with the display name and party that the mentioned account used at that time."""
    return mentions.resolve_mentions(newest_tweets(spark, folder, "resolve_mentions", True))


def party_dialogue(spark: SparkSession, folder: str) -> DataFrame:
    """Which parties talk to which, by the party that the mentioned account had at the time."""
    tweets = newest_tweets(spark, folder, "party_dialogue", True)
    return mentions.party_dialogue(mentions.resolve_mentions(tweets), tweets)


def hashtag_storms(spark: SparkSession, folder: str) -> DataFrame:
    """For every tag, the 24 hours in which the most different accounts used it."""
    return activity.hashtag_storms(newest_versions(tweet_versions(landed_lines(spark, folder))))


def typical_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Median response to the tweets of each party, which a few viral tweets don't move."""
    return activity.typical_engagement(newest_tweets(spark, folder, "typical_engagement"))


def party_reach(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary per party and day, then tell tweets and active members per month and party from these alone."""
    path = f"{out_dir or workdir.new_run_dir(spark, 'party_reach')}/daily"
    activity.daily_reach(parsed_tweets(spark, folder)).write.mode("errorifexists").parquet(path)
    days = spark.read.parquet(path).withColumn("month", F.substring("local_day", 1, 7))
    return activity.reach(days, "month", "party")


def party_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The words that set each party's tweets apart from those of all others."""
    return T.party_words(newest_tweets(spark, folder, "party_words"), k)


def guess_party(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's party, and the one that it sounds like to a reader of all other accounts."""
    return party_guess.guess_party(newest_tweets(spark, folder, "guess_party"), workdir.new_run_dir(spark, "guess_party"))
