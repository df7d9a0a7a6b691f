"""How many accounts push a tag at once, how far parties reach, and what response a typical tweet gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenum.functions.timefmt import DEFAULT_TZ
from plenum.operators.tweets import party_key, party_spellings, with_local_time

_HOUR = 3_600_000_000
#: Size of the stored sketches: 2 to the power of this many registers, for an error of about 1.6 %.
SKETCH_LG_K = 12


def hashtag_storms(tweets: DataFrame, hours: int = 24) -> DataFrame:
    """For every tag, the ``hours`` that begin at one of its tweets and hold the most accounts that used it.

    Returns tag, started_at (ties: the first), accounts and tweets. An account
    counts in all windows that begin after its tweet before and up to its next
    one, if that lies within reach. These ranges of beginnings never overlap
    for one account, so a running sum over their ends counts accounts without
    comparing tweets with each other. The sum runs per tag and day and is
    carried on from day to day, so a tag in very many tweets is split.
    """
    at, reach = F.unix_micros("created_at"), hours * _HOUR
    uses = tweets.where(F.col("created_at").isNotNull()).select(
        F.explode(F.array_distinct("hashtags")).alias("tag"), "user_id", at.alias("at")).where(F.col("tag").isNotNull())
    uses = uses.groupBy("tag", "user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("at").over(Window.partitionBy("tag", "user_id").orderBy("at"))
    uses = uses.withColumn("from_", F.greatest(before + 1, F.col("at") - reach))
    step = lambda place, accounts, tweets, starts: F.struct(
        place.alias("at"), F.lit(accounts).cast("long").alias("accounts"), tweets.cast("long").alias("tweets"), F.lit(starts).alias("starts"))
    none, own = F.lit(0), F.col("n")
    steps = uses.select("tag", F.inline(F.array(
        step(F.col("from_"), 1, none, 0), step(F.col("at") - reach, 0, own, 0), step(F.col("at"), 0, none, 1),
        step(F.col("at") + 1, -1, -own, 0))))
    steps = steps.groupBy("tag", F.floor(F.col("at") / F.lit(24 * _HOUR)).alias("day"), "at").agg(
        F.sum("accounts").alias("accounts"), F.sum("tweets").alias("tweets"), F.max("starts").alias("starts"))
    days = steps.groupBy("tag", "day").agg(F.sum("accounts").alias("a"), F.sum("tweets").alias("t"))
    earlier = Window.partitionBy("tag").orderBy("day")
    days = days.select("tag", "day", *[(F.sum(c).over(earlier) - F.col(c)).alias(c) for c in ("a", "t")])
    within = Window.partitionBy("tag", "day").orderBy("at")
    sums = steps.select("tag", "day", "at", "starts", *[F.sum(c).over(within).alias(c) for c in ("accounts", "tweets")])
    found = sums.where("starts = 1").join(days, ["tag", "day"]).groupBy("tag").agg(F.max(F.struct(
        (F.col("accounts") + F.col("a")).alias("accounts"), (-F.col("at")).alias("at"),
        (F.col("tweets") + F.col("t")).alias("tweets"))).alias("best"))
    return found.select("tag", F.timestamp_micros(-F.col("best.at")).alias("started_at"), "best.accounts", "best.tweets")


def typical_engagement(tweets: DataFrame) -> DataFrame:
    """Exact medians of replies, retweets and likes per party, with spelling variants merged.

    Tweets are counted per party and value first, so only different values are
    put in order, however many tweets a party has.
    """
    counters = ("replies", "retweets", "likes")
    values = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"{c}_count").alias("value")) for c in counters])
    counts = tweets.select(party_key("party").alias("key"), F.inline(values)).groupBy("key", "counter", "value").agg(
        F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("key", "counter")
    total, upto = F.sum("n").over(whole), F.sum("n").over(whole.orderBy("value"))
    known = counts.where(F.col("value").isNotNull()).withColumns({"total": total, "upto": upto})
    middle = lambda place: F.min(F.when(F.col("upto") >= place, F.col("value"))).cast("double")
    half = F.floor(F.col("total") / 2)
    medians = known.groupBy("key", "counter").agg(
        ((middle(F.col("total") - half) + middle(half + 1)) / 2).alias("median"))
    medians = medians.groupBy("key").pivot("counter", list(counters)).agg(F.first("median"))
    names = party_spellings(tweets)
    return names.join(medians, "key", "left").select("party", "tweets", *counters)


def daily_reach(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One summary per party and local day: tweets, and a sketch of the accounts, which merges with those of other days."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    return timed.groupBy("party", "local_day").agg(
        F.count(F.lit(1)).alias("tweets"), F.hll_sketch_agg("user_id", F.lit(SKETCH_LG_K)).alias("members"))


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Tweets and estimated distinct members over all combinations of the columns ``by``, each also over all its values.

    ``summaries`` are rows of :func:`daily_reach` of any days; no tweet is read again.
    """
    return summaries.cube(*by).agg(
        F.sum("tweets").alias("tweets"), F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double").alias("members_est"))
