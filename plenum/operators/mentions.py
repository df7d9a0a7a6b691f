"""Who mentions whom, with what the mentioned account was called and stood for at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenum.operators.as_of import with_last_before
from plenum.operators.tweets import party_key, party_spellings


def resolve_mentions(tweets: DataFrame) -> DataFrame:
    """Each mention with the name and party that the mentioned account last tweeted under before it.

    ``tweets`` holds one row per tweet with its ``mentions``. Returns tweet_id,
    mentioned, created_at, party, mentioned_name, mentioned_party and seen_at
    (the time of that earlier tweet); the last three are NULL without one.
    """
    timed = tweets.where(F.col("created_at").isNotNull())
    events = timed.select("tweet_id", F.explode(F.array_distinct("mentions")).alias("mentioned"), "created_at", "party")
    facts = timed.select(F.col("user_name").alias("mentioned"), "created_at", "tweet_id", "name", "party")
    found = with_last_before(events, facts, "mentioned", "created_at", "tweet_id", "known")
    return found.select("tweet_id", "mentioned", "created_at", "party", F.col("known.name").alias("mentioned_name"),
                        F.col("known.party").alias("mentioned_party"), F.col("known.created_at").alias("seen_at"))


def party_dialogue(mentions: DataFrame, tweets: DataFrame) -> DataFrame:
    """Mentions from each party to each party: mentions, distinct accounts and share of all that the party makes.

    ``mentions`` is :func:`resolve_mentions` of ``tweets``. Spelling variants of
    a party are merged; a NULL mentioned_party stands for accounts not seen before.
    """
    # Counted per account first, so that the distinct accounts of a pair need no second pass over its mentions.
    per_account = mentions.groupBy(party_key("party").alias("a"), party_key("mentioned_party").alias("b"), "mentioned").agg(
        F.count(F.lit(1)).alias("n"))
    pairs = per_account.groupBy("a", "b").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("accounts"))
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("a"))
    names = party_spellings(tweets)

    def named(key: str, name: str) -> DataFrame:
        return names.select(F.col("key").alias(key), F.col("party").alias(name))

    return (pairs.withColumn("share", share).join(named("a", "party"), "a").join(named("b", "mentioned_party"), "b", "left")
            .select("party", "mentioned_party", "mentions", "accounts", "share"))
