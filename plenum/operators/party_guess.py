"""Tell from an account's words and tags which party it sounds like, learning from all other accounts.

For each account and party, the score is the mean log-probability of the
account's tags among those of the party's other accounts, plus the same for
words. Means, not sums, so that a few telling tags count against many words.
What an account itself adds to the counts is taken off again before it is
judged, so each account is judged as if it had never been learnt from, without
learning once per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenum.operators.tweets import party_key, party_spellings, text_words

KINDS = ("tag", "word")
#: Added to every count, so that a term new to a party doesn't rule it out.
SMOOTHING = 0.5
#: Logarithms are summed as whole numbers of this fraction, so that no sum depends on the order of its rows.
UNIT = 1e-6


def account_parties(tweets: DataFrame) -> DataFrame:
    """Each account's most frequent party (ties: the smallest), with spelling variants merged: user_id, party."""
    names = party_spellings(tweets).select("key", F.col("party").alias("name"))
    return (tweets.select("user_id", party_key("party").alias("key")).join(names, "key")
            .groupBy("user_id").agg(F.mode("name", True).alias("party")))


def account_terms(tweets: DataFrame) -> DataFrame:
    """How often each account used each tag and word: user_id, kind, term and x."""
    as_terms = lambda kind, values: F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.struct(
        F.lit(kind).alias("kind"), F.lower(v).alias("term")))
    terms = F.concat(as_terms("tag", F.col("hashtags")), as_terms("word", text_words("text")))
    return (tweets.select("user_id", F.inline(terms)).where("term IS NOT NULL")
            .groupBy("user_id", "kind", "term").agg(F.count(F.lit(1)).alias("x")))


def _largest_other(accounts: DataFrame) -> Column:
    """The party with the most accounts besides the one judged, whose own party is ``own``."""
    top = accounts.groupBy("party").count().orderBy(F.desc("count"), "party").limit(2).collect()
    if not top:
        return F.lit(None).cast("string")
    first = top[0]
    others = [(1 - first["count"], first["party"])] if first["count"] > 1 else []
    others += [(-r["count"], r["party"]) for r in top[1:]]
    return F.when(F.col("own") == first["party"], F.lit(min(others)[1] if others else None)).otherwise(first["party"])


def guess_party(tweets: DataFrame, work_dir: str) -> DataFrame:
    """The party of each account and the one it sounds like: user_id, party and guess.

    Parties that share no term with the account aren't considered. If none
    does, the guess is the party with the most other accounts; it is NULL only
    if there is no other account. Ties go to the smallest name. Counts are
    written to ``work_dir`` (new), as several steps read them. A term that very
    many accounts use makes a large join key, which adaptive execution splits.
    """
    spark = tweets.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("errorifexists").parquet(f"{work_dir}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work_dir}/{name}")

    accounts = stored(account_parties(tweets), "accounts")
    terms = stored(account_terms(tweets).join(accounts.withColumnRenamed("party", "own"), "user_id"), "terms")
    per_term = Window.partitionBy("kind", "term")
    counts = terms.groupBy("kind", "term", F.col("own").alias("party")).agg(F.sum("x").alias("n"), F.count(F.lit(1)).alias("users"))
    counts = stored(counts.withColumn("users", F.sum("users").over(per_term))
                    .withColumn("first", F.col("party") == F.min("party").over(per_term)), "counts")
    of_kind = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))
    sizes = counts.where("first").agg(*[of_kind(k, F.lit(1)).alias(k) for k in KINDS]).first()
    totals = counts.groupBy("party").agg(*[of_kind(k, F.col("n")).alias(f"total_{k}") for k in KINDS])

    # Each term of an account meets one row per party that uses it, its own party's row among them.
    own, known = F.col("party") == F.col("own"), F.col("users") > 1
    others = F.col("n") - F.when(own, F.col("x")).otherwise(0)
    gain = F.rint(F.col("x") * F.ln(others / F.lit(SMOOTHING) + 1) / F.lit(UNIT)).cast("long")
    sums = terms.join(counts, ["kind", "term"]).groupBy("user_id", "own", "party").agg(
        F.max(others > 0).alias("shares"),
        *[of_kind(k, gain).alias(f"gain_{k}") for k in KINDS],
        *[of_kind(k, F.when(own, F.col("x"))).alias(f"all_{k}") for k in KINDS],
        *[of_kind(k, F.when(own & known, F.col("x"))).alias(f"known_{k}") for k in KINDS],
        *[of_kind(k, F.when(own & ~known, 1)).alias(f"alone_{k}") for k in KINDS])
    account = Window.partitionBy("user_id")
    sums = sums.withColumns({f"{c}_{k}": F.sum(f"{c}_{k}").over(account) for c in ("all", "known", "alone") for k in KINDS})

    def mean(kind: str) -> Column:
        total = F.col(f"total_{kind}") - F.when(own, F.col(f"all_{kind}")).otherwise(0)
        size = F.lit(sizes[kind]) - F.col(f"alone_{kind}")
        value = F.col(f"gain_{kind}") * F.lit(UNIT) / F.col(f"known_{kind}") - F.ln(total + F.lit(SMOOTHING) * size)
        return F.when(F.col(f"known_{kind}") > 0, value).otherwise(0.0)

    scored = sums.where("shares").join(totals, "party").withColumn("score", mean("tag") + mean("word"))
    best = scored.groupBy("user_id").agg(F.min_by("party", F.struct(-F.col("score"), "party")).alias("best"))
    return accounts.withColumnRenamed("party", "own").join(best, "user_id", "left").select(
        "user_id", F.col("own").alias("party"), F.coalesce("best", _largest_other(accounts)).alias("guess"))
