"""Statistics over typed tweets: users, parties, hashtags, days and hours.

Every operator takes the typed tweets frame (see :mod:`plenum.operators.ingest`)
and returns a lazy DataFrame. Counts are grouped aggregates that combine
map-side, so a hot key (one account writing a tenth of all tweets, one party
holding a third) moves one partial row per task instead of its raw rows.
Ordered results carry a ``pos`` column; where a whole result is numbered, it
is numbered after aggregation, over one row per party, day or tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenum.functions.timefmt import DEFAULT_TZ, local_day, local_hour


def _numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``pos`` 1..n in the given order (for small, already-aggregated frames)."""
    return df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """First k rows in order with ``pos`` 1..k; planned as a bounded top-k."""
    return _numbered(df.orderBy(*order).limit(k), *order)


def with_local_time(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add local_day (yyyy-MM-dd) and local_hour (0-23) of created_at in ``tz``."""
    return (tweets.withColumn("local_day", local_day(F.col("created_at"), tz))
            .withColumn("local_hour", local_hour(F.col("created_at"), tz)))


def tweet_local_time(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """file_name, line_no, local_day and local_hour of every tweet."""
    return with_local_time(tweets, tz).select("file_name", "line_no", "local_day", "local_hour")


def tag_occurrences(tweets: DataFrame, *keep: str) -> DataFrame:
    """One row per non-null hashtag element, repeats kept, as column ``tag``."""
    return (tweets.select(*keep, F.explode("hashtags").alias("tag"))
            .where(F.col("tag").isNotNull()))


# Users

def count_by_user(tweets: DataFrame, count_col: Column | None = None) -> DataFrame:
    """Rows (or non-null ``count_col`` values) per user_name."""
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return tweets.groupBy("user_name").agg(counted.alias("n"))


def top_users(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The k handles with most tweets: pos, user_name, n."""
    return _top(count_by_user(tweets), k, F.desc("n"), F.asc("user_name")).select("pos", "user_name", "n")


def top_users_by_id_count(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The k handles with most non-null tweet ids: pos, user_name, n."""
    counts = count_by_user(tweets, F.col("tweet_id"))
    return _top(counts, k, F.desc("n"), F.asc("user_name")).select("pos", "user_name", "n")


def top_users_per_party(tweets: DataFrame, k: int = 3) -> DataFrame:
    """Per party, its k handles with most tweets: party, pos, user_name, n."""
    counts = tweets.groupBy("party", "user_name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("party").orderBy(F.desc("n"), F.asc("user_name"))
    return (counts.withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= k)
            .select("party", "pos", "user_name", "n"))


def user_activity_summary(tweets: DataFrame) -> DataFrame:
    """One profile row per user_id: count, handles, names, parties, first and last time."""
    return tweets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_set("user_name")).alias("handles"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("party")).alias("parties"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def _users_with_many(tweets: DataFrame, column: str, out: str) -> DataFrame:
    values = (tweets.select("user_id", column).distinct()
              .groupBy("user_id").agg(F.array_sort(F.collect_list(column)).alias(out)))
    return values.where(F.size(out) >= 2)


def renamed_users(tweets: DataFrame) -> DataFrame:
    """Users whose tweets carry two or more display names: user_id, names."""
    return _users_with_many(tweets, "name", "names")


def party_switchers(tweets: DataFrame) -> DataFrame:
    """Users whose tweets carry two or more party values: user_id, parties."""
    return _users_with_many(tweets, "party", "parties")


# Parties

def party_names(tweets: DataFrame) -> DataFrame:
    """Distinct parties in code-point order: pos, party."""
    return _numbered(tweets.select("party").distinct(), F.asc("party")).select("pos", "party")


def party_member_names(tweets: DataFrame, party: str = "Mitte") -> DataFrame:
    """Distinct display names that tweeted for one party: pos, name."""
    # Names are numbered per beginning, each from the number of names before it, so that no task orders all of them.
    names = (tweets.where(F.col("party") == F.lit(party)).select("name").distinct()
             .withColumn("beginning", F.substring("name", 1, 2)))
    before = F.sum("n").over(Window.orderBy("beginning").rowsBetween(Window.unboundedPreceding, -1))
    starts = (names.groupBy("beginning").agg(F.count(F.lit(1)).alias("n"))
              .select("beginning", F.coalesce(before, F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("beginning").orderBy("name"))
    return names.join(starts, "beginning").select((F.col("before") + within).cast("int").alias("pos"), "name")


def party_member_directory(tweets: DataFrame) -> DataFrame:
    """Per party: sorted distinct names, their number and the distinct members."""
    stats = tweets.groupBy("party").agg(F.array_sort(F.collect_set("name")).alias("names"),
                                        F.count_distinct("user_id").alias("members"))
    return stats.select("party", "names", F.size("names").cast("bigint").alias("n_names"), "members")


def _spelling(party: str) -> Column:
    return F.regexp_replace(party, r"(?U)^\s+|\s+$", "")


def party_key(party: str) -> Column:
    """Equal for spellings of a party that differ in outer white space and case only."""
    return F.lower(_spelling(party))


def party_spellings(tweets: DataFrame) -> DataFrame:
    """``key`` of each party, its most frequent spelling (ties: the smallest) as ``party``, and its tweets."""
    return tweets.groupBy(party_key("party").alias("key")).agg(
        F.mode(_spelling("party"), True).alias("party"), F.count(F.lit(1)).alias("tweets"))


def party_scoreboard(tweets: DataFrame) -> DataFrame:
    """Activity and reach of each party, with spelling variants merged.

    ``tweets`` holds one row per tweet with its counters. Parties are the same
    if they are equal but for outer white space and case; the most frequent
    spelling (ties: the smallest) names them.
    """
    spelling = F.regexp_replace("party", r"(?U)^\s+|\s+$", "")
    total = F.sum("tweets").over(Window.partitionBy())
    stats = tweets.withColumn("spelling", spelling).groupBy(F.lower("spelling").alias("key")).agg(
        F.mode("spelling", True).alias("party"), F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("user_id").alias("members"),
        *[F.coalesce(F.sum(f"{c}_count"), F.lit(0)).alias(c) for c in ("replies", "retweets", "likes")])
    return stats.select("party", "tweets", "members", (F.col("tweets") / F.col("members")).alias("tweets_per_member"),
                        (F.col("tweets") / total).alias("share"), "replies", "retweets", "likes")


def _party_counts(tweets: DataFrame) -> DataFrame:
    return tweets.groupBy("party").agg(F.count(F.lit(1)).alias("n"))


def tweets_per_party(tweets: DataFrame) -> DataFrame:
    """Tweets per party, largest first: pos, party, n."""
    return _numbered(_party_counts(tweets), F.desc("n"), F.asc("party")).select("pos", "party", "n")


def tweets_per_party_by_name(tweets: DataFrame) -> DataFrame:
    """Non-null tweet ids per party, in party order: pos, party, n."""
    counts = tweets.groupBy("party").agg(F.count("tweet_id").alias("n"))
    return _numbered(counts, F.asc("party")).select("pos", "party", "n")


def members_per_party(tweets: DataFrame) -> DataFrame:
    """Distinct user ids per party, in party order: pos, party, members."""
    counts = tweets.groupBy("party").agg(F.count_distinct("user_id").alias("members"))
    return _numbered(counts, F.asc("party")).select("pos", "party", "members")


def avg_tweets_per_member(tweets: DataFrame) -> DataFrame:
    """Tweets per distinct member for each party, largest first: pos, party, avg.

    One aggregate computes both counts, so the table is scanned once.
    """
    stats = tweets.groupBy("party").agg(
        (F.count(F.lit(1)) / F.count_distinct("user_id")).cast("double").alias("avg"))
    return _numbered(stats, F.desc("avg"), F.asc("party")).select("pos", "party", "avg")


def party_share(tweets: DataFrame) -> DataFrame:
    """Each party's share of all tweets in whole percent: pos, party, pct.

    pct is n / total * 100 in doubles, in that order, rounded half up. The
    total is a window sum over the per-party rows, so no second scan or join.
    """
    counts = _party_counts(tweets)
    total = F.sum("n").over(Window.partitionBy())
    pct = F.round(F.col("n").cast("double") / total.cast("double") * F.lit(100.0)).cast("bigint")
    shares = counts.select("party", pct.alias("pct"))
    return _numbered(shares, F.desc("pct"), F.desc("party")).select("pos", "party", "pct")


# Hashtags

def hashtag_counts(tweets: DataFrame, *by: str) -> DataFrame:
    """Occurrences per tag (and the ``by`` columns), repeats counted."""
    return tag_occurrences(tweets, *by).groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("n"))


def top_hashtags(tweets: DataFrame, k: int = 10, tag_order: str = "desc") -> DataFrame:
    """The k most used tags, ties by tag descending (or ascending): pos, tag, n."""
    tag_sort = F.desc("tag") if tag_order == "desc" else F.asc("tag")
    return _top(hashtag_counts(tweets), k, F.desc("n"), tag_sort).select("pos", "tag", "n")


def top_hashtags_per_party(tweets: DataFrame, k: int = 5) -> DataFrame:
    """Per party, ascending, its k most used tags as ``top`` (tag, n) list.

    Every tweet adds one NULL tag beside its real ones, so every party,
    including one without tags, has a group in the single (party, tag)
    count; NULL sorts after all real tags and is dropped from the lists. The
    per-party cut runs on the aggregated counts (a partial cut before the
    shuffle), so a large party adds rows only per distinct tag.
    """
    with_marker = tweets.select("party", F.explode(F.concat(
        F.col("hashtags"), F.array(F.lit(None).cast("string")))).alias("tag"))
    counts = with_marker.groupBy("party", "tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("party").orderBy(F.col("tag").isNull(), F.desc("n"), F.asc("tag"))
    ranked = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    entry = F.when(F.col("tag").isNotNull(), F.struct("r", "tag", "n"))
    tops = (ranked.groupBy("party")
            .agg(F.array_sort(F.collect_list(entry)).alias("_top"))
            .select("party", F.transform("_top", lambda x: F.struct(x["tag"].alias("tag"), x["n"].alias("n"))).alias("top")))
    return _numbered(tops, F.asc("party")).select("pos", "party", "top")


def hashtag_daily_trend(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Uses of every tag per local day: tag, local_day, n."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    return hashtag_counts(timed, "local_day").select("tag", "local_day", "n")


def trending_hashtags(daily: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k tags whose use rose most above their average of the seven days before.

    ``daily`` is :func:`hashtag_daily_trend`. Returns local_day, pos, tag, n and
    ``previous``, the uses in those seven days (days without the tag count 0).
    """
    week = Window.partitionBy("tag").orderBy(F.unix_date(F.to_date("local_day"))).rangeBetween(-7, -1)
    rises = daily.withColumn("previous", F.coalesce(F.sum("n").over(week), F.lit(0))).withColumn(
        "rise", 7 * F.col("n") - F.col("previous"))  # in sevenths, so that equal rises are equal numbers
    best = Window.partitionBy("local_day").orderBy(F.desc("rise"), F.asc("tag"))
    return (rises.where("rise > 0").withColumn("pos", F.row_number().over(best).cast("int")).where(F.col("pos") <= k)
            .select("local_day", "pos", "tag", "n", "previous"))


def hashtag_top_days(tweets: DataFrame, tag: str | Column, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The k local days with most uses of ``tag``: pos, local_day, n.

    Tweets are first filtered on the array (``array_contains``), so only
    tweets that hold the tag are exploded; every matching element counts.
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    timed = tweets.where(F.col("created_at").isNotNull() & F.array_contains("hashtags", tag_col))
    uses = (tag_occurrences(with_local_time(timed, tz), "local_day")
            .where(F.col("tag") == tag_col))
    days = uses.groupBy("local_day").agg(F.count(F.lit(1)).alias("n"))
    return _top(days, k, F.desc("n"), F.asc("local_day")).select("pos", "local_day", "n")


def hashtag_top_days_of_top_tag(tweets: DataFrame, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """:func:`hashtag_top_days` for the most used tag of the same tweets.

    Uses per (tag, local day) are counted once, with NULL for tweets without
    a time. The top tag (ties by tag descending, counted over all tweets as in
    :func:`top_hashtags`) comes from those same counts and is joined back as a
    one-row frame, so both branches read one aggregation: Spark reuses its
    exchange instead of parsing the input twice.
    """
    per_day = (tag_occurrences(with_local_time(tweets, tz), "local_day")
               .groupBy("tag", "local_day").agg(F.count(F.lit(1)).alias("n")))
    top_tag = (per_day.groupBy("tag").agg(F.sum("n").alias("total"))
               .orderBy(F.desc("total"), F.desc("tag")).limit(1).select("tag"))
    days = (per_day.join(F.broadcast(top_tag), "tag")
            .where(F.col("local_day").isNotNull()).select("local_day", "n"))
    return _top(days, k, F.desc("n"), F.asc("local_day")).select("pos", "local_day", "n")


# Days and hours

def busiest_days(tweets: DataFrame, k: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The k local days with most tweets: pos, local_day, n."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    days = timed.groupBy("local_day").agg(F.count(F.lit(1)).alias("n"))
    return _top(days, k, F.desc("n"), F.asc("local_day")).select("pos", "local_day", "n")


def hourly_party_profile(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tweets per party and local hour: party, hour, n."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    return timed.groupBy("party", F.col("local_hour").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def peak_hour_per_party(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each party's most frequent local hour, lowest on ties: pos, party, hour.

    Counts per (party, hour) first, then the best hour per party as the max of
    (n, -hour); both steps aggregate map-side.
    """
    profile = hourly_party_profile(tweets, tz)
    best = (profile.groupBy("party")
            .agg(F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("_best"))
            .select("party", (-F.col("_best.neg_hour")).cast("int").alias("hour")))
    return _numbered(best, F.asc("party")).select("pos", "party", "hour")


def daily_party_activity(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tweets and distinct members per local day and party."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    return (timed.groupBy("local_day", "party")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("members")))


def daily_party_statistics(tweets: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Tweets, distinct members and the sums of the counters per local day and party."""
    timed = with_local_time(tweets.where(F.col("created_at").isNotNull()), tz)
    return timed.groupBy("local_day", "party").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("user_id").alias("members"),
        *[F.coalesce(F.sum(f"{c}_count"), F.lit(0)).alias(c) for c in ("replies", "retweets", "likes")])


# Words

def text_words(text: str) -> Column:
    """Runs of letters in a text, without handles, tags and links."""
    pieces = F.filter(F.split(text, r"(?U)\s+"), lambda p: ~p.rlike("^(@|#|https?://)"))
    return F.flatten(F.transform(pieces, lambda p: F.regexp_extract_all(p, F.lit(r"(\p{L}+)"))))


def party_words(tweets: DataFrame, k: int = 20) -> DataFrame:
    """The k words that set each party's tweets apart from all others: party, pos, word, n and score.

    The score is the log-likelihood ratio of the word's counts in the party and
    elsewhere. Handles, tags and links don't count as words.
    """
    counts = tweets.select(party_key("party").alias("key"), F.explode(text_words("text")).alias("word")).groupBy(
        "key", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("a"))
    # Few rows per party and word are left, so the totals of a word and of a party come from small groups.
    totals = counts.groupBy("key").agg(F.sum("a").alias("c"))
    totals = totals.withColumn("d", F.sum("c").over(Window.partitionBy()) - F.col("c"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    e = (a + b) / (c + d)
    score = 2 * (a * F.ln(a / (c * e)) + F.when(F.col("b") == 0, 0.0).otherwise(b * F.ln(b / (d * e))))
    scored = (counts.withColumn("b", F.sum("a").over(Window.partitionBy("word")) - F.col("a")).join(totals, "key")
              .where(a * d > b * c).withColumn("score", score))
    best = Window.partitionBy("key").orderBy(F.desc("score"), "word")
    top = scored.withColumn("pos", F.row_number().over(best).cast("int")).where(F.col("pos") <= k)
    return top.join(party_spellings(tweets), "key").select("party", "pos", "word", F.col("a").alias("n"), "score")


# Estimates

def approx_members_per_party(tweets: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per party: party, members_est."""
    return tweets.groupBy("party").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("members_est"))


def approx_distinct_hashtags_per_party(tweets: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags per party: party, tags_est."""
    return (tag_occurrences(tweets, "party").groupBy("party")
            .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("tags_est")))


def approx_top_hashtags(tweets: DataFrame, report_share: float = 0.0075,
                        max_items: int = 16384) -> DataFrame:
    """Heavy-hitter tags with estimated counts, in bounded memory: tag, n_est.

    A frequent-items sketch (``approx_top_k``) is built per task and merged,
    so memory per task is bounded by ``max_items`` whatever the number of
    distinct tags; its count error is at most about 3.5 / ``max_items`` of the
    total. Tags whose estimate reaches ``report_share`` of all tag occurrences
    are reported: with the default, every tag above 1% is reported and none
    below 0.5%, with counts within 0.1% of the total.
    """
    k = int(1.0 / report_share) + 1
    occurrences = tag_occurrences(tweets)
    sketch = occurrences.agg(
        F.call_function("approx_top_k", F.col("tag"), F.lit(k), F.lit(max_items)).alias("items"),
        F.count(F.lit(1)).alias("total"))
    return (sketch.select(F.explode("items").alias("it"), "total")
            .where(F.col("it.count") >= F.lit(report_share) * F.col("total"))
            .select(F.col("it.item").alias("tag"), F.col("it.count").cast("double").alias("n_est")))
