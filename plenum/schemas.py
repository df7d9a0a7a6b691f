"""Declared schemas and ingest defaults.

Every table the library reads or writes has a fixed schema; nothing is inferred
from data, so a scan never needs an extra pass and a bad file cannot change the
shape of a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed tweet lines: one row per line of a landed JSON Lines file.
TWEET_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

# The eight JSON keys a tweet line is read for, in the order ingest checks them,
# with the column each becomes.
TWEET_KEYS = {
    "id": "tweet_id",
    "created_at": "created_at",
    "user_id": "user_id",
    "username": "user_name",
    "name": "name",
    "tweet": "text",
    "hashtags": "hashtags",
    "partei": "party",
}

# Defaults for absent or null keys. user_id has none: a line without it is rejected.
DEFAULT_TWEET_ID = 123
DEFAULT_CREATED_AT = "2021-05-10 08:02:33 CEST"
DEFAULT_USER_NAME = "USERNAME"
DEFAULT_NAME = "NAME"
DEFAULT_TEXT = "TEXT"
DEFAULT_HASHTAGS = ["HASHTAG"]
DEFAULT_PARTY = "PARTEI"
DEFAULTS = {
    "id": DEFAULT_TWEET_ID,
    "created_at": DEFAULT_CREATED_AT,
    "username": DEFAULT_USER_NAME,
    "name": DEFAULT_NAME,
    "tweet": DEFAULT_TEXT,
    "hashtags": DEFAULT_HASHTAGS,
    "partei": DEFAULT_PARTY,
}

# Typed tweets, one row per accepted line, keyed by (file_name, line_no).
TWEETS = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("tweet_id", T.LongType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("hashtags", T.ArrayType(T.StringType(), True), True),
    T.StructField("party", T.StringType(), True),
])

TWEET_COLUMNS = [f.name for f in TWEETS.fields]

# Lines ingest refuses, with the first reason that applies.
REJECTS = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# Landed files that strict ingest refuses, with the first bad line of each.
REFUSED_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("n_lines", T.LongType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
])

# Strict typed view of the eight keys, used by the fail-fast JSON reader.
TWEET_JSON = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("created_at", T.StringType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("tweet", T.StringType(), True),
    T.StructField("hashtags", T.ArrayType(T.StringType(), True), True),
    T.StructField("partei", T.StringType(), True),
])

# Wiki pages with their outgoing links in page order.
LINK = T.StructType([
    T.StructField("ns", T.IntegerType(), True),
    T.StructField("title", T.StringType(), True),
])

WIKI_PAGES = T.StructType([
    T.StructField("pageid", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("links", T.ArrayType(LINK, True), True),
])

# Keyed number table and the divisors that generate the multiples table.
KEYED_PAIRS = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.LongType(), True),
])

DIVISORS = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("divisor", T.LongType(), False),
])
