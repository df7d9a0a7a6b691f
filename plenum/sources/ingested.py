"""Tables of ingested lines: accepted tweets beside the refused lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum import schemas
from plenum.operators import ingest


def write_tweets_and_rejects(lines: DataFrame, path: str, defaults: Mapping[str, object] | None = None,
                             fallback_time: Column | None = None) -> None:
    """Classify ``lines`` and write accepted tweets and rejects to a new table in one pass.

    The two lie in partitions of their own, so that a reader of one never
    touches the other. ``path`` must not exist yet: nothing is overwritten.
    """
    classified = ingest.classify_tweet_lines(lines, defaults=defaults, fallback_time=fallback_time)
    refused = F.col("reason").isNotNull()
    (classified.select(*schemas.TWEET_COLUMNS, "reason", F.when(refused, F.col("value")).alias("value"),
                       F.when(refused, "rejects").otherwise("tweets").alias("part"))
     .write.mode("errorifexists").partitionBy("part").parquet(path))
