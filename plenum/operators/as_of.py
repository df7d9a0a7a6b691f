"""As-of join: give each event the last fact that was known about its key before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of the periods that the rows of a key are split into.
PERIOD_DAYS = 7


def with_last_before(events: DataFrame, facts: DataFrame, key: str, time: str, tie: str, name: str,
                     period_days: int = PERIOD_DAYS) -> DataFrame:
    """``events`` with ``name``: the fact (a struct) of the same ``key`` with the latest ``time`` strictly before theirs.

    Of facts with the same time the one with the larger ``tie`` counts; NULL if
    there is none. Both sides lie in one stream per key and period, in which
    the last fact is carried along. What is known at the end of a period is
    carried on to the later ones, so a key with very many rows is split over
    many tasks and no event meets more than one fact.
    """
    period = F.floor(F.unix_micros(time) / F.lit(period_days * 86_400_000_000))
    fact = F.struct(F.col(time), F.col(tie), *[c for c in facts.columns if c not in (key, time, tie)])
    rows = facts.select(F.col(key).alias("k_"), F.col(time).alias("t_"), period.alias("p_"), fact.alias("fact_")).unionByName(
        events.select(F.col(key).alias("k_"), F.col(time).alias("t_"), period.alias("p_"), F.struct("*").alias("event_")),
        allowMissingColumns=True)
    ends = rows.groupBy("k_", "p_").agg(F.max("fact_").alias("last_"))
    earlier = Window.partitionBy("k_").orderBy("p_").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("k_", "p_", F.max("last_").over(earlier).alias("before_"))
    within = Window.partitionBy("k_", "p_").orderBy(F.unix_micros("t_")).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("within_", F.max("fact_").over(within)).where(F.col("event_").isNotNull())
    return found.join(ends, ["k_", "p_"]).select("event_.*", F.coalesce("within_", "before_").alias(name))
