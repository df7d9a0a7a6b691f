"""Operators over a keyed number table (key STRING, value BIGINT).

Keys compare exactly (case and spaces count) and the null key is a group of its
own. Sums are 64-bit: a per-key total may exceed 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest value of the multiples table by default.
DEFAULT_LIMIT = 100_000

# Each key's multiples are generated in chunks of this many values, so a small
# divisor with a large limit is spread over many tasks instead of one array.
MULTIPLES_CHUNK = 1 << 20


def keyed_multiples(divisors: DataFrame, limit: int = DEFAULT_LIMIT,
                    chunk: int = MULTIPLES_CHUNK) -> DataFrame:
    """For each (key, divisor), one row per multiple of divisor in 1..limit.

    The m = floor(limit / d) multiples of a key are cut into chunks of
    ``chunk`` values; chunks are redistributed before they are expanded, so the
    work spreads evenly whatever the divisors. A divisor above the limit gives
    no rows.
    """
    m = F.floor(F.lit(limit) / F.col("divisor")).cast("bigint")
    counted = divisors.select("key", F.col("divisor").cast("bigint").alias("divisor"), m.alias("m")).where(F.col("m") >= 1)
    n_chunks = F.floor((F.col("m") - 1) / F.lit(chunk)).cast("bigint")
    chunks = (counted.select("key", "divisor", "m", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)).alias("c"))
              .repartition("key", "c"))
    first = F.col("c") * F.lit(chunk) + 1
    last = F.least(F.col("m"), (F.col("c") + 1) * F.lit(chunk))
    return (chunks.select("key", "divisor", F.explode(F.sequence(first, last)).alias("i"))
            .select("key", (F.col("i") * F.col("divisor")).cast("bigint").alias("value")))


def multiples_summary(divisors: DataFrame, multiples: DataFrame) -> DataFrame:
    """Count and 64-bit sum of multiples per key, 0 and 0 for keys without any."""
    sums = multiples.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    return (divisors.select("key").join(sums, "key", "left")
            .select("key", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total")))


def first_rows(pairs: DataFrame, n: int = 20) -> DataFrame:
    """First n rows by key then value, nulls last: pos, key, value."""
    order = [F.asc_nulls_last("key"), F.asc_nulls_last("value")]
    top = pairs.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int")).select("pos", "key", "value")


def most_common_key(pairs: DataFrame) -> Column:
    """Scalar subquery: the non-null key with most rows, the smallest on ties."""
    counts = pairs.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("key")).limit(1).select("key").scalar()


def _key_equals(k: str | Column) -> Column:
    return F.col("key") == (F.lit(k) if isinstance(k, str) else k)


def count_where(pairs: DataFrame, k: str | Column) -> DataFrame:
    """One row: n, the rows whose key equals k exactly (0 if none)."""
    return pairs.where(_key_equals(k)).agg(F.count(F.lit(1)).alias("n"))


def sum_where(pairs: DataFrame, k: str | Column) -> DataFrame:
    """One row: total, the sum of non-null values for key k as a double (0.0 if none)."""
    return pairs.where(_key_equals(k)).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("total"))


def sum_by_key(pairs: DataFrame) -> DataFrame:
    """64-bit sum of non-null values per key; NULL where all values are null."""
    return pairs.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"))


def count_by_key(pairs: DataFrame) -> DataFrame:
    """Rows per key, null values and repeats included."""
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def typed_projection(table: DataFrame) -> DataFrame:
    """Columns 1 and 2, by position, as key STRING and value INT.

    A value that is null or outside the 32-bit range becomes NULL.
    """
    first, second = table.columns[0], table.columns[1]
    return table.select(F.col(first).cast("string").alias("key"),
                        F.col(second).try_cast("int").alias("value"))
