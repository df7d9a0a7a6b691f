"""Keyed-table jobs over a folder of tables (``keyed_pairs`` and ``divisors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.operators import keyed as K
from plenum.sources.tables import load_table


def keyed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "keyed_pairs")


def divisors(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "divisors")


def keyed_multiples(spark: SparkSession, folder: str, limit: int = K.DEFAULT_LIMIT) -> DataFrame:
    return K.keyed_multiples(divisors(spark, folder), limit)


def keyed_multiples_summary(spark: SparkSession, folder: str, limit: int = K.DEFAULT_LIMIT) -> DataFrame:
    d = divisors(spark, folder)
    return K.multiples_summary(d, K.keyed_multiples(d, limit))


def first_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return K.first_rows(keyed_pairs(spark, folder), n)


def count_where(spark: SparkSession, folder: str, k: str | None = None) -> DataFrame:
    """Rows with key ``k``; without ``k``, the most common non-null key."""
    pairs = keyed_pairs(spark, folder)
    return K.count_where(pairs, K.most_common_key(pairs) if k is None else k)


def sum_where(spark: SparkSession, folder: str, k: str | None = None) -> DataFrame:
    """Sum for key ``k`` as a double; without ``k``, the most common non-null key."""
    pairs = keyed_pairs(spark, folder)
    return K.sum_where(pairs, K.most_common_key(pairs) if k is None else k)


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return K.sum_by_key(keyed_pairs(spark, folder))


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return K.count_by_key(keyed_pairs(spark, folder))


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    return K.typed_projection(keyed_pairs(spark, folder))


def keyed_tutorial_report(spark: SparkSession, folder: str, limit: int = K.DEFAULT_LIMIT,
                          key: str | None = None, n: int = 20) -> DataFrame:
    """The keyed tutorial as one table of labelled results.

    Builds the multiples table from divisors, then reports its first n rows,
    the row count and value sum of one key (default: the key of the first
    divisor row in key order) and the count and sum per key. Columns: section,
    pos, key, value (a count, a sum or a table value, as BIGINT) and total
    (the one-key sum as a double, elsewhere NULL).
    """
    d = divisors(spark, folder)
    multiples = K.keyed_multiples(d, limit)
    chosen = (F.lit(key) if key is not None
              else d.orderBy("key").limit(1).select("key").scalar())
    first = K.first_rows(multiples, n).select(
        F.lit("first_rows").alias("section"), "pos", "key", "value", F.lit(None).cast("double").alias("total"))
    counted = K.count_where(multiples, chosen).select(
        F.lit("count_where").alias("section"), F.lit(None).cast("int").alias("pos"),
        chosen.alias("key"), F.col("n").alias("value"), F.lit(None).cast("double").alias("total"))
    summed = K.sum_where(multiples, chosen).select(
        F.lit("sum_where").alias("section"), F.lit(None).cast("int").alias("pos"),
        chosen.alias("key"), F.lit(None).cast("bigint").alias("value"), "total")
    per_key_sum = K.sum_by_key(multiples).select(
        F.lit("sum_by_key").alias("section"), F.lit(None).cast("int").alias("pos"), "key",
        F.col("total").alias("value"), F.lit(None).cast("double").alias("total"))
    per_key_count = K.count_by_key(multiples).select(
        F.lit("count_by_key").alias("section"), F.lit(None).cast("int").alias("pos"), "key",
        F.col("n").alias("value"), F.lit(None).cast("double").alias("total"))
    return (first.unionByName(counted).unionByName(summed)
            .unionByName(per_key_sum).unionByName(per_key_count))
