"""Keyed-table operators: multiples, exact-key filters and 64-bit sums."""

from __future__ import annotations

from plenum.operators import keyed as K


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "key string, value bigint")


def test_multiples_match_brute_force_with_small_chunks(spark):
    divisors = spark.createDataFrame([("a", 2), ("b", 3), ("c", 7), ("big", 101)], "key string, divisor bigint")
    got = sorted(tuple(r) for r in K.keyed_multiples(divisors, limit=100, chunk=4).collect())
    expected = sorted((k, v) for k, d in [("a", 2), ("b", 3), ("c", 7), ("big", 101)] for v in range(1, 101) if v % d == 0)
    assert got == expected


def test_summary_sums_do_not_wrap(spark):
    divisors = spark.createDataFrame([("a", 2), ("b", 3), ("c", 5), ("d", 7), ("u", 100001)], "key string, divisor bigint")
    summary = {r["key"]: (r["n"], r["total"]) for r in K.multiples_summary(divisors, K.keyed_multiples(divisors)).collect()}
    assert summary == {"a": (50000, 2500050000), "b": (33333, 1666683333), "c": (20000, 1000050000),
                       "d": (14285, 714264285), "u": (0, 0)}


def test_first_rows_code_point_order_nulls_last(spark):
    pairs = _pairs(spark, [("b", 1), (None, 0), (" a", 5), ("B", 2), ("b", None), ("b", 1)])
    rows = [tuple(r) for r in K.first_rows(pairs, 5).collect()]
    assert rows == [(1, " a", 5), (2, "B", 2), (3, "b", 1), (4, "b", 1), (5, "b", None)]


def test_exact_key_count_and_sum(spark):
    pairs = _pairs(spark, [("k", 2**31), ("k", 2**31), ("K", 1), (" k", 1), ("k", None), (None, 5)])
    assert K.count_where(pairs, "k").first()["n"] == 3
    assert K.sum_where(pairs, "k").first()["total"] == float(2**32)
    assert K.sum_where(pairs, "zz").first()["total"] == 0.0
    assert K.count_where(pairs, K.most_common_key(pairs)).first()["n"] == 3
    sums = {r["key"]: r["total"] for r in K.sum_by_key(pairs).collect()}
    assert sums == {"k": 2**32, "K": 1, " k": 1, None: 5}
    counts = {r["key"]: r["n"] for r in K.count_by_key(pairs).collect()}
    assert counts == {"k": 3, "K": 1, " k": 1, None: 1}


def test_sum_by_key_all_null_is_null(spark):
    pairs = _pairs(spark, [("x", None), ("x", None)])
    assert [tuple(r) for r in K.sum_by_key(pairs).collect()] == [("x", None)]


def test_typed_projection_by_position(spark):
    table = spark.createDataFrame([(7, 2**31), (8, -5), (None, None)], "first bigint, second bigint")
    rows = [tuple(r) for r in K.typed_projection(table).collect()]
    assert rows == [("7", None), ("8", -5), (None, None)]
