"""Ingest rules: reject reasons, defaults, types and the fixed-offset timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import lines_frame
from reference_parse import classify, fixed_offset_instant, parse

from plenum.operators import ingest
from plenum.sources.tables import load_table

UTC = dt.timezone.utc

# Made-up tweet lines for the test, one per rule, including broken ones.
ODD_LINES = [
    '{"id":1400000000000000001,"created_at":"2021-05-10 08:02:33 CEST","user_id":7,"username":"ada",'
    '"name":"Ada M\\u00fcller","tweet":"Guten Morgen","hashtags":["stra\\u00dfe","klima","klima"],"partei":"Blau","likes_count":3}',
    "",
    "   ",
    '{"id":1,"user_id":2',
    '[{"id":1,"user_id":2}]',
    "42",
    '{"id":1}',
    '{"id":1,"user_id":null}',
    '{"id":"1","user_id":2}',
    '{"id":1,"user_id":2.0}',
    '{"id":1,"user_id":2,"hashtags":"klima"}',
    '{"id":1,"user_id":2,"username":5}',
    '{"user_id":3}',
    '{"id":null,"created_at":null,"user_id":4,"username":null,"name":null,"tweet":null,"hashtags":null,"partei":null}',
    '{"id":5,"user_id":5,"created_at":"2021-02-30 10:00:00 CET"}',
    '{"id":6,"user_id":6,"created_at":"2021-05-10 08:02:33 CET"}',
    '{"id":7,"user_id":7,"created_at":"2021-05-10 08:02:33 UTC"}',
    '{"id":8,"user_id":8,"created_at":"2021-05-10 08:02:33"}',
    '{"id":9,"user_id":9,"created_at":"2021-05-06T14:12:00+0200"}',
    '{"id":10,"user_id":10,"created_at":"n/a"}',
    '{"id":11,"user_id":11,"tweet":"{\\"nested\\": true}","hashtags":["a",null]}',
    '{"id":12,"user_id":12,"partei":"Blau "}',
    '{"id":-9223372036854775808,"user_id":9223372036854775807}',
    '{"id":9223372036854775808,"user_id":1}',
    '{"id":1e3,"user_id":1}',
    "{'id':1,'user_id':2}",
    '{"id":1,"user_id":2,"x":NaN}',
]


def _spark_rows(df):
    return {(r["file_name"], r["line_no"]): r for r in df.collect()}


def test_reasons_match_plain_python_rules(spark):
    lines = lines_frame(spark, ODD_LINES)
    rejects = _spark_rows(ingest.tweet_rejects(lines))
    for i, value in enumerate(ODD_LINES, start=1):
        expected, _ = classify(value)
        got = rejects.get(("f.jsonl", i))
        assert (got["reason"] if got else None) == expected, value


def test_accepted_rows_match_plain_python_rules(spark):
    lines = lines_frame(spark, ODD_LINES)
    tweets = _spark_rows(ingest.parse_tweets(lines))
    for i, value in enumerate(ODD_LINES, start=1):
        expected = parse(value)
        got = tweets.get(("f.jsonl", i))
        if expected is None:
            assert got is None, value
            continue
        created = got["created_at"].replace(tzinfo=UTC) if got["created_at"] else None
        actual = (got["tweet_id"], created, got["user_id"], got["user_name"], got["name"],
                  got["text"], list(got["hashtags"]), got["party"])
        assert actual == expected, value


def test_every_line_lands_once(spark):
    lines = lines_frame(spark, ODD_LINES)
    n_ok = ingest.parse_tweets(lines).count()
    n_bad = ingest.tweet_rejects(lines).count()
    assert n_ok + n_bad == len(ODD_LINES)


def test_defaults_and_exact_strings(spark):
    lines = lines_frame(spark, ODD_LINES)
    tweets = _spark_rows(ingest.parse_tweets(lines))
    first = tweets[("f.jsonl", 1)]
    assert first["tweet_id"] == 1400000000000000001
    assert first["name"] == "Ada Müller"
    assert list(first["hashtags"]) == ["straße", "klima", "klima"]
    defaults = tweets[("f.jsonl", 14)]
    assert (defaults["tweet_id"], defaults["user_name"], defaults["name"], defaults["text"],
            list(defaults["hashtags"]), defaults["party"]) == (123, "USERNAME", "NAME", "TEXT", ["HASHTAG"], "PARTEI")
    assert defaults["created_at"].replace(tzinfo=UTC) == dt.datetime(2021, 5, 10, 6, 2, 33, tzinfo=UTC)
    assert tweets[("f.jsonl", 22)]["party"] == "Blau "


@pytest.mark.parametrize("raw,expected", [
    ("2021-05-10 08:02:33 CEST", dt.datetime(2021, 5, 10, 6, 2, 33, tzinfo=UTC)),
    ("2021-05-10 08:02:33 CET", dt.datetime(2021, 5, 10, 7, 2, 33, tzinfo=UTC)),
    ("2021-05-10 08:02:33 UTC", dt.datetime(2021, 5, 10, 6, 2, 33, tzinfo=UTC)),
    ("2021-05-10 08:02:33 cet", dt.datetime(2021, 5, 10, 6, 2, 33, tzinfo=UTC)),
    ("2021-05-10 08:02:33 ", dt.datetime(2021, 5, 10, 6, 2, 33, tzinfo=UTC)),
    ("2021-05-10 08:02:33", None),
    ("2021-02-30 08:02:33 CET", None),
    ("2021-05-10T08:02:33 CET", None),
    ("n/a", None),
])
def test_fixed_offset_rule_in_any_session_zone(spark, raw, expected):
    from pyspark.sql import functions as F

    from plenum.functions.timefmt import fixed_offset_instant as spark_instant

    assert fixed_offset_instant(raw) == expected
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = (spark.createDataFrame([(raw,)], "raw string")
                   .select(F.unix_micros(spark_instant(F.col("raw"))).alias("us")).first()["us"])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = None if expected is None else int(expected.timestamp()) * 1_000_000
        assert got == want, (raw, zone)


def test_landed_table_matches_plain_python(spark, sf001):
    lines = load_table(spark, sf001, "tweet_lines")
    values = {(r["file_name"], r["line_no"]): r["value"] for r in lines.collect()}
    tweets = _spark_rows(ingest.parse_tweets(lines))
    rejects = _spark_rows(ingest.tweet_rejects(lines))
    assert len(tweets) + len(rejects) == len(values)
    for key, value in values.items():
        reason, _ = classify(value)
        if reason is None:
            got = tweets[key]
            created = got["created_at"].replace(tzinfo=UTC) if got["created_at"] else None
            actual = (got["tweet_id"], created, got["user_id"], got["user_name"], got["name"],
                      got["text"], list(got["hashtags"]), got["party"])
            assert actual == parse(value), key
        else:
            assert rejects[key]["reason"] == reason, key


def test_odd_table_matches_plain_python(spark, odd):
    lines = load_table(spark, odd, "tweet_lines")
    values = {(r["file_name"], r["line_no"]): r["value"] for r in lines.collect()}
    rejects = {k: r["reason"] for k, r in _spark_rows(ingest.tweet_rejects(lines)).items()}
    expected = {k: classify(v)[0] for k, v in values.items()}
    assert rejects == {k: r for k, r in expected.items() if r is not None}


def test_text_behind_a_value_is_refused(spark):
    """Broken lines made up for the test: a value must end where its line does."""
    lines = {'{"id":1,"user_id":2}': None, '{"id":1,"user_id":2} ': None, '{"id":1,"user_id":2}]': "not_json",
             '{"id":1,"user_id":2}{"id":3}': "not_json", '{"id":1,"user_id":2},{"id":3}': "not_json",
             '{"id":1,"user_id":2} x': "not_json", "[1] x": "not_json", "1,2": "not_json", "[1]": "not_object",
             '[{"a":1,"a":2}]': "not_object", "null": "not_object", '"x"': "not_object", "5": "not_object", "{": "not_json"}
    frame = lines_frame(spark, list(lines))
    found = {r.line_no: r.reason for r in ingest.tweet_rejects(frame).collect()}
    assert {value: found.get(i) for i, value in enumerate(lines, 1)} == lines
