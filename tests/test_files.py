"""Text in splits and typed JSON Lines, on files made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plenum.operators import graph
from plenum.sources.json_files import load_json_lines, write_json_lines
from plenum.sources.text_files import read_numbered_lines, write_one_file_per_group


@pytest.mark.parametrize("split_bytes", [50, 1000, 10**8])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    lines = [f"line {i} é" * (i % 5) for i in range(400)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_bytes("".join(x + ["\n", "\r", "\r\n"][i % 3] for i, x in enumerate(lines)).encode())
    (tmp_path / "in" / "b.txt").write_bytes(b"no end")
    (tmp_path / "in" / "c.txt").write_bytes(b"")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, split_bytes)
    try:
        rows = read_numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / f"work{split_bytes}")).collect()
    finally:
        spark.conf.set(name, before)
    found = sorted((r.file_name[-5:], r.line_no, r.value) for r in rows)
    # A carriage return before an empty line that ends in a line feed is one line end with it.
    text = (tmp_path / "in" / "a.txt").read_bytes().decode().replace("\r\n", "\n").replace("\r", "\n")
    assert found == [("a.txt", i + 1, x) for i, x in enumerate(text.split("\n")[:-1])] + [("b.txt", 1, "no end")]


def test_one_file_per_group_is_sorted_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 60_000, 1, 5).select((F.col("id") * 7919 % 60_000).alias("n")).withColumn(
        "value", F.concat("n", F.lit(" "), F.sha2(F.col("n").cast("string"), 512)))
    group = F.when(F.col("n") >= 3000, F.when(F.col("n") < 50_000, "a").otherwise("b"))
    names = {"spark.sql.files.maxPartitionBytes": "100000", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        write_one_file_per_group(rows, group, ["n"], str(tmp_path / "out"), str(tmp_path / "sorted"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    found = {}
    for folder in (tmp_path / "out").iterdir():
        file, = folder.glob("*.txt")
        found[folder.name] = [int(line.split()[0]) for line in file.read_text().splitlines()]
    assert found == {"group=__HIVE_DEFAULT_PARTITION__": list(range(3000)), "group=a": list(range(3000, 50_000)),
                     "group=b": list(range(50_000, 60_000))}
    assert len(list((tmp_path / "sorted").glob("*.parquet"))) > 4


SCHEMA = "id bigint, t timestamp, tags array<string>, m map<string, array<string>>, s struct<a: string, n: struct<b: double>>, ok boolean"


def test_a_nested_table_survives_a_round_trip(spark, tmp_path):
    frame = spark.sql("""SELECT * FROM VALUES
        (9007199254740993L, TIMESTAMP '2021-03-28 01:00:00.000001', array('a', NULL, '1', '{"x":1}'), map('k', array(' ', 'é\t')),
         named_struct('a', 'null', 'n', named_struct('b', 1.5D)), true),
        (NULL, NULL, NULL, NULL, NULL, NULL), (1L, NULL, array(), map(), named_struct('a', NULL, 'n', NULL), false)
        AS t(id, t, tags, m, s, ok)""")
    write_json_lines(frame, str(tmp_path / "dump"))
    back = load_json_lines(spark, str(tmp_path / "dump"), SCHEMA)
    assert back.dtypes == spark.createDataFrame([], SCHEMA).dtypes
    assert sorted(map(str, back.collect())) == sorted(map(str, frame.collect()))


@pytest.mark.parametrize("line", ["", "5", "null", "[1]", '{"id":1', '{"id":"1"}', '{"id":1.0}', '{"tags":["a",1]}', '{"tags":"a"}',
                                  '{"s":{"a":{}}}', '{"s":{"n":{"b":"1"}}}', '{"id":1} x', '{"id":1},{"id":2}', '{"ok":"true"}'])
def test_one_bad_line_fails_the_load(spark, tmp_path, line):
    (tmp_path / "in.json").write_text('{"id":1,"other":[{}]}\n' + line + '\n{"id":2}\n')
    with pytest.raises(Exception, match=r"(?i)malformed|string|object"):
        load_json_lines(spark, str(tmp_path / "in.json"), SCHEMA).collect()


def test_pages_from_json_lines_feed_the_link_graph(spark, tmp_path):
    (tmp_path / "pages.json").write_text('{"pageid":1,"title":"A","links":[{"ns":0,"title":"B"}],"x":1}\n{"title":"B","links":null}\n')
    pages = load_json_lines(spark, str(tmp_path / "pages.json"), "pageid bigint, title string, links array<struct<ns: int, title: string>>")
    assert {r["id"]: r["targets"] for r in graph.extract_links(pages).collect()} == {"A": ["B"], "B": []}
