"""The whole pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from plenum.llm.frames import keep


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=300: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    good, item = [text() for _ in range(40)], text(20)
    texts = [*good, good[3], good[4] + " end", text(150) + " " + item + " " + text(150), "mail me@here.org " + text(),
             "too short", None, *(text().replace(" ", "### ") for _ in range(5))]
    rows = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == [*range(40), 43]
    assert all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in result)

    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    masked = docs.where("doc_id = 43").first()
    assert masked.text.startswith("mail <EMAIL> ") and masked.n_chars == len(masked.text)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0) if "text" in docs.columns else docs, str(tmp_path)).count() == 0


def test_rows_without_an_own_id_are_told_apart(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n=300: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    item, good = text(20), [text() for _ in range(44)]
    spoiled = text(150) + " " + item + " " + text(150)
    rows = [*enumerate(good[:40]), (None, good[40]), (None, good[41]), (None, spoiled), (None, "too short"),
            (50, good[42]), (50, good[43]), (50, spoiled + " end"), (50, "short too"), (7, good[7]), (None, good[8])]
    schema = "doc_id long, text string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    wanted = [*enumerate(good[:40]), (None, good[40]), (None, good[41]), (50, good[42]), (50, good[43])]

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
    encoded = corpus_pipeline.encode(spark, spark.createDataFrame(wanted, schema), str(tmp_path))
    assert sorted(map(str, result.collect())) == sorted(map(str, encoded.collect()))

    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = keep(stage(spark, docs, str(tmp_path)), "test")
    assert sorted(map(str, map(tuple, docs.collect()))) == sorted(map(str, wanted))


def test_items_of_a_word_or_two_drop_no_document(spark, tmp_path):
    items = [(1, "common"), (2, "very common"), (3, "a rare benchmark question")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a very common text"), (2, "here is a rare benchmark question")],
                                 "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()] == [1]
