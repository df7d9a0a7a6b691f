"""Token files give back what was written, on rows made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plenum.llm import token_files
from plenum.llm.bpe import word_tokenizer_path

TEXTS = "doc_id long, text string, start string, n_ids int"


def expected(rows):
    library, found, start = Tokenizer.from_file(word_tokenizer_path()), [], 0
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        found.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return found


@pytest.mark.parametrize(("length", "file_ids"), [(4, 10**9), (4, 1000), (token_files.SEQUENCE_IDS, 10**9)])
def test_files_round_trip(spark, tmp_path, monkeypatch, length, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    rows = [(None, "no id"), *((i, f"text {i} of some, é " * (i % 7)) for i in range(400)), (400, None), (401, ""),
            (402, "long one " * 30_000), (403, "x")]
    frame = spark.createDataFrame([(*r, "", 0) for r in rows], TEXTS).repartition(5)
    files = token_files.write_token_files(frame, word_tokenizer_path(), f"file://{tmp_path}", length=length)
    found = token_files.read_token_files(files).orderBy("start").collect()
    assert [tuple(r) for r in found] == expected(rows)


def test_sequences_are_found_by_number(spark, tmp_path):
    frame = spark.createDataFrame([(i, f"word{i} " * 900, "", 0) for i in range(9)], TEXTS).coalesce(1)
    path = token_files.write_token_files(frame, word_tokenizer_path(), f"file://{tmp_path}", length=16).first()["path"]
    sequences = token_files.Sequences(*(lambda store, name: (store, f"{name}.sequences"))(*fs.FileSystem.from_uri(path)))
    whole = np.concatenate(list(sequences.ids(0, 5000)))
    for number in (0, 63, 64, 65, 200):
        ids, mask = sequences.sequence(number)
        assert ids.tolist() == whole[16 * number:16 * (number + 1)].tolist() and mask.all() and len(mask) == 16


def test_repeated_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "same", "", 0)] * 3 + [(1, None, "", 0)], TEXTS)
    rows = token_files.read_token_files(token_files.write_token_files(frame, word_tokenizer_path()))
    assert sorted(r.n_tokens for r in rows.collect()) == [1, 2, 2, 2]
    assert rows.agg(F.count_distinct("start")).first()[0] == 4
    empty = token_files.write_token_files(frame.limit(0), word_tokenizer_path())
    assert empty.count() == 0 and token_files.read_token_files(empty).count() == 0
