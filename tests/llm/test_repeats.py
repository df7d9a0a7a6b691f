"""Repeated passages against a plain search of all windows, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from plenum.llm import byte_repeats, repeats, word_repeats
from plenum.llm.lyndon import suffix_array


def plain(rows: list[tuple], window: int, words: bool) -> list[tuple]:
    """Id, units, removed units and what is left of each text, by looking at every window."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    texts = [(i, t.split() if words else [t[k:k + 1] for k in range(len(t))]) for i, t in texts]
    first: dict[tuple, tuple] = {}
    for i, units in texts:
        for k in range(len(units) - window + 1):
            place = (i, k) if words else (i,)
            key = tuple(units[k:k + window])
            first[key] = min(first.get(key, place), place)
    found = []
    for i, units in texts:
        gone = set()
        for k in range(len(units) - window + 1):
            if first[tuple(units[k:k + window])] < ((i, k) if words else (i,)):
                gone.update(range(k, k + window))
        left = (b" " if words else b"").join(u for k, u in enumerate(units) if k not in gone)
        found.append((i, len(units), len(gone), left))
    return sorted(found)


def corpus(seed: int) -> list[tuple]:
    """Texts with shared passages, copies, repeats within a text, long runs of one letter, nulls and repeated ids."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 40)))
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    texts += texts[:20] + [None, "", "z" * 300, "y" + "z" * 200, "z " * 90]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, rows[0], rows[1]]


@pytest.mark.parametrize("most_key_bytes", [repeats.MOST_KEY_BYTES, 500])
@pytest.mark.parametrize("words", [False, True])
def test_every_repeated_window_goes(spark, monkeypatch, words, most_key_bytes):
    monkeypatch.setattr(repeats, "CHUNK_TEXTS", 40)
    monkeypatch.setattr(repeats, "MOST_KEY_BYTES", most_key_bytes)
    rows = corpus(words + most_key_bytes)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    found = (word_repeats.without_repeated_words if words else byte_repeats.without_repeated_bytes)(frame).collect()
    texts = dict(rows)
    whole = lambda i: b" ".join((texts[i] or "").encode().split()) if words else (texts[i] or "").encode()
    result = sorted((r.doc_id, r.n_units, sum(s.end - s.start for s in r.removed),
                     whole(r.doc_id) if r.kept_text is None else bytes(r.kept_text)) for r in found)
    assert result == plain(rows, 20 if words else 50, words)


def test_odd_tables(spark):
    frame = spark.createDataFrame([(None, "a" * 60), (1, "a" * 60), (2, None)], "doc_id long, text string")
    found = {r.doc_id: (r.n_units, len(r.removed)) for r in byte_repeats.without_repeated_bytes(frame).collect()}
    assert found == {None: (60, 0), 1: (60, 1), 2: (0, 0)}
    assert word_repeats.without_repeated_words(frame.limit(0)).count() == 0


def test_suffix_array():
    rng = random.Random(4)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_texts_without_an_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_TEXTS", 20)
    texts = spark.createDataFrame([(-1, f"text {i}".encode()) for i in range(200)], "doc long, text binary")
    chunks = Counter(r.row >> 24 for r in repeats.text_pieces(texts, repeats.ByteUnits(50)).collect())
    assert chunks.total() == 200 and max(chunks.values()) < 60


def test_copies_meet_their_first_one_only(spark):
    """Each distinct piece has one row to meet, however many copies and excerpts of it there are."""
    rng = random.Random(2)
    passage = bytes(rng.choice(b"abcdefgh") for _ in range(400))
    texts = [passage[rng.randrange(100):][:rng.randrange(60, 300)] for _ in range(200)]
    rows = [(bytes([i]), 1, text, i % 2 == 0, i, 0, 0) for i, text in enumerate(texts)]
    pieces = spark.createDataFrame(rows, "id binary, key long, text binary, once boolean, doc long, unit long, shift long")
    found = repeats.first_copies(pieces, repeats.ByteUnits(50), byte_repeats.equal_windows).collect()
    assert len(found) == len({r.id for r in found}) <= 200 and all(len(r.cuts) <= 2 for r in found)


def test_large_keys_are_split_into_few_parts(spark, monkeypatch):
    """Texts made up for the test share one passage between random letters, so all their pieces get one key."""
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage, indexed, first_copies = letters(100), [], repeats.first_copies

    def counted(pieces, *args):
        indexed.append(pieces.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0])
        return first_copies(pieces, *args)

    monkeypatch.setattr(repeats, "first_copies", counted)
    monkeypatch.setattr(repeats, "MOST_KEY_BYTES", 10_000)
    texts = spark.createDataFrame([(i, letters(60) + passage + letters(60)) for i in range(200)], "doc_id long, text string")
    found = byte_repeats.without_repeated_bytes(texts).collect()
    assert all(sum(s.end - s.start for s in r.removed) >= 100 * (r.doc_id > 0) for r in found)
    assert sum(indexed) < 4 * 200 * (len(passage) + 44)  # the pieces reach 22 letters beyond the passage on either side
