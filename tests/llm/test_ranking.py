"""Ranked texts equal a plain computation of every score, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from plenum.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = "doc_id long, text string, score string, term int"


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(texts, items, most=50):
    """(item, rank, id, score) of the best texts, every score computed in full."""
    lists = [(i, plain_terms(t)) for i, t in texts]
    n_texts, n_words = sum(1 for _, x in lists if x), sum(len(x) for _, x in lists)
    found = []
    for item, text in items:
        scores = []
        for i, words in lists:
            score = 0
            for term in set(plain_terms(text)) & set(words):
                held = sum(1 for _, x in lists if term in x)
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held + 1)))
                times, length = words.count(term), 100 - 50 + 50 * len(words) * n_texts // n_words
                score += weight * (1_000_000_000 * times // (1000 * times + 20 * length))
            scores.append((-score, i is not None, i or 0, i))
        best = sorted(s for s in scores if s[0])[:most]
        found += [(item, n + 1, s[3], -s[0]) for n, s in enumerate(best)]
    return sorted(found, key=str)


def test_terms():
    for text in ("a-B c_D ÄÖ\x85x 12.5\t\n", "İI ẞ é́e", "", None, "---", "\x7f@`{[/:x"):
        assert [t.decode() for t in ranking.terms(text)] == plain_terms(text)


@pytest.mark.parametrize(("entries", "most"), [(50, 5), (300, 50), (10**9, 3)])
def test_ranks_equal_full_scores(spark, monkeypatch, entries, most):
    monkeypatch.setattr(ranking, "SHARD_ENTRIES", entries)
    rng = random.Random(entries)
    words = [f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(9000)]
    texts = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(300)]
    texts += [(1000 - i, "w7 w8 w9 W7") for i in range(40)]  # ties
    texts += [(None, "w7 w8 w9 w7"), (None, "w7"), (5, "w7 w7"), (5, "w7 w7"), (6, None), (7, ""), (8, " . "), (9, "w3 w4 " * 4000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(50, "w7, w8"), (51, None), (52, "unknown"), (53, "")]
    docs = spark.createDataFrame([(*t, "", 0) for t in texts], TEXTS).repartition(3)
    found = ranking.ranked_texts(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"), most).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(texts, items, most)


def test_blocks_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 12)
    texts = [(i, f"alpha w{i} beta w{i % 3}") for i in range(30)]
    items = [(str(i), f"w{i} beta") for i in range(8)]
    docs = spark.createDataFrame([(*t, "", 0) for t in texts], TEXTS)
    queries = spark.createDataFrame(items, "item_id string, text string")
    assert sorted((tuple(r) for r in ranking.ranked_texts(docs, queries).collect()), key=str) == expected(texts, items)
    assert ranking.ranked_texts(docs.limit(0), queries).count() == ranking.ranked_texts(docs, queries.limit(0)).count() == 0


def test_search_stops_before_the_end_of_long_lists():
    """One text leads so clearly that the rest of a long list is never read."""
    n = 10_000
    text, term = np.append(np.arange(n), 7), np.append(np.zeros(n, np.int64), 1)
    impact = np.append(np.full(n, 1), 10**6)
    impact[7] = 1000
    shard = ranking.Shard(text, term, impact, np.arange(n), 2)
    shard.fall.flags.writeable = False
    shard.text[1:n] = n  # reading on would fail
    best, scores = shard.best([0, 1], 1, 1)
    assert best.tolist() == [7] and scores.tolist() == [1_001_000]
