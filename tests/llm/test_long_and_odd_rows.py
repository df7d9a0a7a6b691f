"""Very long texts, repeated rows, missing values and clashing columns, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from plenum.llm import byte_repeats, decontamination, quality_net, quality_rules, simhash, warc, word_repeats


@pytest.fixture(scope="module")
def long_texts(spark):
    """A text of about two megabytes, one with a passage of it, and one with a changed word."""
    rng = random.Random(21)
    words = [f"{rng.randrange(10**6):06d}" for _ in range(300_000)]
    texts = {1: words, 2: ["before", *words[200_000:200_050], "after"], 3: [*words[:150_000], "changed", *words[150_001:]]}
    frame = spark.createDataFrame([(i, " ".join(ws)) for i, ws in texts.items()], "doc_id long, text string")
    return frame, texts


def test_groups_and_measures_of_long_texts(long_texts):
    frame, texts = long_texts
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect()} == {1: 1, 2: 2, 3: 1}
    found = {r.doc_id: (r.n_words, r.word_chars) for r in quality_rules.measures(frame).collect()}
    assert found == {i: (len(ws), sum(map(len, ws))) for i, ws in texts.items()}


def test_repeats_in_long_texts(long_texts):
    frame, texts = long_texts
    removed = lambda rows: {r.doc_id: [(s.start, s.end) for s in r.removed] for r in rows.collect()}
    n = len(texts[3])
    assert removed(word_repeats.without_repeated_words(frame)) == {1: [], 2: [(1, 51)], 3: [(0, 150_000), (150_001, n)]}
    found = removed(byte_repeats.without_repeated_bytes(frame))
    assert found[1] == [] and found[2] == [(6, 6 + 50 * 7 + 1)]
    assert found[3] == [(0, 150_000 * 7), (150_000 * 7 + 7, n * 7)]


def test_passage_in_a_long_text(spark, long_texts):
    frame, texts = long_texts
    items = spark.createDataFrame([(5, " ".join(texts[1][200_010:200_040])), (6, " ".join(texts[1][:100_000]))],
                                  "item_id long, text string")
    found = decontamination.contaminated(frame, items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in found) == [
        (1, 5, 200_010, 30), (1, 6, 0, 100_000), (2, 5, 11, 30), (3, 5, 200_010, 30), (3, 6, 0, 100_000)]


def test_measures_equal_plain_definitions():
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b", "é", "#", "|", "A", " ", " ", "\n", "\t", " "]) for _ in range(rng.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if times[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_rules.measure(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                   len(lines) - len(set(lines)), len(repeated)), text


def test_classifier_on_odd_rows(spark):
    texts = ["clean words stand here " * 9, "@@ ## !! ~~ " * 20]
    rows = [(i, texts[i % 2], 9.0, "x") for i in range(300)] + [(300, None, 9.0, "x"), (301, "", 9.0, "x"), (None, texts[0], 9.0, "x")]
    docs = spark.createDataFrame([*rows, rows[0], rows[0]], "doc_id long, text string, score double, quality string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(300, None), (None, 1), (999, 0), (0, 1)],
                                   "doc_id long, quality int")
    network = quality_net.learn(docs, labels)
    found = quality_net.scored(docs, network).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert scores[0] == scores[None] > 0.9 and scores[1] < 0.1 and scores[300] == scores[301]
    assert quality_net.scored(docs.limit(0), network).count() == 0
    unlearned = quality_net.learn(docs, labels.limit(0))  # without labels, scores carry no meaning but are defined
    assert all(0 <= r.score <= 1 for r in quality_net.scored(docs, unlearned).collect())


def test_archives_equal_a_plain_listing(spark):
    rng = random.Random(4)
    bodies = [None, "", "short", "é" * 49, "é" * 50, "<p>page</p>" * 30, "x" * 3_000_000]
    rows = [(rng.randrange(60), f"http://site/{i}", rng.choice(bodies[:-1])) for i in range(150)]
    rows += [rows[0], rows[1], (70, None, bodies[-1]), (71, "", bodies[-1])]
    first: dict[bytes, int] = {}
    for page, _, html in rows:
        data = (html or "").encode()
        first[data] = min(first.get(data, page), page)
    wanted = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[data] != page
        wanted.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                       first[data] if again else -1))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_records(warc.write_archives(pages)).collect()
    result = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, -1 if r.refers_to is None else r.refers_to)
              for r in found]
    assert sorted(result) == sorted(wanted)
