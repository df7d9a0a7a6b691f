"""Personal data, quality rules, benchmark passages and archives on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from plenum.llm import decontamination, pii, quality_rules, warc

TEXTS = "doc_id long, text string, kept string, hits int, digest string"


def test_base_spans_equal_plain_expressions():
    """The fast finders agree with the plain expressions, leftmost and without overlap."""
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for alphabet in ("ab@.-é ", "12.9 ", "a1@.2"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(30))
            found = pii.find_spans(text)
            assert [s[1:3] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)], text
            wanted = [m.span() for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
            assert [s[1:3] for s in found if s[0] == "ip"] == wanted, text


def test_checksums_and_context():
    # Made-up numbers that pass or fail their checksums.
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("4111 1111 1111 1111") == ["card"] and kinds("4111 1111 1111 1112") == []
    assert kinds("DE89 3704 0044 0532 0130 00") == ["iban"] and kinds("DE88 3704 0044 0532 0130 00") == []
    assert kinds("hash " + "0a" * 20) == [] and kinds("token = " + "0a" * 20) == ["secret"]
    assert pii.mask("Mail a@b.org, +1 (017) 555-7713!") == "Mail <EMAIL>, <PHONE>!"


def test_ibans_among_capitals_and_numbers():
    # Example account numbers from the standard's documentation, in sentences made up for the test.
    german, british, norwegian = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947"
    found = lambda text: [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"]
    assert found(f"{german} BIC COBADEFFXXX") == [german]
    assert found(f"{norwegian} 12 345 EUR") == [norwegian]
    assert found(f"{german} {british} {norwegian} {german}") == [german, british, norwegian, german]
    assert found(f"REF AB12 {german.replace(' ', '')} 2024") == [german.replace(" ", "")]
    assert found("DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX") == []
    assert pii.mask(f"{german} BIC COBADEFFXXX") == "<IBAN> BIC COBADEFFXXX"


def test_context_on_both_sides():
    # Made-up numbers and keys.
    key = "0a" * 20
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("SSN 123-45-6789") == kinds("123-45-6789 (SSN)") == ["id_number"]
    assert kinds(f"my API token is {key}") == kinds(f"{key} is my API token") == ["secret"]
    assert pii.mask("123-45-6789 (SSN)") == "<ID_NUMBER> (SSN)"
    far = "." * pii.CONTEXT_CHARS
    assert kinds(f"SSN{far}123-45-6789{far}SSN") == []
    assert kinds(f"123-45-6789{far[3:]} id") == ["id_number"] and kinds(f"123-45-6789{far[3:]} idea") == []


def test_numbers_that_only_look_like_accounts():
    """Random digits behind a country code pass one checksum each, about one in 97; unknown countries never do."""
    rng = random.Random(11)  # made-up numbers
    number = lambda country: f"{country}{rng.randrange(10**20):020d} " + "".join(rng.choice("ABCDEFGH ") for _ in range(12))
    found = lambda country: sum(s[0] == "iban" for _ in range(10_000) for s in pii.find_spans(number(country)))
    assert 50 < found("DE") < 160 and found("QQ") == 0


def test_addresses_with_very_many_zeros():
    text = "0" * 5000 + ".1.1.1"
    assert pii.find_spans(text) == [("ip", 0, len(text), 0.6)] and pii.find_spans("1" + text) == []


def test_cards_and_phones_equal_plain_expressions():
    rng = random.Random(8)
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def passes(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            total += int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
        return total % 10 == 0

    for alphabet in ("0123456789 -", "01+().- 23", "0000000000018 x"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(60))  # made-up numbers
            found = pii.find_spans(text)
            digits = lambda m: re.sub("[^0-9]", "", m[0])
            cards = [m.span() for m in card.finditer(text) if 16 <= len(digits(m)) <= 19 and passes(digits(m))]
            assert [s[1:3] for s in found if s[0] == "card"] == cards, text
            phones = [m.span() for m in phone.finditer(text) if 8 <= len(digits(m)) <= 15]
            assert [s[1:3] for s in found if s[0] == "phone"] == phones, text


def test_personal_data_on_odd_rows(spark):
    frame = spark.createDataFrame([(1, None, "", 0, ""), (2, "é x@y.zz", "", 0, "")], TEXTS)
    rows = pii.span_digests(frame).collect()
    assert [(r.doc_id, r.n_email, r.spans) for r in rows] == [(1, 0, ""), (2, 1, "email:2:8")]
    masked = pii.masked(frame.withColumn("n_chars", F.length("text"))).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars, r.kept) for r in masked] == [(None, None, ""), ("é <EMAIL>", 9, "")]
    assert pii.masked(frame.limit(0)).count() == 0


def test_measures_of_a_text():
    assert quality_rules.measure("a b c\na b c\n\n#x y")[:5] == (7, 10, 1, 1, 6)
    assert quality_rules.measure("") == (0,) * 8


def test_rules_learn_which_to_trust():
    """Two rules that vote at random get no say against three good ones."""
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.7
    flip = lambda share: np.where(rng.random(4000) < share, ~truth, truth).astype(int)
    patterns, at, counts = np.unique(np.stack([flip(x) for x in (0.05, 0.1, 0.15, 0.5, 0.5)], 1), axis=0,
                                     return_inverse=True, return_counts=True)
    kept = quality_rules.posteriors(patterns, counts.astype(float))[at.ravel()] >= 0.5
    assert (kept == truth).mean() > 0.93


def test_quality_rules_on_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(200))
    junk = " ".join(f"w{i}###" for i in range(200))
    texts = [good + str(i) for i in range(80)] + [None, "few words", "a b c " * 99] + [junk] * 8
    rows = [(i, text, "", 0, "") for i, text in enumerate(texts)]
    kept = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, TEXTS)).collect()}
    assert [i for i, k in sorted(kept.items()) if k] == list(range(80)) and len(kept) == 91
    assert quality_rules.judged(spark.createDataFrame([], TEXTS)).count() == 0
    failing = quality_rules.judged(spark.createDataFrame([(1, "few words", "", 0, ""), (2, None, "", 0, "")], TEXTS)).collect()
    assert [(r.kept, r.quality) for r in failing] == [(False, 0.02)] * 2


def test_passages_with_replaced_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(4000)]
    item, short = words[:13], words[50:54]
    changed = [w if i not in (3, 9) else "other" for i, w in enumerate(item)]
    spoiled = [w if i % 3 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words[100:300] + x + words[300:400]) for x in (item, changed, spoiled, short)]
    texts += [None, "", ", ".join(item).upper(), " ".join(item[:6])]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], TEXTS)
    tests = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(docs, tests).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, 7, 200, 13, 13), (1, 7, 200, 13, 11), (3, 8, 200, 4, 4), (6, 7, 0, 13, 13)]
    assert decontamination.contaminated(docs, tests.limit(0)).count() == 0
    assert decontamination.contaminated(docs.limit(0), tests).count() == 0


def test_short_items_with_any_allowed_words_replaced():
    for n in range(1, 15):
        item = [f"w{i}" for i in range(n)]
        passages = decontamination.Passages([(1, " ".join(item))])
        sets = [out for k in range(4) for out in combinations(range(n), k)]
        texts = [" ".join(["a", *("x" if i in out else w for i, w in enumerate(item)), "b"]).encode() for out in sets]
        for out, hits in zip(sets, passages.hits(texts), strict=True):
            if n < 14:  # of a longer item, a passage is enough
                wanted = [(1, n, n - len(out))] if n - len(out) >= 0.8 * n else []
                assert [(h["first_word"], h["n_words"], h["n_same"]) for h in hits] == wanted, (n, out)
            elif len(out) <= 2:
                assert hits, out


def plain_hits(items: list[list[str]], text: list[str]) -> list[tuple]:
    """Passages by trying every item at every place, without those within another one."""
    found = []
    for i, item in enumerate(items):
        size = min(13, len(item))
        for start in range(-len(item), len(text)):
            same = {k: text[k] == item[k - start] for k in range(max(start, 0), min(start + len(item), len(text)))}
            good = [k for k in same if k + size - 1 in same and sum(same[j] for j in range(k, k + size)) >= 0.8 * size]
            if good:
                low, high = good[0], good[-1] + size
                found.append((low, -high, -sum(same[k] for k in range(low, high)), i))
    kept, end = [], 0
    for low, high, same, i in sorted(found):
        if -high > end:
            kept.append((i, low, -high - low, -same))
            end = -high
    return kept


def test_passages_equal_a_plain_search(monkeypatch):
    """Items cut from one source share parts; tiny parts of work give the same result."""
    rng = random.Random(12)
    source = [f"w{rng.randrange(60)}" for _ in range(300)]
    cut = lambda n: source[(a := rng.randrange(300 - n)):a + n]
    change = lambda words: [w if rng.random() > 0.1 else "x" for w in words]
    items = [change(cut(rng.choice((3, 8, 13, 20, 40)))) for _ in range(40)]
    texts = [[*change(cut(30)), "y", *change(cut(30)), *change(rng.choice(items))] for _ in range(60)]
    wanted = [plain_hits(items, t) for t in texts]
    assert sum(map(len, wanted)) > 100
    for part in (decontamination.PART, 7):
        monkeypatch.setattr(decontamination, "PART", part)
        found = decontamination.Passages([*enumerate(map(" ".join, items))]).hits([" ".join(t).encode() for t in texts])
        assert [[tuple(h.values()) for h in hits] for hits in found] == wanted


def test_an_opening_that_many_items_share(spark):
    opening = " ".join(f"opening{i}" for i in range(13))
    items = [(i, f"{opening} " + " ".join(f"w{i}x{j}" for j in range(20))) for i in range(1000)]
    texts = [f"so {opening} and more", f"a b {items[57][1]} c", "clean", None, f"{items[3][1]} {items[4][1]}"]
    docs = spark.createDataFrame([(i, t, "", 0, "") for i, t in enumerate(texts)], TEXTS)
    tests = spark.createDataFrame([*items, (None, "an item without an id")], "item_id long, text string")
    found = decontamination.contaminated(docs, tests)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 57), (4, 3), (4, 4)]
    assert {r.item_id: r.n_texts for r in decontamination.contaminated_items(docs, tests).collect()} == dict.fromkeys(range(1000), 3)
    assert decontamination.contaminated_items(docs.limit(0), tests).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é\r\n\r\nx</p>" * 20
    pages = spark.createDataFrame([(5, "http://a b/", long, 1), (3, None, long, 1), (4, "u", "x", 1), (6, "u", "x", 1),
                                   (7, "u", None, 1), (8, "u", long + "!", 1)], "page_id long, url string, html string, digest int")
    index = warc.write_archives(pages)
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), 4: ("response", None), 6: ("response", None),
        7: ("response", None), 8: ("response", None)}
    assert rows[3].payload.decode() == long and rows[5].payload is None and rows[5].payload_bytes == len(long.encode())
    assert [r.page_id for r in warc.read_records(index.where("page_id = 8")).collect()] == [8]
    assert warc.read_records(warc.write_archives(pages.limit(0))).count() == 0


def test_ranges_are_read_together():
    assert list(warc.read_together([0, 10, 200_000, 200_010], [10, 10, 10, 10])) == [(0, 2), (2, 4)]
