"""Guessed parties against a version that learns anew for each account."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plenum.operators.party_guess import SMOOTHING, guess_party
from plenum.plans import tweets as T

SCHEMA = "user_id long, party string, text string, hashtags array<string>"


def learnt_anew(rows: list[tuple]) -> dict:
    """For each account: count the terms of all other accounts, then score each party that shares a term."""
    users = sorted({r[0] for r in rows})
    party, terms = {}, {}
    for u in users:
        votes = Counter(r[1] for r in rows if r[0] == u)
        party[u] = min(votes, key=lambda p: (-votes[p], p))
        terms[u] = {"tag": Counter(t.lower() for r in rows if r[0] == u for t in r[3] or [] if t is not None),
                    "word": Counter(w.lower() for r in rows if r[0] == u for w in (r[2] or "").split() if w[0] not in "@#")}
    guesses = {}
    for u in users:
        others, scores = [v for v in users if v != u], {}
        for p in {party[v] for v in others}:
            score, shares = 0.0, False
            for kind, own in terms[u].items():
                seen = set().union(*[terms[v][kind] for v in others])
                counts = sum((terms[v][kind] for v in others if party[v] == p), Counter())
                known = {t: x for t, x in own.items() if t in seen}
                shares = shares or any(counts[t] for t in known)
                below = counts.total() + SMOOTHING * len(seen)
                if known:
                    score += sum(x * math.log((counts[t] + SMOOTHING) / below) for t, x in known.items()) / sum(known.values())
            if shares:
                scores[p] = score
        sizes = Counter(party[v] for v in others)
        guesses[u] = min(scores, key=lambda p: (-scores[p], p)) if scores else min(sizes, key=lambda p: (-sizes[p], p), default=None)
    return {u: (party[u], guesses[u]) for u in users}


def found(spark, rows, folder) -> dict:
    result = guess_party(spark.createDataFrame(rows, SCHEMA), str(folder)).collect()
    assert len(result) == len({r["user_id"] for r in result})
    return {r["user_id"]: (r["party"], r["guess"]) for r in result}


def made_up_rows(seed: int) -> list[tuple]:
    """Random tweets, each party with words and tags that it prefers; some accounts have no text of their own kind."""
    rng, rows = random.Random(seed), []
    for user in range(25):
        own = rng.choice("ABC")
        for _ in range(rng.randrange(1, 6)):
            pick = lambda own=own: rng.choice(own.lower() * 2 + "abcxyz") * rng.randrange(1, 3)
            text = " ".join([pick() for _ in range(rng.randrange(6))] + ["@someone", "#tag"])
            rows.append((user, own if rng.random() < 0.8 else rng.choice("ABC"), text, [pick().upper() for _ in range(rng.randrange(3))]))
    return [*rows, (100, "B", None, None), (101, "D", "", [None]), (102, "A", "nobodyelse", ["onlymine"]), *rows[:5]]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_learning_anew_for_each_account(spark, tmp_path, seed):
    rows = made_up_rows(seed)
    assert found(spark, rows, tmp_path / "a") == learnt_anew(rows)


def test_own_party_does_not_change_the_guess(spark, tmp_path):
    rows = made_up_rows(3)
    other = [(u, "C" if u == 7 else p, text, tags) for u, p, text, tags in rows]
    before, after = found(spark, rows, tmp_path / "a"), found(spark, other, tmp_path / "b")
    assert before[7][1] == after[7][1] and after[7][0] == "C"


def test_few_or_no_other_accounts(spark, tmp_path):
    assert found(spark, [], tmp_path / "none") == {}
    assert found(spark, [(1, "A", "x", ["t"])], tmp_path / "one") == {1: ("A", None)}
    assert found(spark, [(1, "A", "x", ["t"]), (2, "B", "y", [])], tmp_path / "two") == {1: ("A", "B"), 2: ("B", "A")}


def test_most_accounts_with_tags_are_told_by_them(spark, sf001):
    """Of the accounts whose tweets hold ten or more tags, most sound like their own party."""
    newest = T.newest_tweets(spark, sf001, "tags_per_account")
    tagged = newest.groupBy("user_id").agg(F.sum(F.size("hashtags")).alias("n")).where("n >= 10")
    rows = T.guess_party(spark, sf001).join(tagged, "user_id", "left_semi").collect()
    assert len(rows) >= 30 and sum(r["party"] == r["guess"] for r in rows) >= 0.8 * len(rows)
