"""Keep or reject texts by rules that vote, weighted by how far each can be trusted.

Each rule votes for or against a text or abstains. Expectation-maximisation
over all texts estimates how accurate each rule is, and a text stays if it is
probably good given its votes. Two plain limits reject a text in any case;
such texts take no part in the estimate, as they would drown subtler faults.
"""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import keep, load, map_texts

#: Least words of a text and largest share of its words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

_SPACE, _SYMBOLS = " \t\n\v\f\r", b"#*$%&|<>"
_UPPER, _LETTERS = string.ascii_uppercase.encode(), string.ascii_letters.encode()

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_upper long, n_letters long")


def measure(text: str) -> tuple[int, ...]:
    """The measures of one text, in the order of ``FIELDS``. Words stand between ASCII white space."""
    data = text.encode()
    words = data.split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        marks = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                marks[i:i + 3] = b"\1\1\1"
        repeated = sum(marks)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, _SPACE)), len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            len(data) - len(data.translate(None, _UPPER)), len(data) - len(data.translate(None, _LETTERS)))


def measures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the measures of each text."""
    names = [f.split()[0] for f in FIELDS.split(", ")]

    def run(texts: list[str]) -> dict:
        found = np.array([measure(t) for t in texts], np.int64).reshape(-1, len(names))
        return dict(zip(names, found.T, strict=True))

    return map_texts(documents, lambda: run, FIELDS, id_col, text_col)


def votes() -> dict[str, Column]:
    """One column per rule: 1 for a good text, 0 for a bad one, -1 if the rule abstains."""
    def rule(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), -1).when(bad, 0).when(good, 1).otherwise(-1)

    def low(top: str, of: str, good: float, bad: float) -> Column:
        share = F.try_divide(F.col(top), F.col(of))
        return rule(share, share <= good, share > bad)

    length = F.try_divide("word_chars", "n_words")
    return {
        "length": rule(F.col("n_words"), F.col("n_words") >= 2 * LEAST_WORDS, F.col("n_words") < LEAST_WORDS),
        "word_length": rule(length, length.between(3.5, 8), ~length.between(2.5, 12)),
        "symbols": low("n_symbols", "n_words", 0.05, 0.3),
        "repeated_lines": low("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_words": low("n_repeat_words", "n_words", 0.1, 0.3),
        "capitals": low("n_upper", "n_letters", 0.2, 0.5),
    }


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each pattern of votes is good.

    Starts from the view that a vote against a text is rarely wrong. Rules are
    taken to err independently, and none to favour bad texts over good ones,
    which keeps the two classes apart. Without any text to learn from, that view stands.
    """
    good, bad = patterns == 1, patterns == 0
    quality = np.where(bad.any(1), 0.02, 0.98)
    if not counts.any():
        return quality
    # Votes on good texts, then on bad ones, that count as seen before: a tenth of the texts, one in a hundred wrong.
    prior_votes = np.array([[[0.099 * counts.sum()], [0.05]], [[0.001 * counts.sum()], [0.05]]])
    for _ in range(rounds):
        weight = np.stack([counts * quality, counts * (1 - quality)])
        prior = np.clip(weight[0].sum() / max(counts.sum(), 1), 0.01, 0.99)
        for_good, for_bad = weight @ good + prior_votes[0], weight @ bad + prior_votes[1]  # by class and rule
        yes = for_good / (for_good + for_bad)
        yes = np.clip(yes, 0.001, 0.999)
        yes[1] = np.minimum(yes[1], yes[0])
        odds = np.log(prior / (1 - prior)) + good @ np.log(yes[0] / yes[1]) + bad @ np.log((1 - yes[0]) / (1 - yes[1]))
        new = 1 / (1 + np.exp(-odds))
        if np.abs(new - quality).max(initial=0) < 1e-6:
            return new
        quality = new
    return quality


def judged(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The measures of each text, ``base_failed``, ``quality`` (probability to be good) and ``kept``.

    Only the counts of vote patterns reach the driver: 3 to the power of the
    number of rules at most, however many texts there are. A null or empty
    text has no words and fails; repeated rows are judged alike.
    """
    rules = votes()
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = keep(measures(documents, id_col, text_col).withColumns(
        {"votes_": F.array(*rules.values()), "base_failed": failed}), "measures")
    found = measured.groupBy("votes_").agg(F.count_if(~F.col("base_failed")).alias("n")).orderBy("votes_").collect()
    patterns = np.array([r["votes_"] for r in found]).reshape(-1, len(rules))
    quality = posteriors(patterns, np.array([r["n"] for r in found], float))
    table = measured.sparkSession.createDataFrame(
        [(r["votes_"], float(q)) for r, q in zip(found, quality, strict=True)], "votes_ array<int>, quality double")
    return (measured.join(F.broadcast(table), "votes_").drop("votes_")
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document, with the measures behind it."""
    return judged(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
