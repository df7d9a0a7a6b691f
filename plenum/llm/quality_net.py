"""Score texts by a small convolutional network over their bytes.

Filters run over overlapping chunks that cover the whole text. Each filter's
strongest answer per chunk is averaged over the chunks, and a logistic unit
combines the averages into the probability that the text is good.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import load, map_texts

#: Bytes that a filter sees, number of filters, and places per chunk (chunks overlap by WIDTH - 1 bytes).
WIDTH, FILTERS, CHUNK = 4, 12, 128
#: Labelled rows to learn from at most, and bytes of such a row's text at most. Scoring has no such bounds.
MOST_ROWS, MOST_BYTES = 3000, 20_000
LEAST_SCORE = 0.3


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts as rows of bytes, and the first chunk of each text; zeros fill up the ends."""
    counts = [max(1, -(-(len(t) - WIDTH + 1) // CHUNK)) for t in texts]
    data = np.frombuffer(b"".join(t.ljust(n * CHUNK + WIDTH - 1, b"\0") for t, n in zip(texts, counts, strict=True)), np.uint8)
    first = np.cumsum([0, *counts[:-1]])
    text = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(text)) * CHUNK + text * (WIDTH - 1)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK + WIDTH - 1)[starts], first


class Network:
    """Filters as one weight per position, byte and filter; then a weight per filter and a bias."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's answer at each place of each chunk."""
        total = self.filters[0][rows[:, :CHUNK]]
        for i in range(1, WIDTH):
            total += self.filters[i][rows[:, i:i + CHUNK]]
        return total

    def combine(self, strongest: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of chunks, mean answers and probability of each text."""
        counts = np.diff([*first, len(strongest)])
        means = np.add.reduceat(np.maximum(strongest, 0), first) / counts[:, None]
        return counts, means, 1 / (1 + np.exp(-np.clip(means @ self.weights + self.bias, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        rows, first = chunks(texts)
        strongest = np.concatenate([self.answers(rows[i:i + 128]).max(1) for i in range(0, len(rows), 128)])
        return self.combine(strongest, first)[2].astype(float)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 24, rate: float = 0.01,
            seed: int = 7) -> Network:
        """Learn from labelled texts by Adam. A maximum passes its gradient to the place that it came from."""
        rng = np.random.default_rng(seed)
        parts = [self.filters, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                rows, first = chunks([texts[i] for i in chosen])
                answers = self.answers(rows)
                place = answers.argmax(1)
                strongest = np.take_along_axis(answers, place[:, None], 1)[:, 0]
                counts, means, found = self.combine(strongest, first)
                error = (found - labels[chosen]) / len(chosen)
                back = np.repeat(error / counts, counts)[:, None] * self.weights * (strongest > 0)
                slope = np.zeros_like(self.filters)
                for i in range(WIDTH):
                    seen = np.take_along_axis(rows, place + i, 1)
                    np.add.at(slope[i], (seen, np.arange(FILTERS)), back)
                step += 1
                for part, (m, v), g in zip(parts, moments, (slope, error @ means, error.sum(keepdims=True)), strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    part -= rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept from learning, to measure accuracy on: a fifth of the ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame) -> Network:
    """Fit a network on a bounded sample of labelled documents that are not held out."""
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_ROWS))
    rows = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).where(
        F.octet_length("text") <= MOST_BYTES).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return Network().fit([bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows], np.float32))


def scored(documents: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of each text; nulls count as empty and repeated rows score alike."""
    def make():
        return lambda texts: {"score": network.score(texts)}

    return map_texts(documents, make, "score double", id_col, text_col, binary=True)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a network that learns from the labelled ones."""
    documents = load(spark, folder, "documents")
    network = learn(documents, load(spark, folder, "labels"))
    return scored(documents, network).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
