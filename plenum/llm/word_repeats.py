"""Remove word sequences that occurred earlier, found by matching statistics on an FM-index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.fm_index import FMIndex
from plenum.llm.frames import load
from plenum.llm.repeats import WordUnits, n_removed, without_repeats

#: Words of a sequence that counts as repeated.
LEAST_WORDS = 20


def equal_windows(pieces: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows by the index rows that they match: piece, offset, and whether a window differs from the one before."""
    words = [p.split(b" ") for p in pieces]
    number: dict[bytes, int] = {}
    text = np.array([x for ws in words for x in (*(number.setdefault(w, len(number) + 2) for w in ws), 1)])
    sizes = np.array([len(ws) for ws in words])
    begin = np.cumsum(sizes + 1) - sizes - 1
    row, times = FMIndex(text, window).matches(text, begin, begin + sizes)
    at = np.flatnonzero(times)
    at = at[np.argsort(row[at], kind="stable")]
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = row[at[1:]] != row[at[:-1]]
    return piece, at - begin[piece], new


def without_repeated_words(documents: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Texts (words joined by spaces) without the sequences of ``least_words`` that also start earlier."""
    return without_repeats(documents, WordUnits(least_words), equal_windows, id_col, text_col)


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once word sequences that occurred earlier are cut."""
    return without_repeated_words(load(spark, folder, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), n_removed().alias("n_removed"), "kept_sha256")
