"""Remove long byte strings that occur in an earlier document, found by a suffix array."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import load
from plenum.llm.lyndon import suffix_order
from plenum.llm.repeats import ByteUnits, gram_hashes, n_removed, without_repeats

#: Bytes of a string that counts as repeated.
LEAST_BYTES = 50


def repeated_stretches(data: np.ndarray, whole: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``data`` whose ``whole`` windows may have an equal, by their hashes."""
    _, number, times = np.unique(gram_hashes(data.astype(np.uint64) + np.uint64(1), window),
                                 return_inverse=True, return_counts=True)
    at = np.flatnonzero((times[number] > 1) & whole[:len(number)])
    depth = np.zeros(len(data) + 2, np.int64)
    depth[at + 1] += 1
    depth[at + window + 1] -= 1
    inside = np.cumsum(depth) > 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def equal_windows(pieces: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows in the order of a suffix array: piece, offset, and whether a window differs from the one before.

    Stretches in which no window's hash repeats hold no equal windows and are left out of the array.
    """
    joined = b"\n".join([*pieces, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes + 1) - sizes - 1
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    starts, ends = repeated_stretches(data, np.arange(len(data)) + window <= (begin + sizes)[piece], window)
    parts = ends - starts + 1  # with the byte behind each, which parts it from the next
    place = np.arange(parts.sum()) + np.repeat(starts - np.cumsum(parts) + parts, parts)
    order = suffix_order(data[place].tobytes())
    at = place[order]
    at = at[at + window <= np.repeat(ends, parts)[order]]
    same = np.arange(1, len(at))
    for i in range(window):
        same = same[data[at[same] + i] == data[at[same - 1] + i]]
    new = np.ones(len(at), bool)
    new[same] = False
    return piece[at], at - begin[piece[at]], new


def without_repeated_bytes(documents: DataFrame, least_bytes: int = LEAST_BYTES, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Texts without the strings of ``least_bytes`` that also start in a text with a smaller id."""
    return without_repeats(documents, ByteUnits(least_bytes), equal_windows, id_col, text_col)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once strings that an earlier one holds are cut."""
    return without_repeated_bytes(load(spark, folder, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), n_removed().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
