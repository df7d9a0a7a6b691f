"""Group near-duplicate texts by 64-bit SimHash fingerprints, exactly within a bit distance.

Anchor-point covering: the anchors are the words of the perfect Hamming code
of length 31, which has a word within one bit of every point. Of two
fingerprints at most three bits apart, one half differs in at most one bit. A
half is copied to every anchor within two bits, the covering radius plus that
one bit, so each such pair meets at an anchor and is compared there in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plenum.llm.components import components
from plenum.llm.frames import keep, load, map_texts

SEED = 42
#: Words of a shingle and largest bit distance of near duplicates (the halves argument holds up to three).
SHINGLE_WORDS, MOST_BITS = 3, 3
#: Fingerprints of one anchor that are compared as one block; a larger anchor is split into pairs of blocks.
BLOCK = 1024

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PART = 65_536


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the hashes of all shingles; zero without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(words_each)), strict=False))) or [b" ".join(words)]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), _PART):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[start:start + _PART]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def _flips() -> np.ndarray:
    """For each syndrome of the Hamming code, the bit flips that lead to the anchors within two bits."""
    flips = np.zeros((32, 16), np.int64)  # syndrome 0 is an anchor itself; repeats of it are dropped later
    for s in range(1, 32):
        near = [1 << (s - 1)] + [1 << (a - 1) | 1 << ((a ^ s) - 1) for a in range(1, 32) if a < a ^ s]
        flips[s] = near
    return flips


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint's position beside each of its anchors, for both halves."""
    flips, where, names = _flips(), [], []
    for half in (0, 1):
        point = (fingerprints >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = np.zeros(len(point), np.int64)
        for bit in range(31):
            syndrome ^= (point >> bit & 1) * (bit + 1)
        near = point[:, None] ^ flips[syndrome]
        use = np.ones(near.shape, bool)
        use[syndrome == 0, 1:] = False
        where.append(np.nonzero(use)[0])
        names.append(near[use] | half << 31)
    return np.concatenate(where), np.concatenate(names)


def linked(cells: np.ndarray, fingerprints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one that it reaches within its cell (rows are sorted by cell)."""
    at, step, pairs = np.arange(len(cells)), 1, []
    while True:
        at = at[at < len(cells) - step]
        at = at[cells[at] == cells[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(fingerprints[at] ^ fingerprints[at + step]) <= most_bits]
        pairs.append(np.stack([close, close + step]))
        step += 1
    if not pairs:
        return fingerprints[:0], fingerprints[:0]
    a, b = np.concatenate(pairs, 1)
    root = np.arange(len(cells))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    member = np.flatnonzero(root != np.arange(len(cells)))
    return fingerprints[member], fingerprints[root[member]]


def links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``most_bits`` of each other."""
    if most_bits > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} bits")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            where, names = anchors(values.view(np.uint64))
            yield pd.DataFrame({"anchor": names, "fingerprint": values[where]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, batch[["cell", "fingerprint"]].to_numpy().T], 1)
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0  # the last cell may go on
            rest = rows[:, cut:]
            yield found(rows[:, :cut])
        yield found(rest)

    def found(rows: np.ndarray) -> pd.DataFrame:
        a, b = linked(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), most_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    near = fingerprints.select("fingerprint").mapInPandas(spread, "anchor long, fingerprint long")
    sizes = near.groupBy("anchor").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own, other = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = near.join(sizes.hint("merge"), "anchor").withColumn("blocks", blocks).select("anchor", "fingerprint", own.alias("own"),
                                                                          other.alias("other"))
    cell = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    cells = cells.select(cell.alias("cell"), "fingerprint")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of each text.

    Texts whose fingerprints differ in at most ``most_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to. Texts without
    words, nulls included, share fingerprint zero. Repeated rows stay. All
    joins are merge joins: a broadcast table would pass through the driver.
    """
    def make():
        return lambda texts: {"fingerprint": np.array([fingerprint(t, shingle_words) for t in texts],
                                                      np.uint64).view(np.int64)}

    marked = keep(map_texts(documents, make, "fingerprint long", id_col, text_col, binary=True), "fingerprints")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    groups = distinct.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents; each group's smallest doc_id names it."""
    return near_duplicates(load(spark, folder, "documents"))
