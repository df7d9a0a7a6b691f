"""Find and remove passages that occur earlier in a corpus: the steps that all such jobs share.

1. Every window of fixed length (bytes or words) picks the smallest hash among
   the short grams inside it, so equal windows pick the same gram.
2. Grams of all texts are counted in packed blocks. Windows whose gram occurs
   once are unique and need no further work.
3. The other windows form pieces of text. Pieces that can share a window get
   the same key, equal pieces collapse to one, and an index over the pieces of
   a key finds which windows are equal and where each occurred first. Where too
   many share a key, their parts go through this step as pieces of their own.
4. Windows that occurred earlier are cut from their texts.

Texts, grams and pieces are spread by hash, so a passage that a third of all
texts share costs one entry per chunk of texts, not one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.llm.frames import keep, slices
from plenum.llm.words import PLAIN, mix, word_hashes

#: Bytes and texts of a chunk, about, and bytes of text that are hashed at once.
CHUNK_BYTES, CHUNK_TEXTS, SLICE_BYTES = 3_000_000, 50_000, 250_000
#: Bytes of distinct pieces under one key from which they are split by further grams, so that an index holds them.
MOST_KEY_BYTES = 3_000_000
#: Largest number of further grams of one such split. Parts are split by one first, then by twice as many while they are too large.
FURTHER_GRAMS = 4

SPANS = "array<struct<start: long, end: long>>"

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def outside(units: bytes | list, spans: list[tuple[int, int]]) -> list:
    """The parts of a sequence outside sorted, disjoint spans."""
    edges = [0, *(x for span in spans for x in span), len(units)]
    return [units[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]


class ByteUnits:
    """Windows of bytes. A window is cut if it also starts in a text with a smaller id.

    ``gram`` is the units of a gram, ``every`` a bit mask that
    sets how often pieces are split, ``most_windows`` their largest size.
    About ``block_bytes`` of pieces are indexed at once.
    """

    gram, every, most_windows, block_bytes, same_text = 28, 63, 4096, 100_000, False

    def __init__(self, window: int):
        self.window = window

    @staticmethod
    def clean(text: bytes) -> bytes:
        return text

    @staticmethod
    def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Symbol of each unit of the joined texts, first and last byte of each, and the first unit of each text."""
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        at = np.arange(len(data) + 1)
        return data.astype(np.uint64) + np.uint64(1), at[:-1], at[1:], np.cumsum([0, *(len(t) + 1 for t in texts)])

    @staticmethod
    def count(text: bytes) -> int:
        return len(text)

    @staticmethod
    def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        """``text`` without the units of sorted, disjoint ``spans``."""
        return b"".join(outside(text, spans))


class WordUnits:
    """Windows of words between ASCII white space. A window is cut if it also starts earlier, in the same text too."""

    gram, every, most_windows, block_bytes, same_text = 8, 7, 64, 500_000, True

    def __init__(self, window: int):
        self.window = window

    @staticmethod
    def clean(text: bytes) -> bytes:
        return b" ".join(text.split())

    @staticmethod
    def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found = word_hashes(texts, PLAIN)
        return found.hashes, found.starts, found.ends, found.first

    @staticmethod
    def count(text: bytes) -> int:
        return text.count(b" ") + 1 if text else 0

    @staticmethod
    def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
        words = text.split(b" ") if text else []
        return b" ".join(w for part in outside(words, spans) for w in part)


def gram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the next ``gram`` symbols from each place on."""
    hashes, size = mix(symbols * np.uint64(0x9E3779B97F4A7C15)), 1
    while 2 * size <= gram:
        hashes = hashes[:-size] * np.uint64(0xA0761D6478BD642F + 2 * size) + hashes[size:]
        size *= 2
    if rest := gram - size:  # two overlapping halves
        hashes = mix(hashes[:-rest]) + hashes[rest:]
    return mix(hashes)


def picked_grams(symbols: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest gram hash inside each window of ``symbols``, and the hash of each window's first gram."""
    if len(symbols) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    single = gram_hashes(symbols, gram)
    least = least_of_next(single, window - gram + 1)
    return least, single[:len(least)]


def least_of_next(hashes: np.ndarray, places: int) -> np.ndarray:
    """Smallest of the next ``places`` hashes from each place on."""
    size = 1
    while 2 * size <= places:
        hashes = np.minimum(hashes[:-size], hashes[size:])
        size *= 2
    rest = places - size
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


class Windows:
    """The windows of a slice of texts and runs of neighbouring windows that picked the same gram."""

    def __init__(self, texts: list[bytes], units):
        symbols, self.starts, self.ends, self.first = units.symbols(texts)
        grams, leading = picked_grams(symbols, units.gram, units.window)
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))[:len(grams)]
        gap = int(not units.same_text)  # joined bytes hold one line end after each text
        whole = np.arange(len(grams)) + units.window <= self.first[text + 1] - gap
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])
        if units.same_text:  # the same gram again, from a later place: a repeat inside the text
            new[1:] |= leading[:-1] == grams[1:]
        run = np.flatnonzero(new)
        last = np.append(run[1:], len(grams))[whole[run]]
        self.run, self.last = run[whole[run]], last
        self.text = text[self.run]
        self.grams = mix(grams[self.run] * np.uint64(0xE7037ED1A0B428DB)) >> np.uint64(16)  # even over 48 bits


def _pack(values: np.ndarray) -> bytes:
    """48-bit values as bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    values = np.zeros((len(data) // 6, 8), np.uint8)
    values[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return values.view("<u8").ravel()


def _first_of_groups(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def _texts(chunk: pd.DataFrame, units) -> tuple[pd.DataFrame, list[bytes], Iterator[slice]]:
    chunk = chunk.sort_values(["doc", "text"], ignore_index=True)
    texts = [units.clean(t) for t in chunk["text"]]
    return chunk, texts, slices(texts, SLICE_BYTES)


def text_pieces(documents: DataFrame, units) -> DataFrame:
    """One row per text: ``row``, ``doc``, ``n_units``, ``digest``, ``text`` and ``pieces``.

    ``pieces`` lists unit, byte, sizes in bytes and units, and key of each stretch of
    text whose windows may occur elsewhere. Texts without any keep no ``text``.
    """
    n_texts, n_bytes = documents.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chunks = max(1, -(-n_texts // CHUNK_TEXTS), -(-n_bytes // CHUNK_BYTES))
    width = -(-(1 << 48) // chunks)
    # By the text too: many texts may lack an id or share one.
    documents = documents.withColumn("chunk", F.pmod(F.xxhash64("doc", "text"), F.lit(chunks)))

    def grams(chunk: pd.DataFrame) -> pd.DataFrame:
        rows, texts, parts = _texts(chunk, units)
        found = [np.zeros((2, 0), np.uint64)]
        for part in parts:
            windows = Windows(texts[part], units)
            found.append(np.stack([windows.grams, (windows.text + part.start).astype(np.uint64)]))
        gram, text = np.concatenate(found, 1)
        order = np.argsort(gram, kind="stable")
        gram, text = gram[order], text[order]
        at = _first_of_groups(gram)
        # A route is a hash of one text that holds the gram; its last bit says that there are several places.
        route = mix(text + np.uint64(int(rows["chunk"].iloc[0]) << 20)) >> np.uint64(32) & ~np.uint64(1)
        repeated = np.diff(np.append(at, len(gram))) > 1
        if len(at) and not units.same_text:
            repeated = np.minimum.reduceat(text, at) != np.maximum.reduceat(text, at)
        gram, route = gram[at], (np.minimum.reduceat(route, at) if len(at) else route) | repeated.astype(np.uint64)
        bucket = (gram // np.uint64(width)).astype(np.int64)
        starts = _first_of_groups(bucket)
        spans = list(zip(starts, np.append(starts[1:], len(gram)), strict=False))
        return pd.DataFrame({"bucket": bucket[starts], "chunk": rows["chunk"].iloc[0],
                             "grams": [_pack(gram[a:b]) for a, b in spans],
                             "routes": [route[a:b].astype("<u4").tobytes() for a, b in spans]})

    def repeated_grams(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(g) for g in bucket["grams"]]
        gram, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        route = np.frombuffer(b"".join(bucket["routes"]), "<u4")
        order = np.argsort(gram, kind="stable")
        gram, owner, route = gram[order], owner[order], route[order]
        at = _first_of_groups(gram)
        times = np.diff(np.append(at, len(gram)))
        several = (times > 1) | (np.bitwise_or.reduceat(route, at) & 1 > 0)
        key = np.repeat(np.minimum.reduceat(route >> 1, at), times)
        use = np.repeat(several, times)
        gram, owner, key = gram[use], owner[use], key[use]
        order = np.argsort(owner, kind="stable")
        gram, owner, key = gram[order], owner[order], key[order]
        at = _first_of_groups(owner)
        spans = list(zip(at, np.append(at[1:], len(owner)), strict=False))
        return pd.DataFrame({"chunk": bucket["chunk"].to_numpy()[owner[at]], "grams": [_pack(gram[a:b]) for a, b in spans],
                             "keys": [key[a:b].astype("<u4").tobytes() for a, b in spans]})

    def pieces(chunk: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        if not len(chunk):
            return pd.DataFrame(columns=names)
        rows, texts, parts = _texts(chunk, units)
        gram, key = _unpack(b"".join(repeated["grams"])), np.frombuffer(b"".join(repeated["keys"]), "<u4")
        order = np.argsort(gram)
        gram, key = np.append(gram[order], _NONE), np.append(key[order], 0)
        found: list[list[tuple]] = [[] for _ in texts]
        for part in parts:
            w = Windows(texts[part], units)
            at = np.searchsorted(gram, w.grams)
            use = gram[at] == w.grams
            run, last, text, own, route = (x[use] for x in (w.run, w.last, w.text, w.grams, key[at]))
            # A new piece begins behind a gap, with another key, and at some grams, so that copies are cut alike.
            new = np.ones(len(run), bool)
            new[1:] = (run[1:] != last[:-1]) | (text[1:] != text[:-1]) | (route[1:] != route[:-1]) \
                | (own[1:] & np.uint64(units.every) == 0)
            a = np.flatnonzero(new)
            lasts = last[np.append(a[1:], len(run)) - 1] if len(a) else a
            offsets = np.cumsum([0, *(len(t) + 1 for t in texts[part])])
            for i, start, stop, k in zip(text[a].tolist(), run[a].tolist(), lasts.tolist(), route[a].tolist(), strict=True):
                for begin in range(start, stop, units.most_windows):
                    end = min(begin + units.most_windows, stop) + units.window - 2  # last unit of the piece
                    byte = int(w.starts[begin])
                    found[part.start + i].append((begin - int(w.first[i]), byte - int(offsets[i]), int(w.ends[end]) - byte, k,
                                                  end - begin + 1))
        lists = [list(map(list, zip(*x, strict=True))) or [[]] * 5 for x in found]
        return pd.DataFrame({
            "row": (int(rows["chunk"].iloc[0]) << 24) + np.arange(len(rows)), "doc": rows["doc"],
            "n_units": [units.count(t) for t in texts], "digest": [hashlib.sha256(t).hexdigest() for t in texts],
            "text": [t if x else None for t, x in zip(texts, found, strict=True)],
            **{name: [x[i] for x in lists] for i, name in enumerate(("units", "bytes", "sizes", "keys", "lengths"))}})

    names = ["row", "doc", "n_units", "digest", "text", "units", "bytes", "sizes", "keys", "lengths"]
    packed = documents.groupBy("chunk").applyInPandas(grams, "bucket long, chunk long, grams binary, routes binary")
    several = packed.groupBy("bucket").applyInPandas(repeated_grams, "chunk long, grams binary, keys binary")
    found = documents.groupBy("chunk").cogroup(several.groupBy("chunk")).applyInPandas(
        pieces, "row long, doc long, n_units long, digest string, text binary, "
                "units array<long>, bytes array<int>, sizes array<int>, keys array<long>, lengths array<long>")
    return keep(found, "pieces")


def repeated_spans(pieces: list[bytes], docs: np.ndarray, units_at: np.ndarray, units,
                   index: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Disjoint spans (piece, start, end) of windows that another place, earlier than the piece's own, holds too.

    ``index`` gets the pieces and returns the windows that have an equal,
    grouped by equality: piece, offset and whether a group begins. It may
    leave out windows without an equal.
    """
    sizes = np.array([units.count(p) for p in pieces]) - units.window + 1
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(piece)) - begin[piece]
    rank = np.unique(docs, return_inverse=True)[1].astype(np.int64)
    own = (rank[piece] << 40) | (units_at[piece] + offset)
    first = own.copy()
    member, place, new = index(pieces, units.window)
    place = begin[member] + place
    at = np.flatnonzero(new)
    if len(at):
        first[place] = np.repeat(np.minimum.reduceat(first[place], at), np.diff(np.append(at, len(place))))
    at = np.flatnonzero(first < own if units.same_text else first >> 40 < own >> 40)
    piece, offset = piece[at], offset[at]
    new = np.ones(len(at), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (offset[1:] > offset[:-1] + units.window)
    at = np.flatnonzero(new)
    return piece[at], offset[at], offset[np.append(at[1:], len(piece)) - 1] + units.window if len(at) else at


def first_copies(pieces: DataFrame, units, index: Callable) -> DataFrame:
    """What is cut from the first copy of each distinct piece (id, key, text, once, doc, unit).

    Returns id, doc, unit and ``cuts``, disjoint spans within the piece.
    Pieces that occur once and lose nothing are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for key, rows in batch.groupby("key", sort=False):
                if size > units.block_bytes and key != waiting[-1]["key"].iloc[-1]:
                    yield indexed(waiting)
                    waiting, size = [], 0
                waiting.append(rows)
                size += int(rows["text"].str.len().sum())
        if waiting:
            yield indexed(waiting)

    def indexed(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        spans = repeated_spans(rows["text"].tolist(), rows["doc"].to_numpy(), rows["unit"].to_numpy(), units, index)
        cuts: list[list[dict]] = [[] for _ in range(len(rows))]
        for piece, start, end in zip(*(x.tolist() for x in spans), strict=True):
            cuts[piece].append({"start": start, "end": end})
        return rows[["id", "doc", "unit"]].assign(cuts=cuts)[~rows["once"] | np.array([len(c) > 0 for c in cuts])]

    return pieces.repartition("key").sortWithinPartitions("key").mapInPandas(run, f"id binary, doc long, unit long, cuts {SPANS}")


def split_further(pieces: DataFrame, units, grams: int) -> DataFrame:
    """Parts of distinct pieces whose windows share ``grams`` further grams, as pieces of their own (row: id of the whole one).

    Equal windows get equal keys again. Twice as many grams are other ones.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].tolist(), SLICE_BYTES):
                yield parts(batch.iloc[part])

    def parts(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["text"].tolist()
        symbols, starts, ends, first = units.symbols(texts)
        hashes, places = gram_hashes(symbols, units.gram), units.window - units.gram + 1
        least = [least_of_next(mix(hashes + np.uint64(i)), places) for i in range(grams, 2 * grams)]
        piece = np.repeat(np.arange(len(texts)), np.diff(first))[:len(least[0])]
        at = np.flatnonzero(np.arange(len(piece)) + units.window <= first[piece + 1] - int(not units.same_text))
        piece = piece[at]
        key = rows["key"].to_numpy().astype(np.uint64)[piece]
        for x in least:
            key = mix(key + x[at])
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])
        run = np.flatnonzero(new)
        begin, end = at[run], at[np.append(run[1:], len(at)) - 1] + units.window - 1
        joined, piece = b"\n".join(texts), piece[run]
        return pd.DataFrame({"row": rows["id"].to_numpy()[piece], "doc": rows["doc"].to_numpy()[piece],
                             "unit": rows["unit"].to_numpy()[piece] + begin - first[piece], "n": end - begin + 1,
                             "key": (key[run] >> np.uint64(1)).astype(np.int64),
                             "text": [joined[a:b] for a, b in zip(starts[begin].tolist(), ends[end].tolist(), strict=True)]})

    return pieces.select("id", "doc", "unit", "key", "text").mapInPandas(
        run, "row binary, doc long, unit long, n long, key long, text binary")


def found_cuts(pieces: DataFrame, units, index: Callable, grams: int = 1) -> DataFrame:
    """What is cut from each row of pieces (row, doc, unit, n, key, text): row and ``cuts``, sorted spans of units of its text.

    Equal pieces are indexed once. Those under a large key are split first, by ``grams`` further grams.
    """
    name = F.unhex(F.md5(F.concat(F.encode(F.col("key").cast("string"), "utf-8"), "text"))).alias("id")
    distinct = keep(pieces.groupBy("key", "text").agg(
        (F.count("*") == 1).alias("once"), F.min(F.struct("doc", "unit")).alias("first")).select(
        name, "key", "text", "once", "first.*"), "distinct-pieces")
    large = keep(distinct.groupBy("key").agg(F.sum(F.octet_length("text")).alias("n")).where(
        F.col("n") > MOST_KEY_BYTES).select("key"), "large-keys")
    if grams > FURTHER_GRAMS or large.isEmpty():
        firsts = first_copies(distinct, units, index)
    else:
        split = distinct.join(large, "key", "left_semi")
        cuts = found_cuts(split_further(split, units, grams), units, index, 2 * grams).withColumnRenamed("row", "id")
        own = F.transform("cuts", lambda s: F.struct((s["start"] - F.col("unit")).alias("start"), (s["end"] - F.col("unit")).alias("end")))
        firsts = first_copies(distinct.join(large, "key", "left_anti"), units, index).unionByName(
            split.join(cuts, "id", "left").where("NOT once OR cuts IS NOT NULL").select(
                "id", "doc", "unit", F.coalesce(own, F.array().cast(SPANS)).alias("cuts")))

    # A later copy is cut whole, as the first one holds all its windows; the first copy loses what lies elsewhere before it.
    firsts = firsts.select("id", F.col("doc").alias("first_doc"), F.col("unit").alias("first_unit"), "cuts")
    later = F.col("doc") > F.col("first_doc")
    if units.same_text:
        later |= (F.col("doc") == F.col("first_doc")) & (F.col("unit") > F.col("first_unit"))
    own = F.when(later, F.array(F.struct(F.col("unit").alias("start"), (F.col("unit") + F.col("n")).alias("end")))).otherwise(
        F.transform("cuts", lambda s: F.struct((s["start"] + F.col("unit")).alias("start"), (s["end"] + F.col("unit")).alias("end"))))
    cuts = pieces.select(name, "row", "doc", "unit", "n").join(firsts, "id").select("row", own.alias("cuts")).where(F.size("cuts") > 0)
    return keep(cuts.groupBy("row").agg(F.sort_array(F.flatten(F.collect_list("cuts"))).alias("cuts")), "cuts")


def without_repeats(documents: DataFrame, units, index: Callable, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Texts without the windows that occurred earlier.

    Returns the id, ``n_units``, ``removed`` (disjoint spans of units, each
    with start and end), ``kept_text`` (binary; null if nothing was removed)
    and ``kept_sha256``. Ids are integers; a null id comes before all others.
    Null and empty texts have no windows. Of rows that repeat an id and text
    none is earlier than the other.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    least = F.lit(-(1 << 63))
    documents = documents.select(F.coalesce(F.col(id_col).cast("long"), least).alias("doc"),
                                 F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    texts = text_pieces(documents, units)
    fields = F.explode(F.arrays_zip("units", "bytes", "sizes", "keys", "lengths")).alias("p")
    pieces = texts.where("text IS NOT NULL").select("row", "doc", "text", fields).select(
        "row", "doc", F.col("p.units").alias("unit"), F.col("p.keys").alias("key"), F.col("p.lengths").alias("n"),
        F.substring("text", F.col("p.bytes") + 1, F.col("p.sizes")).alias("text"))
    cuts = found_cuts(pieces, units, index)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, cuts in zip(batch["text"], batch["cuts"], strict=True):
                spans: list[list[int]] = []
                for c in cuts:
                    if spans and c["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], c["end"])
                    else:
                        spans.append([c["start"], c["end"]])
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(units.cut(text, spans))
            yield pd.DataFrame({"doc": batch["doc"], "n_units": batch["n_units"], "removed": removed, "kept_text": kept})

    changed = texts.join(cuts, "row").select("doc", "n_units", "text", "cuts").mapInPandas(
        cut, f"doc long, n_units long, removed {SPANS}, kept_text binary").withColumn("kept_sha256", F.sha2("kept_text", 256))
    same = texts.join(cuts, "row", "left_anti").select(
        "doc", "n_units", F.array().cast(SPANS).alias("removed"),
        F.lit(None).cast("binary").alias("kept_text"), F.col("digest").alias("kept_sha256"))
    return changed.unionByName(same).withColumn("doc", F.nullif("doc", least).cast(id_type)).withColumnRenamed("doc", id_col)


def n_removed():
    """Number of removed units of a row of :func:`without_repeats`."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
