"""Find the texts that match each query best, by the terms that they share.

Texts are spread over shards. A shard keeps a list per term of the texts that
hold it, largest impact first. A query reads its lists from the top, a stretch
of each at a time, and keeps for every text what it has scored so far and what
it can score at most. It stops once no other text can reach the best ones and
their own scores are complete. No list is ever asked for a given text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.llm.frames import keep, load, slices

#: Texts reported per query.
MOST_TEXTS = 50
#: Bytes of queries that one pass over the texts answers.
BLOCK_BYTES = 16_000_000
#: Entries of all lists of a shard, about.
SHARD_ENTRIES = 2_000_000
#: Each stretch reads on to this share of the largest impact that is left.
STRETCH = 0.25

#: Terms are runs of letters, digits and non-ASCII characters; all else becomes a space, capitals A to Z small letters.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode().translate(_FOLD).split()


def term_weight(n_texts: int, n_with_term: int) -> int:
    """Weight of a term: rarer ones count more, one in nearly every text counts nothing."""
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n_with_term + 1)))


def entries(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """How often each text holds the numbered terms, many texts to a row.

    Columns: ``ids`` and ``sizes`` (terms of each text, with repeats), and for
    each entry ``text`` (place in ``ids``), ``term`` and ``times`` as packed
    32-bit integers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in slices([t or "" for t in texts]):
                lists = [terms(t) for t in texts[part]]
                sizes = np.array([len(x) for x in lists], np.int64)
                found = np.array([known.get(w, -1) for words in lists for w in words], np.int64)
                pairs = np.repeat(np.arange(len(lists)), sizes) * len(known) + found
                pairs, times = np.unique(pairs[found >= 0], return_counts=True)
                packed = [pa.array([x.astype("<i4").tobytes()], pa.binary())
                          for x in (pairs // max(len(known), 1), pairs % max(len(known), 1), times)]
                whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.RecordBatch.from_arrays([whole(batch["id"][part.start:part.stop]), whole(pa.array(sizes)), *packed],
                                                 ["ids", "sizes", "text", "term", "times"])

    id_type = documents.schema["id"].dataType.simpleString()
    return keep(documents.select("id", "text").mapInArrow(
        run, f"ids array<{id_type}>, sizes array<bigint>, text binary, term binary, times binary"), "entries")


def texts_per_term(found: DataFrame, n_terms: int) -> np.ndarray:
    """Number of texts that hold each numbered term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for packed in batch["term"]:
                total += np.bincount(np.frombuffer(packed.as_buffer(), "<i4"), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    result = np.zeros(n_terms, np.int64)
    for row in found.select("term").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        result[row["term"]] = row["n"]
    return result


class Shard:
    """Lists of texts by term, largest impact first."""

    def __init__(self, text: np.ndarray, term: np.ndarray, impact: np.ndarray, order: np.ndarray, n_terms: int):
        """``order`` is the place of each text among texts with equal scores."""
        by_impact = np.argsort(-impact, kind="stable")
        at = by_impact[np.argsort(term[by_impact], kind="stable")]
        self.text, self.fall, self.order = text[at], -impact[at], order
        self.first = np.searchsorted(term[at], np.arange(n_terms + 1))

    def best(self, wanted: list[int], most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` texts with the highest scores of ``least`` or more, and their scores."""
        lists = [(self.text[a:b], self.fall[a:b]) for a, b in ((self.first[t], self.first[t + 1]) for t in wanted) if a < b]
        read = [0] * len(lists)
        low = np.zeros(len(self.order), np.int64)  # scores so far
        heads = np.array([-fall[0] for _, fall in lists], np.int64)  # next impacts
        rivals = None  # texts that may still be among the best, once texts not seen so far can't be
        while True:
            seen = low if rivals is None else low[rivals]
            bar = max(least, int(np.partition(seen, -most)[-most])) if len(seen) >= most else least
            if rivals is None and heads.sum() < bar:
                rivals = np.flatnonzero(low + heads.sum() >= bar)
            if rivals is not None:
                open_ = self._open(rivals, lists, read, heads)
                stay = low[rivals] + open_ >= bar
                rivals, open_ = rivals[stay], open_[stay]
                if not open_.any():
                    break
            down_to = int(heads.max() * STRETCH)
            for i, (text, fall) in enumerate(lists):
                if heads[i] > down_to:
                    end = int(np.searchsorted(fall, -down_to))  # all that is larger
                    low[text[read[i]:end]] -= fall[read[i]:end]
                    read[i], heads[i] = end, -fall[end] if end < len(fall) else 0
        ranked = rivals[np.lexsort((self.order[rivals], -low[rivals]))][:most]
        return ranked, low[ranked]

    def _open(self, rivals: np.ndarray, lists: list, read: list[int], heads: np.ndarray) -> np.ndarray:
        """What each rival can still gain: the next impact of every list in which it wasn't seen."""
        place = np.full(len(self.order), len(rivals))
        place[rivals] = np.arange(len(rivals))
        gain = np.full(len(rivals) + 1, heads.sum())  # one more, for all other texts
        for (text, _), end, head in zip(lists, read, heads, strict=True):
            if head:
                gain[place[text[:end]]] -= head
        return gain[:-1]


def _search(found: DataFrame, queries: list[tuple], weights: np.ndarray, n_texts: int, n_words: int, most: int) -> DataFrame:
    """The best texts of each shard for each query (item and term numbers)."""
    shared = found.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        bars = [[] for _ in shared.value[0]]  # the best scores of earlier shards: what a text has to reach
        for batch in batches:
            for row in range(batch.num_rows):
                waiting.append(batch.slice(row, 1))
                size += len(waiting[-1]["text"][0].as_buffer()) // 4
                if size >= SHARD_ENTRIES:
                    yield from answers(waiting, bars)
                    waiting, size = [], 0
        if waiting:
            yield from answers(waiting, bars)

    def answers(rows: list[pa.RecordBatch], bars: list[list[int]]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        ids = pa.concat_arrays([r["ids"].flatten() for r in rows])
        sizes = np.concatenate([r["sizes"].flatten().to_numpy() for r in rows])
        unpacked = {c: [np.frombuffer(r[c][0].as_buffer(), "<i4").astype(np.int64) for r in rows] for c in ("text", "term", "times")}
        before = np.cumsum([0, *(len(r["sizes"].flatten()) for r in rows)])
        text = np.concatenate([x + b for x, b in zip(unpacked["text"], before, strict=False)])
        term, times = np.concatenate(unpacked["term"]), np.concatenate(unpacked["times"])
        weight = weights[term]
        text, term, times, weight = (x[weight > 0] for x in (text, term, times, weight))
        distinct, which = np.unique(sizes, return_inverse=True)
        # Exact however large: the product of a text's size and the corpus may pass 64 bits in NumPy.
        length = np.array([50 + 50 * n * n_texts // max(n_words, 1) for n in distinct.tolist()], np.int64)[which]
        impact = weight * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
        order = np.empty(len(sizes), np.int64)
        order[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(sizes))
        shard = Shard(text, term, impact, order, len(weights))
        for (number, item, wanted), bar in zip(queries, bars, strict=True):
            best, scores = shard.best(wanted, most, bar[-1] if len(bar) == most else 1)
            if len(best):
                bar[:] = sorted([*bar, *scores.tolist()], reverse=True)[:most]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(best)), pa.array([item] * len(best), pa.string()), ids.take(pa.array(best)),
                     pa.array(scores)], ["number", "item", "id", "score"])

    id_type = found.schema["ids"].dataType.elementType.simpleString()
    return found.mapInArrow(run, f"number long, item string, id {id_type}, score long")


def ranked_texts(documents: DataFrame, queries: DataFrame, most: int = MOST_TEXTS, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` texts that match each query best, with ``rank`` from 1 and ``score`` above 0.

    Equal scores are ranked by ascending id, a missing id first. Rows that
    repeat a text each take a rank. Queries that repeat an item and its text
    count once. Nulls and texts without terms match nothing. A large set of
    queries is answered in blocks of bounded size, one pass over the texts each.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = queries.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        numbers: dict[bytes, int] = {}
        wanted = [(i, r["item"], sorted({numbers.setdefault(t, len(numbers)) for t in terms(r["text"])}))
                  for i, r in enumerate(rows)]
        found = entries(documents, numbers)
        counts = found.select(F.size(F.filter("sizes", lambda n: n > 0)).alias("texts"),
                              F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("words"))
        n_texts, n_words = (x or 0 for x in counts.agg(F.sum("texts"), F.sum("words")).first())
        weights = np.array([term_weight(n_texts, n) for n in texts_per_term(found, len(numbers)).tolist()], np.int64)
        best = _search(found, wanted, weights, n_texts, n_words, most)
        order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        best = keep(best, "ranked") if blocks > 1 else best
        result = best if result is None else result.unionByName(best)
    return result.select(F.col("item").cast(queries.schema[item_col].dataType).alias(item_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item, to see what a corpus holds about it."""
    return ranked_texts(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
