"""Find passages of benchmark items in training texts, also with a few words replaced.

Spaced seeds: each mask picks five words of a short window and ignores those
between. Texts and items that agree on the picked words of a mask are compared
word by word around that place, so that a replaced word hides no passage.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.frames import keep, load, map_texts
from plenum.llm.words import FOLDED, mix, word_hashes

#: Words that the masks look at. Any 12 words or more with at most two of them replaced agree on one of the masks.
MASKS = ((0, 1, 5, 6, 8), (0, 2, 4, 5, 6), (0, 3, 5, 7, 9))
#: Words from which an item is looked up by these masks; a shorter one has masks of its own.
MASKED_WORDS = 12
#: Words of a passage (or the whole item, if shorter) and the share of them that must agree.
PASSAGE_WORDS, LEAST_AGREEMENT = 13, 0.8
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 32_000_000
#: Candidate places, or words of them, that are compared at once. It bounds memory, not results.
PART = 2_000_000
#: Texts looked at together, to stay within the processor's caches.
TEXTS = 64

HITS = "hits array<struct<item_id: {0}, first_word: long, n_words: long, n_same: long>>"


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the picked words for each place where the mask fits."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, np.uint64)
    for i, offset in enumerate(mask):
        total += words[offset:offset + n] * np.uint64(2 * i * i + 6 * i + 3)
    return mix(total)


def short_masks(n: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of ``n`` words, one of which misses all replaced words.

    One word in five may be replaced. The item is split into five parts, and
    each mask leaves out as many parts as words may be replaced.
    """
    return [tuple(i for i in range(n) if i * 5 // n not in out) for out in combinations(range(5), n // 5)]


def parts(sizes: np.ndarray) -> list[slice]:
    """Consecutive slices of rows whose ``sizes`` add up to about ``PART``."""
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // PART)) + 1
    return [slice(a, b) for a, b in pairwise([0, *ends.tolist(), len(sizes)]) if b > a]


def outermost(found: np.ndarray) -> np.ndarray:
    """Passages that lie within no other; of several over the same words, the one that agrees best."""
    _, item, low, high, same = found
    found = found[:, np.lexsort((item, -same, -high, low))]
    return found[:, found[3] > np.concatenate([[-1], np.maximum.accumulate(found[3])[:-1]])[:found.shape[1]]]


class Passages:
    """Look-up of the items of one benchmark block."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        found = word_hashes([(t or "").encode() for _, t in items], FOLDED)
        self.flat, self.starts, self.sizes = found.hashes, np.asarray(found.first)[:-1], np.diff(found.first)
        by_size: dict[int, list[int]] = {}
        for i, n in enumerate(self.sizes.tolist()):
            by_size.setdefault(min(n, MASKED_WORDS), []).append(i)
        long = by_size.pop(MASKED_WORDS, [])
        by_size.pop(0, None)
        # A short item is only looked up as a whole, from its first word on.
        masks = [(mask, long, None) for mask in MASKS]
        masks += [(mask, items, 1) for n, items in sorted(by_size.items()) for mask in short_masks(n)]
        self.tables = []
        for mask, items, most in masks:
            places = [(h, i, k) for i in items for k, h in enumerate(seeds(self._words(i), mask)[:most].tolist())]
            places.sort()
            hashes = np.array([p[0] for p in places], np.uint64)
            bits = np.zeros(1 << 22, bool)
            bits[hashes >> np.uint64(42)] = True
            self.tables.append((mask, bits, hashes, np.array([p[1:] for p in places], np.int64).reshape(-1, 2)))

    def _words(self, item: int) -> np.ndarray:
        return self.flat[self.starts[item]:self.starts[item] + self.sizes[item]]

    def _aligned(self, words: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """Columns (text, item, place of the item's first word) that agree on a mask, some at a time."""
        pending, n = [], 0
        for mask, bits, hashes, places in self.tables:
            own = seeds(words, mask)
            at = np.flatnonzero(bits[own >> np.uint64(42)])
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for part in parts(high - low):
                times = (high - low)[part]
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                item, place = places[np.repeat(low[part], times) + nth].T
                seed = np.repeat(at[part], times)
                pending.append(np.stack([np.searchsorted(first, seed, "right") - 1, item, seed - place]))
                n += len(seed)
                if n > PART:
                    yield np.unique(np.concatenate(pending, 1), axis=1)
                    pending, n = [], 0
        if n:
            yield np.unique(np.concatenate(pending, 1), axis=1)

    def _confirmed(self, words: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """Columns (text, item, first word, end, words that agree) of the passages, some at a time."""
        for aligned in self._aligned(words, first):
            text, item, start = aligned
            a, b = np.maximum(start, first[text]), np.minimum(start + self.sizes[item], first[text + 1])
            size = np.minimum(PASSAGE_WORDS, self.sizes[item])
            fits = np.flatnonzero(b - a >= size)
            for part in parts((b - a)[fits]):
                rows = fits[part]
                n = (b - a)[rows]
                row = np.repeat(rows, n)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                same = words[a[row] + nth] == self.flat[(self.starts[item] + a - start)[row] + nth]
                total = np.concatenate([[0], np.cumsum(same)])
                at = np.flatnonzero(nth + size[row] <= (b - a)[row])
                at = at[total[at + size[row[at]]] - total[at] >= LEAST_AGREEMENT * size[row[at]]]
                good, low = np.unique(row[at], return_index=True)
                low, high = at[low], at[np.append(low[1:], len(at))[:len(low)] - 1]
                yield np.stack([text[good], item[good], a[good] + nth[low], a[good] + nth[high] + size[good],
                                total[high + size[good]] - total[low]])

    def hits(self, texts: list[bytes]) -> list[list[dict]]:
        """Passages of each text, without those that lie within another one."""
        words, _, _, first = word_hashes(texts, FOLDED)
        first = np.asarray(first)
        found = np.zeros((5, 0), np.int64)
        for more in self._confirmed(words, first):
            found = outermost(np.concatenate([found, more], 1))
        result: list[list[dict]] = [[] for _ in texts]
        for text, item, low, high, same in found.T.tolist():
            result[text].append({"item_id": self.ids[item], "first_word": low - int(first[text]),
                                 "n_words": high - low, "n_same": same})
        return result

    def texts_per_id(self, texts: list[bytes]) -> Counter:
        """Number of ``texts`` that hold a passage, for each item id."""
        words, _, _, first = word_hashes(texts, FOLDED)
        pairs = {(text, self.ids[item]) for found in self._confirmed(words, np.asarray(first))
                 for text, item in np.unique(found[:2], axis=1).T.tolist()}
        return Counter(i for _, i in pairs)


def _in_blocks(benchmark: DataFrame, item_col: str, item_text_col: str,
               search: Callable[[Broadcast, str], DataFrame]) -> DataFrame:
    """Union of ``search`` over blocks of the benchmark; it gets each block's items and the type of their ids."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-n_bytes // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct()
        shared = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.sort("item_id", "text").collect()])
        hits = search(shared, items.schema["item_id"].dataType.simpleString())
        hits = keep(hits, "passages") if blocks > 1 else hits
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per stretch of a text that is a passage of a benchmark item.

    Returns the id, ``item_id``, ``first_word`` and ``n_words`` of the passage
    (words are runs of letters and digits) and ``n_same``, the words that
    agree. Where many items share a passage, such as a common opening, the text
    gets one row, with the item that covers most of it and agrees best (then
    the smallest id); :func:`contaminated_items` finds them all. A large
    benchmark is looked for in blocks of bounded size, one pass and one such
    row each. Nulls and texts without words hold nothing and match nothing.
    Repeated texts give repeated rows.
    """
    def search(shared: Broadcast, item_type: str) -> DataFrame:
        def make():
            passages = Passages(shared.value)
            return lambda texts: {"hits": [h for i in range(0, len(texts), TEXTS)
                                           for h in passages.hits(texts[i:i + TEXTS])]}

        hits = map_texts(documents, make, HITS.format(item_type), id_col, text_col, binary=True)
        return hits.where(F.size("hits") > 0).select(id_col, F.inline("hits"))

    return _in_blocks(benchmark, item_col, item_text_col, search)


def contaminated_items(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Benchmark items that the texts hold a passage of, with the number of such texts (``n_texts``).

    A score on the benchmark should leave these items out. Counts are summed up
    within each task, so an opening that many items share costs no row per
    item and text. Nulls and items without words are never found; items that
    share an id in one block count as one.
    """
    def search(shared: Broadcast, item_type: str) -> DataFrame:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages, total = Passages(shared.value), Counter()
            for batch in batches:
                texts = [t or b"" for t in batch["text"]]
                for i in range(0, len(texts), TEXTS):
                    total.update(passages.texts_per_id(texts[i:i + TEXTS]))
            # Ids travel as text, as a missing one would turn whole numbers into fractions.
            ids = pd.Series([None if i is None else str(i) for i in total], dtype=object)
            yield pd.DataFrame({"item_id": ids, "n_texts": pd.Series([*total.values()], dtype="int64")})

        texts = documents.select(F.col(text_col).cast("binary").alias("text"))
        return texts.mapInPandas(count, "item_id string, n_texts long").withColumn("item_id", F.col("item_id").cast(item_type))

    return _in_blocks(benchmark, item_col, item_text_col, search).groupBy("item_id").agg(F.sum("n_texts").alias("n_texts"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in the documents, which would spoil an evaluation on that benchmark."""
    return contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
