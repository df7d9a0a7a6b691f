"""FM-index over number sequences: a wavelet matrix of packed bits, searched backwards for many texts at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector in 64-bit words with a running count per word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes().ljust(len(packed) // 8 * 8 + 16, b"\0"), "<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1]

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts any symbol in any prefix of a sequence in one step per bit of a symbol."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(one), int(len(one) - one.sum())))
            values = np.concatenate([values[~one], values[one]])

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position at ``ends``."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit & 1).astype(bool)
            a, b = ones.ones(starts), ones.ones(ends)
            starts, ends = np.where(high, zeros + a, starts - a), np.where(high, zeros + b, ends - b)
        return ends - starts


class FMIndex:
    """Index of a sequence of numbers from 1 up for matches of ``length`` symbols."""

    def __init__(self, text: np.ndarray, length: int):
        text = np.append(text, 0)  # an end mark smaller than all symbols
        size, depth, rank = len(text), 1, text.astype(np.int64)
        while depth < length:  # order suffixes by twice as many symbols each time
            following = np.concatenate([rank[depth:] + 1, np.zeros(min(depth, size), np.int64)])[:size]
            _, rank = np.unique(rank * (size + int(text.max(initial=0)) + 2) + following, return_inverse=True)
            depth *= 2
        order = np.argsort(rank, kind="stable")
        symbols = int(text.max(initial=0)) + 1
        self.length = length
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.matrix = WaveletMatrix(text[order - 1], max(1, symbols.bit_length()))
        # Rows whose suffixes begin with the same length - 1 symbols, to shorten a match at its right end.
        same = np.arange(1, size)
        for i in range(length - 1):
            a, b = order[same - 1] + i, order[same] + i
            same = same[(a < size) & (b < size) & (text[a % size] == text[b % size])]
        new = np.ones(size + 1, bool)
        new[same] = False
        edges = np.flatnonzero(new)
        row = np.cumsum(new[:-1]) - 1
        self.first_row, self.last_row = edges[row], edges[row + 1]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each match with one more symbol in front."""
        base = self.smaller[symbols]
        return base + self.matrix.count(symbols, low), base + self.matrix.count(symbols, high)

    def matches(self, texts: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each position of the texts, the first row and the number of matches of the next ``length`` symbols.

        Text i is ``texts[begin[i]:end[i]]``. All are read from their ends
        together, one symbol a step. A match that has reached the full length
        drops its last symbol before it takes another. One that cannot go on
        is read again without its last symbol. Positions without a full match
        have zero matches. All symbols must be known to the index's alphabet.
        """
        first, number = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        order = np.argsort(begin - end, kind="stable")
        begin, at = begin[order], end[order].copy()
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.smaller[-1])
        matched = np.zeros(len(at), np.int64)
        while len(at):
            going = at > begin
            if not going.all():
                begin, at, low, high, matched = (x[going] for x in (begin, at, low, high, matched))
                continue
            at -= 1
            full = matched == self.length
            matched = matched - full
            row = np.minimum(low, len(self.first_row) - 1)
            low, high = np.where(full, self.first_row[row], low), np.where(full, self.last_row[row], high)
            low, high = self.extend(texts[at], low, high)
            lost = low >= high
            at[lost] += matched[lost]
            low[lost], high[lost], matched[lost] = 0, self.smaller[-1], -1
            matched += 1
            whole = matched == self.length
            first[at[whole]], number[at[whole]] = low[whole], (high - low)[whole]
        return first, number
