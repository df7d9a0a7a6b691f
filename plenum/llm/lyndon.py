"""Suffix array by prefix doubling.

Suffixes are sorted by their first seven bytes. Each further pass doubles the
length by which they are in order: the rank of the suffix that begins where the
known prefix ends decides between those that agree so far. Only suffixes that
still agree with another one take part in a pass.
"""

from __future__ import annotations

import numpy as np

#: Bytes that fit a first key, with nine bits for each: a byte or the end of the text, which is smaller.
FIRST_BYTES = 7


def suffix_order(text: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in ascending order."""
    size = len(text)
    symbols = np.zeros(size + FIRST_BYTES, np.int64)
    symbols[:size] = np.frombuffer(text, np.uint8)
    symbols[:size] += 1
    key = np.zeros(size, np.int64)
    for i in range(FIRST_BYTES):
        key = key << 9 | symbols[i:i + size]
    order, place, at = np.zeros(size, np.int64), np.arange(size), np.arange(size)
    rank, depth = np.zeros(size + 1, np.int64), FIRST_BYTES  # the last rank is that of the empty suffix
    while len(at):
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        order[place] = at
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        rank[at] = np.repeat(place[first[:-1]] + 1, np.diff(first))
        tied = ~(new[:-1] & new[1:])
        place, at = place[tied], at[tied]
        key = rank[at] << 32 | rank[np.minimum(at + depth, size)]
        depth *= 2
    return order


def suffix_array(text: bytes) -> list[int]:
    """:func:`suffix_order` as a list."""
    return suffix_order(text).tolist()
