"""Numpy helpers that treat the words of many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)  # odd multipliers

#: Byte classes. Words between ASCII white space, unchanged; and letters and digits only, A-Z lowered.
PLAIN = np.array([0 if b == 32 or 9 <= b <= 13 else b + 1 for b in range(256)], np.uint16)
FOLDED = np.array([ord(chr(b).lower()) + 1 if b >= 128 or chr(b).isalnum() else 0 for b in range(128)]
                  + [b + 1 for b in range(128, 256)], np.uint16)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class Words(NamedTuple):
    """Hash of each word, first and last byte (end exclusive) in the joined text, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_hashes(texts: list[bytes], classes: np.ndarray) -> Words:
    """Words of ``texts`` joined by line ends, under a byte class table (0: no part of a word)."""
    data = classes[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    inside = np.concatenate([[False], data != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, first)
    at = np.cumsum(sizes) - sizes
    power = np.cumprod(np.full(sizes.max(), _BASE))
    place = np.arange(sizes.sum()) - np.repeat(at, sizes)
    return Words(mix(np.add.reduceat(data[data != 0] * power[place], at)), starts, ends, first)
