"""Join the encodings of neighbouring pieces of one text exactly.

A sequence of byte-pair tokens is the encoder's own result if and only if each
two neighbours are. Two correct encodings of overlapping pieces can therefore
be joined at any token that both hold at the same place: every pair of
neighbours in the joined sequence then stems from one of the two.
"""

from __future__ import annotations

from typing import NamedTuple


class Tokens(NamedTuple):
    """Token ids with the character span of each in the whole text."""

    ids: list[int]
    starts: list[int]
    ends: list[int]

    def shifted(self, by: int) -> Tokens:
        return Tokens(self.ids, [x + by for x in self.starts], [x + by for x in self.ends])


def whole_characters(tokens: Tokens, low: int, high: int) -> dict[tuple[int, int, int], int]:
    """Index of each token within [low, high) that shares no character with its neighbours, by (start, end, id)."""
    ids, starts, ends = tokens
    last = len(ids) - 1
    return {(starts[i], ends[i], ids[i]): i for i in range(len(ids))
            if low <= starts[i] < ends[i] <= high
            and (i == 0 or ends[i - 1] <= starts[i]) and (i == last or ends[i] <= starts[i + 1])}


def shared_token(left: Tokens, right: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Indexes of one token that both encodings hold within [low, high): the middle one, or None."""
    ours, theirs = whole_characters(left, low, high), whole_characters(right, low, high)
    both = [x for x in ours if x in theirs]
    if not both:
        return None
    token = both[len(both) // 2]
    return ours[token], theirs[token]
