"""A faster encoder for tokenizers that mark the end of each word: new words are encoded many at a time."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from plenum.llm.bpe import REMEMBERED_WORDS, Encoder

#: Small letters of the Latin-1 range. A word of them has one word end, whatever its tokens.
_LETTERS = "a-zß-öø-ÿ"
_PLAIN = re.compile(f"[{_LETTERS}]+")
#: Full stops and commas between a letter and white space: always tokens of their own.
_MARKS = re.compile(f"[.,](?<=[{_LETTERS}].)[.,]*(?=[ \n]|\\Z)")
#: Plain words that are encoded as one text.
_TOGETHER = 64


class WordEncoder(Encoder):
    """Same ids as :class:`Encoder`. Texts in the Latin-1 range lose their capitals, and marks behind words are split
    off, so that fewer different words are left; others are encoded as they are."""

    def __init__(self, path: str):
        super().__init__(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        direct = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.folds = bool(suffix) and self.drops_space and direct("ÉaB.,") == direct("éab") + direct(".,")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        folded = {i: _MARKS.sub(r" \g<0>", text.lower()) for i, text in enumerate(texts) if self.folds and _in_latin_1(text)}
        others = [i for i in range(len(texts)) if i not in folded]
        found = dict(zip(others, super().encode([texts[i] for i in others]), strict=True))
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        lists = {i: text.replace("\n", " ").split(" ") for i, text in folded.items()}
        known = self.known
        self._learn([w for w in {w for words in lists.values() for w in words} if w not in known])
        for i, words in lists.items():
            found[i] = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
        return [found[i] for i in range(len(texts))]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        plain = [w for w in words if len(w) <= self.leaf_chars and _PLAIN.fullmatch(w)]
        groups = [plain[i:i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False),
                                strict=True):
            ids = np.array(found.ids, "<u4")
            stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, [0, *stops], stops)), strict=True))
        rest = [w for w in words if w not in self.known and len(w) <= self.leaf_chars]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word in (w for w in words if len(w) > self.leaf_chars):
            self.known[word] = np.array(self.encode_long(word).ids, "<u4").tobytes()


def _in_latin_1(text: str) -> bool:
    """Whether every character has one small form and joins no other."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which remembers words from task to task."""
    return WordEncoder(path)
