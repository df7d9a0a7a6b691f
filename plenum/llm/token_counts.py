"""Count the tokens that a sentencepiece model makes of each text, exactly.

No piece of the model continues a word behind a space, so words are counted
once and remembered. A huge text is encoded in overlapping chunks with
offsets. Neighbouring chunks are joined at a token that both hold at the same
place in their overlap; without such a token the overlap is widened.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plenum.llm.frames import load, map_texts
from plenum.llm.splice import Tokens, shared_token

#: Characters from which a text is encoded in chunks, and of the first overlap of two chunks.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_WORD = re.compile(r" *[^ ]+| +")


class Counter:
    """Exact token counts under one sentencepiece model."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        self.model = SentencePieceProcessor(model_file=path)
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars
        self.known: dict[str, int] = {}
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        inner = any("▁" in p.lstrip("▁") for p in pieces)
        self.by_word = not inner and [len(self.model.encode(x)) for x in ("a  b", "a ", " a")] == [3, 2, 2]

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        if len(text) > self.chunk_chars:
            return self.count_long(text)
        if not self.by_word or text[:1] == " ":
            return len(self.model.encode(text))
        if "  " in text or text[-1:] == " ":
            # The model puts one space before a text itself, so a word goes in without its first space.
            words = [w if i == 0 else w[1:] for i, w in enumerate(_WORD.findall(text))]
        else:
            words = text.split(" ") if text else []
        known = self.known
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = [w for w in set(words) if w not in known]
            known.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
            known[""] = 1  # a lone space at the end
            return sum(map(known.__getitem__, words))

    def _tokens(self, text: bytes, start: int, end: int) -> Tokens:
        pieces = self.model.encode(text[start:end].decode(), return_type="proto").pieces
        return Tokens([p.id for p in pieces], [start + p.begin for p in pieces], [start + p.end for p in pieces])

    def count_long(self, string: str) -> int:
        """Number of tokens of a huge text, from overlapping chunks (positions are bytes, as the model gives them)."""
        text = string.encode()

        def character(at: int) -> int:
            """The start of the character that byte ``at`` is in."""
            at = min(max(at, 0), len(text))
            while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
                at -= 1
            return at

        done, first, end = 0, 0, character(self.chunk_chars)
        here = self._tokens(text, 0, end)
        while end < len(text):
            overlap, splice = self.overlap_chars, None
            while splice is None:
                start, stop = character(end - overlap), character(end + max(self.chunk_chars, overlap))
                following = self._tokens(text, start, stop)
                if start == 0:  # the overlap grew to everything before: this chunk stands alone
                    done, first, splice = 0, 0, (0, 0)
                elif first < len(here.ids):
                    splice = shared_token(here, following, max(start, here.starts[first]), end)
                overlap *= 2
            done, first = done + splice[0] - first, splice[1]
            here, end = following, stop
        return done + len(here.ids) - first


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text and whether its tokens exceed ``limit``.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``over_limit``. A null or
    empty text has no bytes and no tokens. Repeated rows give repeated results.
    """
    def make():
        counter = Counter(model_path)
        return lambda texts: {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [counter.count(t) for t in texts]}

    counts = map_texts(documents, make, "n_bytes long, n_tokens long", id_col, text_col)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def piece_model_path(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to plan training batches and find texts over the context length."""
    return count_tokens(load(spark, folder, "documents"), piece_model_path())
