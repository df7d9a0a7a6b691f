"""Encode texts to byte-pair tokens and decode them, exactly as the tokenizers library does.

Words are encoded once and remembered. A long stretch of text without white
space is encoded by tree concatenation: its leaves are encoded as one batch, in
parallel if TOKENIZERS_PARALLELISM allows, and neighbours are joined pairwise. At each join a window around the
cut is encoded again and grows until it shares a token with both sides.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plenum.llm.frames import load, map_texts
from plenum.llm.splice import Tokens, shared_token

#: Characters from which text without white space is split, and of the first window around a join.
LEAF_CHARS, WINDOW_CHARS = 4096, 64
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000


class Encoder:
    """Exact encoder for one tokenizer file.

    Texts are split at spaces and line ends if the tokenizer drops white space
    (tried out on a probe), as words are then encoded independently.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token that a cut goes through must lie in the window as a whole.
        longest = max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)
        self.window_chars = max(window_chars, longest)
        self.leaf_chars = max(leaf_chars, 2 * longest)
        self.known: dict[str, bytes] = {"": b""}
        direct = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = direct("ab \n c, ab") == direct("ab") + direct("c,") + direct("ab")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if self.drops_space:
            words = [text.replace("\n", " ").split(" ") for text in texts]
        else:
            words = [[text] for text in texts]
        if len(self.known) > REMEMBERED_WORDS or not self.drops_space:
            self.known = {"": b""}
        new = [w for w in {w for ws in words for w in ws} if w not in self.known]
        short = [w for w in new if len(w) <= self.leaf_chars]
        for word, found in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word in new:
            if len(word) > self.leaf_chars:
                self.known[word] = np.array(self.encode_long(word).ids, "<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), "<u4") for ws in words]

    def encode_long(self, text: str) -> Tokens:
        """Encode one long text from its leaves upwards."""
        count = max(2, -(-len(text) // self.leaf_chars))
        cuts = [len(text) * i // count for i in range(count + 1)]
        leaves = self.tokenizer.encode_batch([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)],
                                             add_special_tokens=False)
        parts = [(a, self._tokens(leaf).shifted(a)) for a, leaf in zip(cuts, leaves, strict=False)]
        while len(parts) > 1:
            ends = [a for a, _ in parts[2::2]] + [len(text)] * 2
            joined = [(a, self._join(text, left, cut, right, a, end))
                      for (a, left), (cut, right), end in zip(parts[::2], parts[1::2], ends, strict=False)]
            parts = joined + parts[len(joined) * 2:]
        return parts[0][1]

    @staticmethod
    def _tokens(found) -> Tokens:
        return Tokens(found.ids, *([x[i] for x in found.offsets] for i in (0, 1)))

    def _join(self, text: str, left: Tokens, cut: int, right: Tokens, start: int, end: int) -> Tokens:
        """Tokens of text[start:end] from those of its two parts, which meet at ``cut``."""
        width = self.window_chars
        while True:
            a, b = max(start, cut - width), min(end, cut + width)
            window = self._tokens(self.tokenizer.encode(text[a:b], add_special_tokens=False)).shifted(a)
            before = (0, 0) if a == start else shared_token(left, window, a, cut)
            after = (len(right.ids), len(window.ids)) if b == end else shared_token(window, right, cut, b)
            if before and after:
                stop, resume = (len(window.ids), len(right.ids)) if b == end else after
                return Tokens(*(x[:before[0]] + y[before[1]:stop] + z[resume:]
                                for x, y, z in zip(left, window, right, strict=True)))
            width *= 2


def encode_and_decode(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Token ids of each text and the text that they decode to.

    Returns the id, ``token_ids`` (binary: little-endian unsigned 32-bit
    integers, without special tokens added) and ``decoded``. A null or empty
    text has no tokens and decodes to an empty text. Rows are independent, so
    repeated rows give repeated results.
    """
    def make():
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark gives a task one core
        from plenum.llm.word_encoder import shared_encoder  # which builds on this module

        encoder = shared_encoder(tokenizer_path)

        def run(texts: list[str]) -> dict:
            ids = encoder.encode(texts)
            decoded = encoder.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
            return {"token_ids": [x.tobytes() for x in ids], "decoded": decoded}

        return run

    return map_texts(documents, make, "token_ids binary, decoded string", id_col, text_col)


def word_tokenizer_path(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count of each document and digests of its token ids and of its decoded text."""
    return encode_and_decode(documents, tokenizer_path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, to compare tokenizer versions by digest."""
    return encoding_digests(load(spark, folder, "documents"), word_tokenizer_path())
