"""Encoding, decoding and counting agree with the tokenizer libraries on odd and on long texts."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plenum.llm.bpe import Encoder, encode_and_decode, encoding_digests, word_tokenizer_path
from plenum.llm.token_counts import Counter, count_tokens, piece_model_path
from plenum.llm.word_encoder import WordEncoder

# Texts made up for the tests: special strings, odd white space, joined and unjoined accents, emoji.
ODD = ["", " ", "  ", "a", " a ", "a  b", "a \n\n b ", "it's they'RE '' 's", "<|endoftext|>x <|startoftext|>", "<s> </s>",
       "é ́e café İIΣ Σ", "\U0001f600\U0001f600 \U0001f468‍\U0001f469", "\x00\x85\xa0 x\ty\r\nz",
       "1234567890" * 3, "!!'s...'t", "▁a ▁ b", "日本語 " * 4]


def random_texts(n: int, alphabet: str, seed: int, size: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(size))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [5, 64])
def test_long_words_join_exactly(leaf):
    encoder, library = Encoder(word_tokenizer_path(), leaf, 4), Tokenizer.from_file(word_tokenizer_path())
    texts = ODD + random_texts(150, "abetin'srlm!.,", leaf, 900) + random_texts(80, "aeíé \U0001f600'7<|>", leaf + 1)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_words_encoded_together_have_the_same_ids():
    encoder, library = WordEncoder(word_tokenizer_path()), Tokenizer.from_file(word_tokenizer_path())
    assert encoder.folds
    texts = ODD + ["A.B., c.. d.,\ne...f İx. Straße, ß.", "µ. ª, ÿ.Ÿ 's. it's, 't.", "x" * 9000 + ". y"]
    texts += random_texts(200, "aBetin'sÉöß.,  \n", 1) + random_texts(200, "aé.,$'1 \t\xa0", 2) + random_texts(50, "aΣİ., e", 3)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("chunk", [8, 40, 100])
def test_chunked_counts_are_exact(chunk):
    counter, library = Counter(piece_model_path(), chunk, 3), SentencePieceProcessor(model_file=piece_model_path())
    texts = ODD + random_texts(150, "abetin srlm!.\n,", chunk) + random_texts(80, "aeíé  \U0001f600'7", chunk + 1) \
        + random_texts(60, "abc", chunk + 2)
    assert [counter.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_operators_on_odd_rows(spark):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (None, None, None), (3, "", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    decoded = [tuple(r) for r in encode_and_decode(frame, word_tokenizer_path()).select("doc_id", "decoded").collect()]
    assert decoded == [(1, "hello</w> there</w>")] * 2 + [(None, ""), (3, "")]
    counts = [tuple(r) for r in count_tokens(frame, piece_model_path(), 1).collect()]
    assert counts == [(1, 11, 2, True)] * 2 + [(None, 0, 0, False), (3, 0, 0, False)]
    assert encoding_digests(frame.limit(0), word_tokenizer_path()).count() == 0
