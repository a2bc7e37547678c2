"""Pieces encode to the same tokens as whole texts, and decode to the texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundscope.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_of_odd_texts(vocabulary):
    rng = random.Random(4)
    bits = ["word", " ", "  ", "\n", " \n ", "'s", "don't", "<|endoftext|>", "é", "　", "\xa0", "\x85", "😀", "12 3", "...", "\t", "\x1c", " The"]
    plain, encoder = Tokenizer.from_file(vocabulary), bpe.Encoder(open(vocabulary, encoding="utf-8").read())
    texts = ["".join(rng.choices(bits, k=rng.choice([1, 5, 5000]))) for _ in range(150)]
    texts += ["a" * 20_000, " " * 20_000, "ab " * 20_000]
    assert max(len(bpe.pieces(t)) for t in texts) > 10
    for text in texts:
        assert "".join(bpe.pieces(text)) == text
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_shared_passages_share_pieces():
    rng = random.Random(6)
    draw = lambda k: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(k))
    passage = draw(3000)
    one, two = (set(bpe.pieces(f"{draw(50)} {passage} {draw(70)}")) for _ in range(2))
    assert sum(map(len, one & two)) > 0.8 * len(passage)


def test_round_trip(odd_docs, no_docs, vocabulary):
    both = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    assert both.columns == [*odd_docs.columns, "token_ids", "decoded"]
    assert all(r.decoded == (r.text or "") for r in both.collect())
    assert bpe.encode(no_docs, vocabulary).count() == 0
    assert bpe.encode(odd_docs, vocabulary, ids_col="row").columns == ["doc_id", "text", "lang", "source", "n_chars", "row"]


def test_decoding_any_tokens(vocabulary):
    rng = random.Random(7)
    plain = Tokenizer.from_file(vocabulary)
    table = bpe.token_bytes(plain)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(256), rng.randrange(50_257), 50_256]) for _ in range(rng.randrange(12))]
        assert b"".join(table[i] for i in ids).decode("utf-8", "replace") == plain.decode(ids, skip_special_tokens=False)
