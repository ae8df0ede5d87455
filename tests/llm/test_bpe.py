from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinestat.llm import bpe

#: Made-up fragments: letters that merge in many ways, marks, odd spaces and special tokens.
FRAGMENTS = [
    "a", "aa", "th", "the", "ing", "é", "É", "İ", "Σ", "ς", "K", "\x1c", "\x85", "​", "　", " ", "\n",
    "'s", "'LL", "12", "½", "</w>", "<|endoftext|>", "<|startoftext|", "😀", "漢字", "ﬁ", "!!", "\x00", "ß", "ǅ", "²",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_random_texts_encode_as_the_library_does(library):
    encoder, rng = bpe.TextEncoder(bpe.tokenizer_file("word_bpe_49k.json")), random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_words_and_full_tables(library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 5)
    encoder, rng = bpe.TextEncoder(bpe.tokenizer_file("word_bpe_49k.json")), random.Random(5)
    for text in ("a" * 3001, "".join(rng.choice("abcdet") for _ in range(3000)), "one two three four five six seven"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(make_docs, odd_rows, library):
    got = bpe.encode_documents(make_docs(odd_rows), bpe.tokenizer_file("word_bpe_49k.json")).collect()
    want = []
    for doc_id, text, _ in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        want.append((doc_id, len(ids), *digests))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
