"""All stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

COMMON = "the of and to in is was that for it with as his on be at by had not are but from or have they which one you were".split()


def prose(rng):
    """Lines of ordinary looking sentences of ever new words."""
    word = lambda: rng.choice(COMMON) if rng.random() < 0.45 else "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(3, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(8, 16))).capitalize() + "."
    return "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(8))


def test_good_documents_come_out_once_as_token_ids(make_docs, tmp_path):
    rng = random.Random(2)
    texts = {i: prose(rng) for i in range(100, 200)}
    copies = [(i + 1000, texts[i].replace(" ", "  ")) for i in range(100, 130)]
    junk = [(i, "buy $$$ ### now | " * 60) for i in range(20)] + [(20, None), (21, ""), (22, "too short")]
    docs = make_docs([*texts.items(), *copies, *junk])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(docs.sparkSession, str(tmp_path)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    got = sorted((r.doc_id % 1000, np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens) for r in found)
    want = [(i, library.encode(texts[i], add_special_tokens=False).ids) for i in sorted(texts)]
    assert got == [(i, ids, len(ids)) for i, ids in want]
