from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinestat.llm import token_files
from cinestat.llm.bpe import tokenizer_file
from cinestat.llm.elias_fano import EliasFano


@pytest.mark.parametrize("steps", [[], [0], [0, 0, 0], [0, 5, 0, 0, 1], [10**12], [1] * 3000, None])
def test_boundaries_round_trip_and_select(steps):
    rng = random.Random(6)
    steps = [rng.choice((0, 1, 7, 900, 40000)) for _ in range(2500)] if steps is None else steps
    values = np.cumsum(steps, dtype=np.int64)
    packed = EliasFano.of(values).to_bytes()
    read = EliasFano.from_bytes(packed)
    assert read.values().tolist() == values.tolist()
    assert [read.select(i) for i in range(len(values))] == values.tolist()
    if len(values) == 2500:
        assert len(packed) < 2500 * 8 / 3


def test_pieces_encode_as_whole_texts_do():
    definition, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(7)
    library, encoder = Tokenizer.from_str(definition), token_files.PieceEncoder(definition)
    # Made-up fragments that put white space, marks and special tokens side by side.
    parts = ["a", "The", "é", "'s", "'", "12", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "!!", "漢", "<|endoftext|>", "<|"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_files_give_back_every_document_in_order(spark, make_docs, odd_rows, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 500)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(make_docs(odd_rows), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    got = token_files.documents_in(token_files.read_token_files(spark, path)).orderBy("start").collect()
    want = []
    for doc_id, text, _ in odd_rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted((repr((r.doc_id, r.n_tokens, r.ids_crc32)) for r in got)) == sorted(map(repr, want))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)


def test_ids_are_read_without_a_shuffle(spark, make_docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(make_docs([(1, "x"), (2, "y z")]), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    plan = token_files.documents_in(token_files.read_token_files(spark, path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_empty_table(spark, make_docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(make_docs([(1, "x")]).limit(0), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_files.documents_in(token_files.read_token_files(spark, path)).count() == 0
