from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from cinestat.llm import substrings
from cinestat.llm.common import document_key


def plain(rows, length=100):
    """The same by a table of all strings seen so far."""
    seen, out = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytearray(b for b, g in zip(data, gone) if not g)))
    return out


def test_stretches_of_a_long_text_sample_the_same_places(monkeypatch):
    data = np.frombuffer(random.Random(2).randbytes(9000) + b" " * 1500, np.uint8)
    places = lambda: {int(i) for at, _, _ in substrings.sample_text(data, 100) for i in at}
    whole = places()
    monkeypatch.setattr(substrings, "STRETCH", 1 << 10)
    assert places() == whole


def test_edits_at_the_ends_of_stretches_stay(make_docs, monkeypatch):
    monkeypatch.setattr(substrings, "STRETCH", 1 << 10)
    for name in ("POWER", "INVERSE"):
        monkeypatch.setattr(substrings, name, getattr(substrings, name)[: 1 << 20])
    # Worker processes import modules anew, so the small stretch must travel with the functions.
    cloudpickle.register_pickle_by_value(substrings)
    try:
        rng = random.Random(6)
        text = "".join(rng.choice("abcdefgh ") for _ in range(9000))
        step = substrings.STRETCH - 99
        edited = list(text)
        for end in range(step, 9000, step):
            for near in (-40, 60, 140):
                edited[end + near] = "#"
        rows = [(1, text), (2, "".join(edited)), (3, "".join(edited).replace("#", "%"))]
        got = substrings.remove_repeated_strings(make_docs(rows, 1)).orderBy("doc_id").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(substrings)
    assert [tuple(r) for r in got] == plain(rows)


@pytest.mark.parametrize("crowd", [substrings.CROWD, 2])
def test_removal_equals_a_table_of_all_strings(make_docs, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    rng = random.Random(9)
    text = lambda n, letters="abcdé \n": "".join(rng.choice(letters) for _ in range(n))
    passages = [text(n) for n in (99, 100, 101, 130, 200, 700)]
    rows = [(i, text(rng.randint(0, 150)) + rng.choice(passages) + text(rng.randint(0, 9)) + rng.choice(passages)) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "x" * 99), (103, "x" * 700), (104, "x" * 100), (105, "ab" * 400), (106, text(3000))]
    rows += [(110 + i, rows[i][1]) for i in range(12)]
    rows += [(130 + i, r[1][:90] + "#" + r[1][91:]) for i, r in enumerate(rows[:20])]
    got = substrings.remove_repeated_strings(make_docs(rows, 4)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == plain(rows)


def test_a_passage_in_very_many_texts_fills_no_bucket(make_docs, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", 20)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    notice, passage = text(60), text(130)
    rows = [(i, text(150) + (notice if i % 3 else passage) + text(150)) for i in range(600)]
    docs = make_docs(rows, 4)
    keyed = docs.select("doc_id", document_key(docs)[0], "text")
    sampled = substrings.sample_texts(keyed, 100)
    assert sampled.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 4
    places = substrings.rank_places(sampled).filter("not whole")
    assert places.groupBy("gram").count().agg(F.max("count")).first()[0] >= 200
    cut = substrings.cut_strings(keyed, places, 100)
    assert cut.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20
    got = substrings.remove_repeated_strings(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == plain(rows)


def test_odd_rows(spark, make_docs, odd_rows):
    got = substrings.remove_repeated_strings(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert sorted(map(repr, (r.doc_id for r in got))) == sorted(repr(r[0]) for r in odd_rows)
    assert substrings.remove_repeated_strings(make_docs([(1, "x")]).limit(0)).count() == 0
