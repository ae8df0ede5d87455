from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinestat.llm import minhash


def plain_set(text, n=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def plain_labels(texts, percent=80):
    """The component of each text as its first position, comparing every pair."""
    sets, label = [plain_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def expected(rows):
    label = plain_labels([t for _, t, *_ in rows])
    ids = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None) for x in label}
    return sorted(((r[0], len(plain_set(r[1])), ids[x]) for r, x in zip(rows, label)), key=repr)


@pytest.fixture(scope="module")
def families():
    """Made-up families of edited copies, chains of small edits, and texts that share half of their words."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for size in (5, 12, 60, 200):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randrange(1, 2 + size // 25)):
                    copy[rng.randrange(size)] = word()
                texts.append(copy)
                if rng.random() < 0.5:
                    base = copy
    common = [word() for _ in range(40)]
    texts += [common + [word() for _ in range(rng.randrange(8, 40))] for _ in range(150)]
    rng.shuffle(texts)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize("most_apart", [64, 4])
def test_components_equal_those_of_all_pairs(make_docs, families, monkeypatch, most_apart):
    monkeypatch.setattr(minhash, "MOST_APART", most_apart)
    monkeypatch.setattr(minhash, "STAR_ROWS", 5)
    found = minhash.near_duplicates(make_docs(families), shingle=4).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected(families)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_bucket_keeps_links_of_texts_that_share_no_other_band(make_docs, monkeypatch):
    monkeypatch.setattr(minhash, "MOST_APART", 4)
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(60)] for _ in range(40)]
    # Each text once more, with other words at its end.
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + [t[:-3] + ["x", "y", "z"] for t in texts])]
    marked = minhash.shingle_sets(make_docs(rows), 4)
    one_shared = F.transform("bands", lambda key, i: F.when(i == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("row", i)))
    marked = marked.withColumn("bands", one_shared).checkpoint()
    links = minhash.near_links(marked, marked.select(F.col("row").alias("node")), 80)
    ids = {r.row: r.doc_id for r in marked.select("row", "doc_id").collect()}
    assert {tuple(sorted((ids[r.a], ids[r.b]))) for r in links.collect()} == {(i, i + 40) for i in range(40)}


def test_odd_rows(make_docs, odd_rows):
    found = minhash.near_duplicates(make_docs(odd_rows), shingle=4).collect()
    # Blank texts are linked with nothing; those without an id have no component name either.
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=repr) == expected(odd_rows)
    labels = plain_labels([t for _, t, *_ in odd_rows])
    assert sum(r.kept for r in found) == len(set(labels))


def test_empty_table(make_docs):
    assert minhash.near_duplicates(make_docs([(1, "x")]).limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 40, 3000])
def test_signatures_agree_as_often_as_sets_overlap(size):
    rng = np.random.default_rng(size)
    agreed, bits, apart = [], [], max(size // 8, 1)
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        sides = [np.sort(union[apart:]), np.sort(union[: size - apart])]
        agreed.append((minhash.signature(sides[0]) == minhash.signature(sides[1])).mean())
        left, right = (minhash.bands_and_bits(side)[1] for side in sides)
        bits.append(1 - np.bitwise_count(left ^ right).sum() / minhash.BINS)
    overlap = (size - 2 * apart) / size
    assert abs(np.mean(agreed) - overlap) < 0.03
    assert abs(np.mean(bits) - (1 + overlap) / 2) < 0.03


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (1, 150, 4000):
        union = rng.integers(0, 2**64, size + 60, np.uint64)
        left, right = union[30:], union[:-30]
        differing = np.bitwise_count(minhash.parity_sketch(left) ^ minhash.parity_sketch(right)).sum()
        assert 40 <= differing <= 60
