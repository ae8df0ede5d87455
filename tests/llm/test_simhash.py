from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cinestat.llm import simhash
from cinestat.llm.components import connected_components


def plain_fingerprint(text, n=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius):
    """The smallest reachable position, comparing every pair."""
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprints_equal_a_plain_computation(odd_rows):
    for _, text, _ in odd_rows[:45]:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("total", [10, 10**6, 10**9])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, total):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    rng = random.Random(total)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains: each is a few bits away from an earlier one
        base = rng.choice(values)
        values.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(v,) for v in signed], "fp long").repartition(4)
    roots = {r.node: r.root for r in connected_components(simhash.near_links(distinct, 4, total)).collect()}
    got, want = [roots.get(v, v) for v in signed], components(values, 4)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_documents_get_the_smallest_reachable_id(make_docs, odd_rows):
    values = [plain_fingerprint(t) for _, t, _ in odd_rows]
    label = components(values, 4)
    smallest = {x: min((i for (i, _, _), y in zip(odd_rows, label) if y == x and i is not None), default=None) for x in label}
    got = simhash.near_duplicates(make_docs(odd_rows)).select("doc_id", "fp", "component_id").collect()
    want = [(i, np.uint64(v).astype(np.int64).item(), smallest[x]) for (i, _, _), v, x in zip(odd_rows, values, label)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    left = simhash.drop_near_duplicates(make_docs(odd_rows))
    assert left.count() == len(set(label))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_unlike_texts_without_an_id_of_their_own_stay(make_docs, doc_id):
    texts = ["the quick brown fox jumps over the lazy dog", "rain fell on the harbour all through the night"]
    left = simhash.drop_near_duplicates(make_docs([(doc_id, t) for t in texts] + [(doc_id, texts[0])]))
    assert sorted(r.text for r in left.collect()) == texts[::-1]


def test_long_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.root for r in connected_components(links).collect()} == {0}


def test_empty_table(make_docs):
    assert simhash.drop_near_duplicates(make_docs([(1, "x")]).limit(0)).count() == 0
