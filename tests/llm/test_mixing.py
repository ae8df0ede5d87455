from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

from cinestat.llm import mixing


def test_targets_share_everything_and_stop_at_three_times_the_size():
    targets = mixing.fill_targets({"a": 10, "b": 500, "c": 490, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5})
    assert targets == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3, None: 0})


def test_flight_keeps_totals_and_chances():
    rng = random.Random(5)
    sizes = [rng.randint(1, 900) for _ in range(60)]
    counts = [0] * 60
    for _ in range(3000):
        chances = mixing.flight(sizes, [0.3] * 60, rng)
        assert sum(chances) == pytest.approx(18) and sum(map(lambda s, p: s * p, sizes, chances)) == pytest.approx(0.3 * sum(sizes))
        assert sum(0 < p < 1 for p in chances) <= 2
        counts = [c + p for c, p in zip(counts, chances)]
    assert all(abs(c / 3000 - 0.3) < 0.05 for c in counts)


def test_sources_come_near_their_targets(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 64)
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 90), None if i % 5 == 4 else f"s{i % 5}") for i in range(1500)]
    rows += [(7, "again " * 9, "s1")] * 400
    runs = [mixing.mix_sources(make_docs(rows, parts), (5, 2, 1)).collect() for parts in (2, 7)]
    assert len({tuple(sorted(map(repr, r))) for r in runs}) == 1 and len(runs[0]) == len(rows)
    for source in {r.source for r in runs[0]}:
        own = [r for r in runs[0] if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, abs=2)
        assert sum(r.size for r in own) == own[0].source_size and max(r.copies for r in own) <= 3


def test_mix_repeats_rows_with_all_columns(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    plan = mixing.mix_sources(docs, (5, 2, 1)).collect()
    mixed = mixing.mixed_documents(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_empty_and_wordless_tables(make_docs):
    assert mixing.mix_sources(make_docs([(1, "x")]).limit(0), (5, 2, 1)).count() == 0
    assert [r.copies for r in mixing.mix_sources(make_docs([(1, None), (2, "")]), (5, 2, 1)).collect()] == [0, 0]


def test_blocks_of_one_source_go_to_several_tasks(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 16)
    fly = mixing.block_flight

    def with_task(seed):
        inner = fly(seed)

        def note(key, block):
            block = inner(key, block)
            block["size"] = TaskContext.get().partitionId()
            return block

        return note

    monkeypatch.setattr(mixing, "block_flight", with_task)
    docs = make_docs([(i, f"word {i}") for i in range(900)])
    open_ = docs.selectExpr("0 as stratum", "doc_id as key_a", "0 as key_b", "2L as size", "0.5D as chance")
    with_aqe = docs.sparkSession.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    docs.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        seen = mixing.settle(open_, 7).select("size").distinct().collect()
    finally:
        docs.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    assert len(seen) > 1


def test_landing_makes_up_for_one_long_document():
    rng = random.Random(8)
    sizes = [5000] + [rng.randint(20, 300) for _ in range(70)]
    for chance in (0.3, 0.5, 0.76):
        landed = mixing.land(sizes, [chance] * len(sizes))
        assert set(landed) <= {0.0, 1.0}
        assert sum(s * p for s, p in zip(sizes, landed)) == pytest.approx(chance * sum(sizes), abs=5)
