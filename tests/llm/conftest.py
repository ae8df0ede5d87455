"""Small made-up document tables, among them the rows that upset operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept int, key_a string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) or (id, text, source) tuples, with columns whose names clash with internal ones."""

    def make(rows, parts=3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), "s", 1, "k", None) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, blanks, repeated rows, ties, odd white space and one very long text."""
    rng = random.Random(3)
    words = ["alpha", "beta", "Gamma", "delta", "été", "ÉTÉ", "x", "don't", "12", "$$$", "漢字"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = text(80)
    rows = [(i, text(rng.randint(1, 120)), f"s{i % 4}") for i in range(10, 40)]
    return rows + [
        (1, None, "s0"),
        (2, "", None),
        (3, " \t\n\x0b\f\r ", "s1"),
        (4, base, "s1"),
        (5, base, "s2"),
        (5, base, "s2"),
        (6, base.replace(" ", "\n"), "s2"),
        (7, base + "  ", "s2"),
        (None, base, "s3"),
        (None, None, None),
        (8, base.replace("alpha", "omega", 1), "s3"),
        (9, text(30000), "s0"),
        (41, "one two\x1cthree\x85four", "s0"),
    ]
