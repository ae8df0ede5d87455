from __future__ import annotations

import math

import numpy as np
import pytest

from cinestat.llm import feast
from cinestat.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n int, entry string, whitened double"


def symmetric(values, seed=0):
    """A matrix with the given eigenvalues and random eigenvectors."""
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    made = axes * np.array(values, float) @ axes.T
    return (made + made.T) / 2


SPECTRA = {
    "flat": np.linspace(1.8e4, 1.9e4, 64),
    "one huge": [1e9, *np.linspace(1, 2, 40)],
    "falling": [2.0 ** -i for i in range(30)],
    "ties": [5.0] * 12 + [1.0] * 12,
    "tied at the end": [9.0, 8.0, *[3.0] * 20],
    "rank two": [4.0, 1.0] + [0.0] * 20,
    "single": [3.0],
    "zero": [0.0] * 5,
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_pairs_equal_a_full_decomposition(name):
    matrix = symmetric(SPECTRA[name])
    values, axes = feast.largest_pairs(matrix, 8)
    want = sorted((v for v in SPECTRA[name] if v), reverse=True)[:8]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13 * max(SPECTRA[name]))
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-13)
    assert np.abs(matrix @ axes - axes * values).max(initial=0) <= 1e-12 * max(SPECTRA[name])


def test_inertia_counts_eigenvalues():
    matrix = symmetric([-3, -1, 0.5, 2, 2, 7], seed=4)
    assert [feast.count_above(matrix, s) for s in (-4, -2, 0, 1, 3, 8)] == [6, 5, 4, 3, 1, 0]
    # No diagonal entry can be a pivot here.
    assert feast.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


@pytest.fixture(scope="module")
def odd_vectors():
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(7, vectors[7])] * 3 + [(None, vectors[9])]
    for i, entry in enumerate((None, math.nan, math.inf, -math.inf)):
        rows.append((1000 + i, [*vectors[0][:5], entry, *vectors[0][6:]]))
    return rows + [(2000, None)]


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, "x", 0.0) for i, v in rows], SCHEMA).repartition(5)


def test_whitened_values_equal_a_plain_computation(spark, odd_vectors):
    good = [(i, v) for i, v in odd_vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(1024 * float(c)) + 100000 for c in v] for _, v in good])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    plain = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    n, sums = len(x), x.sum(axis=0)
    want = sorted(
        (i or -1, k + 1, n, int(sum((n * int(e) - int(s)) ** 2 for e, s in zip(row, sums))), abs(white[k]), values[k])
        for (i, _), row, white in zip(good, x, plain)
        for k in range(8)
    )
    found = whiten(table(spark, odd_vectors)).collect()
    total = np.trace(np.cov(x.T, bias=True))
    got = sorted((r.vec_id or -1, r.component, r.n, r.deviation, abs(r.whitened), r.explained * total) for r in found)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4:] for r in got], [r[4:] for r in want], rtol=1e-9, atol=1e-9)
    assert {r.identity_error for r in found}.pop() < 1e-10
    # One sign for all rows.
    first = np.array([r.whitened for r in sorted((r for r in found if r.component == 1 and r.vec_id), key=lambda r: r.vec_id)])
    order = sorted((i, p[0]) for (i, _), p in zip(good, plain) if i)
    assert abs(np.corrcoef(first, [p for _, p in order])[0, 1]) > 0.999999


def test_deviation_beyond_64_bits_is_null(spark):
    rows = whiten(table(spark, [(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [0.0, 2.0])])).collect()
    assert {r.vec_id: r.deviation is None for r in rows} == {1: True, 2: True, 3: False}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, [])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(table(spark, rows)).collect() == []


def test_vectors_of_several_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="length"):
        whiten(table(spark, [(1, [0.5]), (2, [0.5, 0.5])]))
