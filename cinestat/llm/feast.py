"""The largest eigenvalues of a symmetric matrix by contour integration.

A contour around an interval of eigenvalues gives a projector onto their eigenvectors:
the integral of the shifted matrix' inverse, taken by quadrature. Applied to a few random
vectors again and again it leaves a basis of exactly that subspace, and a small problem
inside it yields the pairs. The signs of the pivots of a shifted matrix tell how many
eigenvalues an interval has, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of a contour; the lower half is its mirror image.
POINTS = 16
#: Passes after which an interval that doesn't settle is an error.
MOST_PASSES = 60


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``, by the inertia of the shifted matrix.

    The matrix is reduced by symmetric pivots, the largest first. Where no diagonal entry will do,
    a two by two pivot is taken, which always has one eigenvalue of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        off = np.abs(np.triu(rest, 1))
        if diagonal.max() >= 0.64 * off.max():
            chosen = [int(diagonal.argmax())]
            above += rest[chosen[0], chosen[0]] > 0
        else:
            chosen = list(np.unravel_index(off.argmax(), off.shape))
            above += 1
        left = np.delete(np.arange(len(rest)), chosen)
        pivot, side = rest[np.ix_(chosen, chosen)], rest[np.ix_(left, chosen)]
        if not pivot.any():
            break  # all that is left is zero: eigenvalues equal to the shift
        rest = rest[np.ix_(left, left)] - side @ np.linalg.solve(pivot, side.T)
    return int(above)


def project(matrix: np.ndarray, low: float, high: float, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` with what lies outside the eigenvectors of ``low`` to ``high`` damped away."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for k in range(POINTS):
        way = np.exp(1j * np.pi * (k + 0.5) / POINTS)
        solved = np.linalg.solve((centre + radius * way) * np.eye(len(matrix)) - matrix, vectors.astype(complex))
        total += (radius * way * solved).real / POINTS
    return total


def pairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, largest first, with their eigenvectors."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 8)))
    before = np.inf
    for _ in range(MOST_PASSES):
        basis = np.linalg.qr(project(matrix, low, high, basis))[0]
        inner = basis.T @ matrix @ basis
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        basis = basis @ turn
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        left = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0.0)
        # Done when all counted pairs are there and rounding keeps them from getting better.
        if len(inside) == count and left < 1e-11 * scale and left >= before / 4:
            return values[inside], basis[:, inside]
        before = left if len(inside) == count else np.inf
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def largest_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest positive eigenvalues, falling, and their orthonormal eigenvectors as columns.

    The range is searched from the top in intervals that halve their distance to zero, so that small
    eigenvalues next to a huge one keep their precision. Eigenvalues that are zero but for rounding are left out.
    """
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max(initial=0.0) * 1.01
    floor = top * size * 1e-14
    values, vectors, found = np.empty(0), np.empty((size, 0)), 0
    high = top
    while found < count and high > floor:
        low = max(high / 2, floor)
        inside = count_above(matrix, low) - found
        if found + inside > count:
            low, inside = cut(matrix, low, high, found, count)
        if inside:
            more, their = pairs_between(matrix, low, high, inside)
            values, vectors = np.concatenate([values, more]), np.hstack([vectors, their])
            found += inside
        high = low if low > floor else 0.0
    # Vectors of neighbouring intervals are made orthogonal to the last bit as well.
    vectors = np.linalg.qr(vectors)[0]
    return values[:count], vectors[:, :count]


def cut(matrix: np.ndarray, low: float, high: float, found: int, count: int) -> tuple[float, int]:
    """A higher lower end, with as few eigenvalues over the wanted ``count`` as ties allow."""
    over, under = low, high
    inside = count_above(matrix, low) - found
    while under - over > 1e-9 * high:
        middle = (over + under) / 2
        above = count_above(matrix, middle) - found
        if above < count - found:
            under = middle
        else:
            over, inside = middle, above
            if above == count - found:
                break
    return over, inside
