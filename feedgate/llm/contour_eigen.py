"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST).

The wanted part of the spectrum is cut into intervals of few eigenvalues. For each,
an integral of the resolvent around the interval, taken as a sum over a few complex
shifts, projects vectors onto the interval's eigenvectors, and a Rayleigh-Ritz step
extracts them. How many eigenvalues lie below a shift is known beforehand from the
inertia of the shifted matrix, so none can be missed unseen.
"""

from __future__ import annotations

import numpy as np

SHIFTS = 12
PER_INTERVAL = 8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed the shift: the positive pivots of the shifted matrix (Sylvester's law)."""
    smallest = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, e in zip((diagonal - shift).tolist(), [0.0, *off.tolist()]):
        pivot = d - e * e / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        above += pivot > 0
    return above


def intervals(diagonal: np.ndarray, off: np.ndarray, wanted: int, scale: float) -> list[tuple[float, float, int]]:
    """Intervals ``low, high, count`` from the top down that hold at least the ``wanted`` greatest eigenvalues."""
    out, held = [], 0
    open_ = [(-1.01 * scale, 1.01 * scale, 0, len(diagonal))]  # with how many lie above each end
    while open_ and held < wanted:
        low, high, above, upto = open_.pop()
        if upto == above:
            continue
        if upto - above <= PER_INTERVAL or high - low < 1e-13 * scale:
            out.append((low, high, upto - above))
            held += upto - above
            continue
        middle = (low + high) / 2
        inside = count_above(diagonal, off, middle)
        open_ += [(low, middle, inside, upto), (middle, high, above, inside)]
    return out


def in_interval(matrix: np.ndarray, low: float, high: float, count: int, columns: int, scale: float) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    radius = max((high - low) / 2, 1e-12 * scale)
    turns = np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    shifted = [(low + high) / 2 * np.eye(size) + radius * t * np.eye(size) - matrix for t in turns]
    basis = np.random.default_rng(7).standard_normal((size, columns))
    for _ in range(40):
        projected = sum((t * np.linalg.solve(a, basis)).real for t, a in zip(turns, shifted))
        basis, _ = np.linalg.qr(projected)
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        nearest = np.argsort(np.maximum(low - values, values - high))[:count]
        found = basis[:, nearest]
        if np.abs(matrix @ found - found * values[nearest]).max() <= 4e-15 * scale * size ** 0.5:
            break
    return found


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, off = tridiagonal(matrix)
    found = []
    for low, high, count in intervals(diagonal, off, wanted, scale):
        # Room for the eigenvalues around the interval, which the integral damps least.
        margin = (high - low) / 4
        around = count_above(diagonal, off, low - margin) - count_above(diagonal, off, high + margin)
        found.append(in_interval(matrix, low, high, count, min(len(matrix), max(around, count) + 4), scale))
    basis, _ = np.linalg.qr(np.hstack(found))
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    values, vectors = values[order], basis @ rotation[:, order]
    margin = 1e-9 * scale
    if count_above(diagonal, off, float(values[-1]) + margin) > (values > values[-1] + margin).sum():
        raise ArithmeticError("the integration missed an eigenvalue")
    return values, vectors
