"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST; Polizzi, 2009).

The integral of the resolvent around an interval of the real line projects any
vector onto the eigenvectors whose values lie in the interval.  A few nodes on
the circle around it approximate the integral, each one a linear system with the
matrix shifted by a complex number; the Rayleigh-Ritz procedure takes the
eigenvectors out of the projected vectors, which then are projected again.  How
many eigenvalues the interval holds is known beforehand from the inertia of
shifted matrices, so none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
MOST_PASSES = 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy()


def n_above(diagonal: np.ndarray, off_diagonal: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).tiny
    pivot, above = 1.0, 0
    for d, off in zip(diagonal.tolist(), [0.0, *off_diagonal.tolist()]):
        pivot = d - shift - off * off / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += pivot > 0
    return above


def cut_below(n: int, diagonal: np.ndarray, off_diagonal: np.ndarray, low: float, high: float) -> tuple[float, int]:
    """A number with ``n`` eigenvalues above it, and ``n``; more if the next are equal to the last of them."""
    while (middle := (low + high) / 2) not in (low, high):
        if (above := n_above(diagonal, off_diagonal, middle)) == n:
            return middle, n
        low, high = (middle, high) if above > n else (low, middle)
    return low, n_above(diagonal, off_diagonal, low)


def _projected(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """Vectors projected onto the eigenvectors of an interval, by Gauss-Legendre quadrature of half the circle around it."""
    middle, radius, total = (low + high) / 2, (high - low) / 2, np.zeros_like(vectors)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES)):
        direction = np.exp(0.5j * np.pi * (1 - node))
        shifted = (middle + radius * direction) * np.eye(len(matrix)) - matrix
        total += weight * radius / 2 * (direction * np.linalg.solve(shifted, vectors.astype(complex))).real
    return total


def largest_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns.

    All of them if the matrix has fewer.  They are exact to double precision.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    n = min(n, size)
    if not n or not scale:
        return np.zeros(n), np.eye(size)[:, :n]
    diagonal, off_diagonal = tridiagonal(matrix)
    low, inside = cut_below(n, diagonal, off_diagonal, -1.01 * scale, 1.01 * scale)
    high, _ = cut_below(0, diagonal, off_diagonal, low, 1.01 * scale)
    high += (high - low) / 100
    vectors = np.random.default_rng(1).standard_normal((size, min(size, 2 * inside + 4)))
    best = None
    for _ in range(MOST_PASSES):
        basis, _ = np.linalg.qr(_projected(matrix, vectors, low, high))
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turn
        found = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(found) != inside:
            continue
        error = np.abs(matrix @ vectors[:, found] - values[found] * vectors[:, found]).max()
        if best and error >= best[0] / 2:
            break
        best = error, values[found], vectors[:, found]
    if not best or best[0] > 1e-10 * scale:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but their vectors were not found")
    return best[1][:n], best[2][:, :n]
