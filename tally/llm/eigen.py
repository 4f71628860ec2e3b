"""Leading eigenvectors of a small symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections. Counting negative pivots
(a Sturm sequence) tells how many eigenvalues lie below a number, which gives the leading ones
by bisection. Inverse iteration finds their vectors; those of close eigenvalues are made
orthogonal to each other at every step.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``q @ t @ q.T == matrix``."""
    a = np.array(matrix, float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if not length:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each of ``values``."""
    squares = np.concatenate([[0.0], beside**2])
    pivot = np.ones_like(values)
    count = np.zeros(len(values), int)
    for d, s in zip(diagonal, squares):
        pivot = d - values - s / pivot
        pivot = np.where(np.abs(pivot) < _TINY ** 0.5, -(_TINY**0.5), pivot)
        count += pivot < 0
    return count


def largest(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection down to neighbouring numbers."""
    around = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low = np.full(k, (diagonal - around).min())
    high = np.full(k, np.nextafter((diagonal + around).max(), np.inf))
    wanted = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        more = below(diagonal, beside, middle) > wanted
        high, low = np.where(more, middle, high), np.where(more, low, middle)


def _solved(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(t - value) x = right`` by elimination with row exchanges."""
    n = len(diagonal)
    least = _EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), _TINY)
    upper = np.zeros((n, 3))  # the diagonal and the two places right of it
    x = right.copy()
    row = np.array([diagonal[0] - value, beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        following = np.array([beside[i], diagonal[i + 1] - value, beside[i + 1] if i + 2 < n else 0.0])
        if abs(following[0]) > abs(row[0]):
            row, following = following, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        factor = following[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = np.array([following[1] - factor * row[1], following[2] - factor * row[2], 0.0])
    upper[-1] = [row[0] if abs(row[0]) >= least else least, 0, 0]
    for i in range(n - 1, -1, -1):
        x[i] -= upper[i, 1:] @ np.append(x[i + 1 : i + 3], [0, 0])[:2]
        x[i] /= upper[i, 0]
    return x


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, beside, q = tridiagonal(matrix)
    values = largest(diagonal, beside, k)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    vectors = np.zeros((len(diagonal), k))
    random = np.random.default_rng(1)
    first = 0
    for j in range(k):
        if j and values[j - 1] - values[j] > 1e-3 * size:
            first = j
        # Equal eigenvalues are moved apart a little, so that their solutions differ.
        value = values[j] - (j - first) * 4 * _EPS * size
        x = random.normal(size=len(diagonal))
        for _ in range(5):
            x = _solved(diagonal, beside, value, x / np.linalg.norm(x))
            for _ in range(2):
                near = vectors[:, first:j]
                x /= np.linalg.norm(x)
                x -= near @ (near.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    return values, q @ vectors
