"""Exact products of integer matrices with seven half-size products per level."""

from __future__ import annotations

import numpy as np

LEAF = 16


def _padded(m: np.ndarray) -> np.ndarray:
    """``m`` with even sides, by a row or column of zeros where needed."""
    return np.pad(m, ((0, m.shape[0] % 2), (0, m.shape[1] % 2)))


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices.

    Recursion ends when a side has ``LEAF`` entries or fewer. Sums that leave the range
    of 64 bits on the way wrap around and back, so every product that fits is exact.
    """
    if min(*a.shape, b.shape[1]) <= LEAF:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = _padded(a), _padded(b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    diagonal = multiply(a11 + a22, b11 + b22)
    left = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    lower = multiply(a22, b21 - b11)
    upper = multiply(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = diagonal + lower - upper + multiply(a12 - a22, b21 + b22)
    out[:i, j:] = right + upper
    out[i:, :j] = left + lower
    out[i:, j:] = diagonal - left + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]
