"""Characteristic polynomials of symmetric integer matrices, their roots and null spaces, exactly.

The polynomial is computed modulo many primes (reduction to Hessenberg form, then a recurrence)
and put together by the Chinese remainder theorem.  All of its roots are real, so by Descartes'
rule the sign changes of its coefficients, moved to a point, count the roots beyond that point.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import pairwise

import numpy as np

#: Roots are found to within the largest one divided by 2 ** PRECISION.
PRECISION = 160
_DIGITS = 90


def primes(count: int) -> list[int]:
    """The largest primes under 2 ** 31, falling."""
    small = np.ones(1 << 16, dtype=bool)
    small[:2] = False
    for k in range(2, 1 << 8):
        if small[k]:
            small[k * k :: k] = False
    small, found, high = np.flatnonzero(small), [], 1 << 31
    while len(found) < count:
        low = high - (1 << 16)
        stays = np.ones(high - low, dtype=bool)
        for p in small.tolist():
            stays[-low % p :: p] = False
        found += (low + np.flatnonzero(stays)[::-1]).tolist()
        high = low
    return found[:count]


def _inverse(values: np.ndarray, p: np.ndarray) -> np.ndarray:
    """values ** (p - 2) modulo p, which is 0 for 0."""
    out, power, left = np.ones_like(values), values.copy(), p - 2
    while left.any():
        out = np.where(left & 1, out * power % p, out)
        power = power * power % p
        left = left >> 1
    return out


def polynomial_modulo(matrix: list[list[int]], moduli: np.ndarray) -> np.ndarray:
    """Coefficients, constant first, of det(x - matrix) modulo each prime; one row per prime."""
    p, d, each = moduli.astype(np.int64), len(matrix), np.arange(len(moduli))
    exact = np.array(matrix, dtype=object)
    a = np.stack([(exact % int(q)).astype(np.int64) for q in p])
    column, cube = p[:, None], p[:, None, None]
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(a[:, k + 1 :, k] != 0, axis=1)
        rows = a[each, k + 1].copy()
        a[each, k + 1], a[each, pivot] = a[each, pivot], rows
        columns = a[each, :, k + 1].copy()
        a[each, :, k + 1], a[each, :, pivot] = a[each, :, pivot], columns
        factor = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], p)[:, None] % column
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, None, k + 1] % cube) % cube
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factor[:, None] % cube).sum(axis=2)) % column
    grown = np.zeros((d + 1, len(p), d + 1), dtype=np.int64)
    grown[0, :, 0] = 1
    for k in range(d):
        grown[k + 1, :, 1:] = grown[k, :, :-1]
        grown[k + 1] = (grown[k + 1] - a[:, k, k, None] * grown[k]) % column
        below = np.ones(len(p), dtype=np.int64)
        for j in range(k - 1, -1, -1):
            below = below * a[:, j + 1, j] % p
            grown[k + 1] = (grown[k + 1] - (a[:, j, k] * below % p)[:, None] * grown[j]) % column
    return grown[d]


def combine(remainders: Iterator[tuple[int, list[int]]]) -> list[int]:
    """The integers of least size with these remainders, given as (prime, remainders)."""
    product, values = 1, None
    for p, found in remainders:
        found = np.array(found, dtype=object)
        values = found if values is None else values + product * ((found - values) * pow(product, -1, p) % p)
        product *= p
    return [int(v) - product if 2 * v > product else int(v) for v in values]


def bits_needed(matrix: list[list[int]]) -> int:
    """Bits that hold twice any coefficient of a matrix without negative roots."""
    d = len(matrix)
    return d * (1 + sum(matrix[k][k] for k in range(d)) // d + 1).bit_length() + 2


def _roots_beyond(coefficients: list[int], point: int) -> int:
    c = list(coefficients)
    for k in range(len(c) - 1):
        for j in range(len(c) - 2, k - 1, -1):
            c[j] += point * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in pairwise(signs))


def _value(coefficients: list[int], point: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * point + c
    return total


def largest_roots(coefficients: list[int], count: int) -> list[tuple[Decimal, int]]:
    """The largest roots above 0 and how often each counts, falling, until `count` are found.

    All roots must be real and none negative.  Those closer together than PRECISION allows are
    one root that counts several times."""
    d = len(coefficients) - 1
    most = -coefficients[-2]  # the sum of all roots
    if most <= 0:
        return []
    scale = max(0, PRECISION - most.bit_length())
    scaled = [c << scale * (d - k) for k, c in enumerate(coefficients)]
    found, left = [], count
    open_ranges = [(0, (most << scale) + 1, _roots_beyond(scaled, 0), 0)]
    while open_ranges and left > 0:
        low, high, above_low, above_high = open_ranges.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside == 1 or high - low == 1:
            sign = _value(scaled, high) > 0
            while inside == 1 and high - low > 1:  # a single root: the sign tells its side
                middle = (low + high) // 2
                value = _value(scaled, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
            with localcontext(prec=_DIGITS):
                found.append((Decimal(high) / (1 << scale), inside))
            left -= inside
            continue
        middle = (low + high) // 2
        above = _roots_beyond(scaled, middle)
        open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: list[list[int]], root: Decimal, size: int) -> np.ndarray:
    """`size` orthogonal unit vectors (rows) that the matrix stretches by `root`, in double precision.

    Inverse iteration with many digits: the matrix less its root all but loses its rank, and
    solving with it turns any start towards the null space."""
    d = len(matrix)
    with localcontext(prec=_DIGITS):
        a = np.array([[Decimal(v) for v in row] for row in matrix], dtype=object)
        a[np.arange(d), np.arange(d)] -= root
        tiny = max(abs(root), Decimal(1)).scaleb(-_DIGITS + 5)
        rng = np.random.default_rng(1)
        b = np.array([[Decimal(int(v)) for v in row] for row in rng.integers(-999, 1000, (d, size))], dtype=object)
        order = np.arange(d)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        for _ in range(2):
            b = b[order]
            for k in range(d):
                b[k + 1 :] -= np.outer(a[k + 1 :, k], b[k])
            for k in range(d - 1, -1, -1):
                b[k] /= a[k, k]
                b[:k] -= np.outer(a[:k, k], b[k])
            for j in range(size):
                for i in range(j):
                    b[:, j] -= b[:, i] * (b[:, i] @ b[:, j])
                b[:, j] /= (b[:, j] @ b[:, j]).sqrt()
    out = b.T.astype(float)
    return out * np.sign(out[np.arange(size), np.abs(out).argmax(axis=1)])[:, None]
