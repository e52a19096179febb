"""Exact polynomials, roots and whitened vectors, against plain arithmetic and numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from chatterlens.llm import real_roots, whitening

VECTORS = "vec_id long, embedding array<double>, n int, whitened string"


def _polynomial(matrix):
    moduli = real_roots.primes(real_roots.bits_needed(matrix) // 30 + 1)
    return real_roots.combine(zip(moduli, real_roots.polynomial_modulo(matrix, np.array(moduli)).tolist(), strict=True))


def test_polynomials_of_known_roots():
    assert _polynomial([[2, 1], [1, 2]]) == [3, -4, 1]
    assert _polynomial([[5, 0, 0], [0, 5, 0], [0, 0, 0]]) == [0, 25, -10, 1]
    big = 10**30
    assert [(float(r), k) for r, k in real_roots.largest_roots(_polynomial([[big, 0, 0], [0, 1, 0], [0, 0, big]]), 3)] == [(1e30, 2), (1.0, 1)]
    assert real_roots.largest_roots([0, 0, 1], 2) == []
    assert all(all(p % k for k in range(2, 200)) for p in real_roots.primes(50)) and len(set(real_roots.primes(3000))) == 3000


def test_products_are_exact():
    rng = random.Random(1)
    x = [[rng.choice([0, 1, -1, rng.randrange(-(1 << 44), 1 << 44)]) for _ in range(3)] for _ in range(200)]
    want = [[sum(r[i] * r[j] for r in x) for j in range(3)] for i in range(3)]
    assert whitening.exact_products(np.array(x)).tolist() == want


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 6)) * [1, 0.5, 3, 1, 0.2, 1] + [1e6, 0, -1e6, 0, 0, 0]
    values[:, 5] = values[:, 0]  # one direction without variance
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(k, v, k, "clash") for k, v in enumerate([*values.tolist(), *odd])] + [(None, values[0].tolist(), 1, None), (5, values[5].tolist(), 1, None)]
    vectors = whitening.usable(spark.createDataFrame(rows, VECTORS).repartition(4))
    fitted = whitening.fit(vectors, components=8)
    x = np.floor(64 * np.array([r[1] for r in rows if r[1] not in odd]))
    covariance = np.cov(x.T, bias=True)
    variances = np.linalg.eigvalsh(covariance)[::-1]
    assert fitted.n == len(x) == 402 and fitted.variances[:5] == pytest.approx(variances[:5]) and fitted.variances[5] == 0
    assert fitted.explained == pytest.approx(np.maximum(variances, 0) / np.trace(covariance), abs=1e-12)
    assert fitted.components[:5] @ covariance == pytest.approx(fitted.variances[:5, None] * fitted.components[:5], abs=1e-5)
    whitened = whitening.apply(vectors, fitted)
    got = {(r.vec_id, r.deviation): r.whitened for r in whitened.collect()}
    sums = [int(v) for v in x.sum(axis=0)]
    for k in range(400):
        deviation = sum((402 * int(v) - s) ** 2 for v, s in zip(x[k], sums, strict=True))
        want = (x[k] - x.mean(axis=0)) @ fitted.components[:5].T / np.sqrt(fitted.variances[:5])
        assert got[k, deviation][:5] == pytest.approx(want, abs=1e-6) and got[k, deviation][5] is None
    assert whitening.identity_error(whitened, fitted) < 1e-9


def test_empty_single_and_equal_vectors(spark):
    assert whitening.fit(whitening.usable(spark.createDataFrame([], VECTORS))) is None
    for rows in ([(1, [1.0, 2.0], None, None)], [(1, [1.0, 2.0], None, None)] * 3):
        vectors = whitening.usable(spark.createDataFrame(rows, VECTORS))
        fitted = whitening.fit(vectors)
        assert [(r.deviation, r.whitened) for r in whitening.apply(vectors, fitted).collect()] == [(0, [None, None])] * len(rows)
        assert whitening.identity_error(whitening.apply(vectors, fitted), fitted) == 0
