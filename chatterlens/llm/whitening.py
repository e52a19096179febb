"""Whitening of embeddings with components that are exact up to the last rounding.

Entries become whole numbers, so their scatter matrix is summed exactly, whatever the order of the
rows and however far the vectors lie from zero.  Its characteristic polynomial is computed modulo
many primes, a few per task, and its roots are isolated with integers (see `real_roots`).  Each
root's components come from the null space that it opens.  Only the scatter matrix, whose size is
the square of the vectors' length, leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm import real_roots

#: An entry c counts as floor(STEPS * c); adding a constant would change no result.
STEPS = 64
#: Larger entries count as not finite; products of smaller ones fit the sums below.
LARGEST = float(1 << 38)
_ROWS = 1 << 14
_PRIMES_A_TASK = 16
_SUM = "i int, j int, total decimal(38,0)"
WHITENED = "vec_id long, deviation long, whitened array<double>"


@dataclass
class Whitening:
    """A fitted whitening: `sums` are those of the whole numbers, components lie in rows."""

    length: int
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray  # of each component; 0 where the vectors don't vary
    explained: np.ndarray  # each one's share of all variance; empty if there is none


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has no null, infinite or missing entry, and the usual length.

    That is the most frequent length, the smallest of equally frequent ones."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))  # NaN is above all numbers
    found = vectors.select("vec_id", "embedding").where(sound & (F.size("embedding") > 0))
    usual = found.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return found.join(F.broadcast(usual.select("length")), F.size("embedding") == F.col("length"), "left_semi")


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and floor(STEPS * entry) of some rows at a time."""
    for batch in batches:
        for k in range(0, batch.num_rows, _ROWS):
            part = batch.slice(k, _ROWS)
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column("vec_id").cast(pa.int64()), np.floor(STEPS * entries).astype(np.int64).reshape(part.num_rows, -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x as Python integers.

    Numbers are cut into digits of 20 bits, whose products the floating-point unit sums exactly."""
    digits, left = [], x
    while not digits or left.any():
        low = left if np.abs(left).max(initial=0) < 1 << 19 else left & 0xFFFFF
        digits.append(low.astype(np.float64))
        left = (left - low) >> 20
    total = 0
    for a, left in enumerate(digits):
        for b, right in enumerate(digits):
            own = sum((left[k : k + 4096].T @ right[k : k + 4096]).astype(np.int64) for k in range(0, len(x), 4096))
            total = total + own.astype(object) * (1 << 20 * (a + b))
    return total


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums of their whole numbers, and n * n times their covariance, all exact."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for _, x in _whole_numbers(batches):
            n += len(x)
            # A column of ones adds the sums and the number of rows to the products.
            total = total + exact_products(np.c_[x, np.ones(len(x), dtype=np.int64)])
        if n:
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "total"])

    rows = vectors.mapInArrow(add_up, _SUM).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return 0, np.zeros(0, dtype=object), np.zeros((0, 0), dtype=object)
    d = max(r.j for r in rows)
    full = np.zeros((d + 1, d + 1), dtype=object)
    for r in rows:
        full[r.i, r.j] = full[r.j, r.i] = int(r.total)
    n, sums = full[d, d], full[:d, d]
    return n, sums, n * full[:d, :d] - np.outer(sums, sums)


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients, constant first; each task computes them modulo some of the primes."""
    moduli = real_roots.primes(real_roots.bits_needed(matrix) // 30 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _PRIMES_A_TASK):
                own = batch.column(0).slice(k, _PRIMES_A_TASK)
                found = real_roots.polynomial_modulo(matrix, own.to_numpy(zero_copy_only=False))
                yield pa.record_batch([own, pa.array(found.tolist(), pa.list_(pa.int64()))], names=["prime", "found"])

    tasks = -(-len(moduli) // _PRIMES_A_TASK)
    primes = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(tasks)
    return real_roots.combine((r.prime, r.found) for r in primes.mapInArrow(run, "prime long, found array<long>").collect())


def _components(spark: SparkSession, matrix: list[list[int]], roots: list[tuple[Decimal, int]]) -> np.ndarray:
    """Unit vectors of all roots in their order; each root is a row of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = real_roots.null_space(matrix, Decimal(r["root"]), r["times"])
                yield pa.record_batch([pa.array([r["place"]] * len(found)), pa.array(found.tolist())], names=["place", "component"])

    rows = [(k, str(root), times) for k, (root, times) in enumerate(roots)]
    todo = spark.createDataFrame(rows, "place long, root string, times int").repartition(min(len(rows), 16))
    found = todo.mapInArrow(run, "place long, component array<double>").collect()
    return np.array([r.component for r in sorted(found, key=lambda r: r.place)])


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit a whitening to all usable vectors; None if there are none.

    Components are numbered by falling variance.  Where the vectors vary in fewer directions, the
    others have variance 0 and no component (zeros)."""
    spark = vectors.sparkSession
    n, sums, matrix = scatter(vectors)
    if not n:
        return None
    d = len(sums)
    found, variances = np.zeros((min(components, d), d)), np.zeros(min(components, d))
    matrix, total = matrix.tolist(), int(np.trace(matrix))
    explained = np.zeros(len(found) if total else 0)
    if total:
        roots = real_roots.largest_roots(characteristic_polynomial(spark, matrix), components)
        each = [root for root, times in roots for _ in range(times)][:components]
        found[: len(each)] = _components(spark, matrix, roots)[:components]
        variances[: len(each)] = [float(root / n / n) for root in each]
        explained[: len(each)] = [float(root / total) for root in each]
    return Whitening(d, n, sums, found, variances, explained)


def apply(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """`vec_id, deviation, whitened` of usable vectors.

    `deviation` is the sum over entries of (n * x - their sum) ** 2, null beyond 64 bits; `whitened`
    has the value along each component over its standard deviation, null where that is 0."""
    n, sums = fitted.n, fitted.sums
    some = fitted.variances > 0
    factors = np.where(some, 1 / np.sqrt(np.where(some, fitted.variances, 1)), np.nan)
    project = fitted.components.T * np.where(some, factors, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _whole_numbers(batches):
            far = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
            if far * far * len(sums) < 1 << 63:
                away = n * x - sums.astype(np.int64)
                deviation = pa.array((away * away).sum(axis=1))
            else:
                away = n * x.astype(object) - sums
                deviation = pa.array([int(v) if v < 1 << 63 else None for v in (away * away).sum(axis=1)], pa.int64())
            values = away.astype(np.float64) / n @ project
            flat = pa.array(values.ravel(), mask=np.broadcast_to(~some, values.shape).ravel())
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(some), pa.int32()), flat)
            yield pa.record_batch([ids, deviation, whitened], names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, WHITENED)


def identity_error(whitened: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity: its largest absolute difference."""
    size = int((fitted.variances > 0).sum())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            own = batch.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :size]
            own = np.c_[own, np.ones(len(own))]
            total += own.T @ own
        i, j = np.triu_indices(size + 1)
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "total"])

    if not size:
        return 0.0
    rows = whitened.select("whitened").mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    full = np.zeros((size + 1, size + 1))
    for r in rows:
        full[r.i, r.j] = full[r.j, r.i] = r.total / fitted.n
    return float(np.abs(full[:size, :size] - np.outer(full[size, :size], full[size, :size]) - np.eye(size)).max())
