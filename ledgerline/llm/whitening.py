"""Whitening of vectors by components that are computed exactly.

Vectors become whole numbers, so their scatter matrix is exact.  Its characteristic polynomial
is computed modulo many primes, by reduction to Hessenberg form, and put together by the Chinese
remainder theorem.  The variances are its roots: they are all real, so the sign changes of
the shifted polynomial count the roots beyond a point, and bisection isolates them.  Each root then
gives its components by inverse iteration, in whole numbers of many digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import finite_vectors
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

COMPONENTS = 32
# Steps of an entry's unit.
SCALE = 64
PRIMES_BELOW = 1 << 31
# Binary places of the roots, and of the vectors that inverse iteration works on.
ROOT_BITS, VECTOR_BITS = 160, 200
# Sums leave the tasks in parts of so many bits, which Spark adds up without overflow.
LIMB = 40


# -- exact sums --------------------------------------------------------------------

def _whole(column: pa.Array) -> np.ndarray:
    """Entries in whole steps, one row per vector."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, steps``: each entry rounded down to whole steps."""
    return finite_vectors(vectors).select(
        "vec_id", F.transform("vector", lambda c: F.floor(c * SCALE).cast("long")).alias("steps"))


def product_sums(rows: DataFrame) -> np.ndarray:
    """The exact matrix of the sums of ``a * b`` over all rows of ``steps``, for each pair of entries.

    An entry that is always 1 comes first: its products are the number of rows and the sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _whole(batch.column(0))
            x = np.column_stack([np.ones(len(x), x.dtype), x])
            if float(np.abs(x.astype(float)).max()) ** 2 * len(x) < 2 ** 53:
                products = (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
            else:
                products = x.T.astype(object) @ x.astype(object)
            total = products if total is None else total + products
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = total[i, j]
            mask = (1 << LIMB) - 1
            parts = [values & mask, values >> LIMB & mask, values >> 2 * LIMB]
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in (i, j, *parts)], ["i", "j", "a", "b", "c"])

    sums = (rows.select("steps").mapInArrow(add, "i long, j long, a long, b long, c long")
            .groupBy("i", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum("c").alias("c")).collect())
    size = max((r["j"] for r in sums), default=-1) + 1
    matrix = np.zeros((size, size), object)
    for r in sums:
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = r["a"] + (r["b"] << LIMB) + (r["c"] << 2 * LIMB)
    return matrix


# -- characteristic polynomial -------------------------------------------------------

def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``."""
    found: list[int] = []
    small = np.ones(isqrt(top) + 1, bool)
    small[:2] = False
    for i in range(2, isqrt(len(small)) + 1):
        if small[i]:
            small[i * i::i] = False
    small = np.flatnonzero(small)
    width = 1 << 16
    while len(found) < count:
        start = top - width
        block = np.ones(width, bool)
        for p in small:
            block[-start % p::p] = False
        found += (np.flatnonzero(block)[::-1] + start).tolist()
        top = start
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients modulo ``p`` of the characteristic polynomial, the constant first."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + below[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        u = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - u[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * u % p).sum(1)) % p
    # Row k holds the polynomial of the leading k by k block.
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(n):
        product, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            weights[i] = product * int(h[i, k]) % p
        row = np.roll(leading[k], 1) - h[k, k] * leading[k] % p
        leading[k + 1] = (row - (weights[:, None] * leading[:k] % p).sum(0)) % p
    return leading[n].tolist()


def _spread(spark: SparkSession, items: list, schema: str, make: Callable) -> list:
    """The rows that ``make`` yields for each item, computed in tasks of Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                yield from (pa.RecordBatch.from_pylist([row]) for row in make(items[i]))

    tasks = min(len(items), spark.sparkContext.defaultParallelism)
    return spark.range(0, len(items), 1, tasks).mapInArrow(run, schema).collect()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of the characteristic polynomial of a scatter matrix, the constant first.

    No variance is negative, so the signs alternate and only the sizes are computed.
    """
    n = len(matrix)
    bound = (int(matrix.trace()) // n + 2) ** n
    primes = primes_below(PRIMES_BELOW, bound.bit_length() // (PRIMES_BELOW.bit_length() - 2) + 1)
    found = _spread(spark, primes, "prime long, coefficients array<long>",
                    lambda p: [{"prime": p, "coefficients": polynomial_modulo(matrix, p)}])
    whole, sizes = 1, [0] * (n + 1)
    for row in found:
        p, inverse = row["prime"], pow(whole, -1, row["prime"])
        for i, c in enumerate(row["coefficients"]):
            sizes[i] += whole * ((c * (-1) ** (n - i) - sizes[i]) * inverse % p)
        whole *= p
    return [size * (-1) ** (n - i) for i, size in enumerate(sizes)]


# -- roots ---------------------------------------------------------------------------

def roots_beyond(coefficients: list[int], point: int) -> int:
    """How many roots exceed ``point``, if all are real: the sign changes once it is moved to 0."""
    c = list(coefficients)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _negative_at(coefficients: list[int], point: int) -> bool:
    value = 0
    for c in reversed(coefficients):
        value = value * point + c
    return value < 0


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int]]:
    """``(root, times)`` for positive roots, largest first, until they are ``count`` in all.

    Roots are in units of ``2 ** -ROOT_BITS``.  Roots that are equal at this precision are one root
    that occurs several times.
    """
    degree = len(coefficients) - 1
    scaled = [c << ROOT_BITS * (degree - i) for i, c in enumerate(coefficients)]
    top = 1
    while roots_beyond(scaled, top):
        top <<= 8
    found, taken = [], 0
    # Stretches above ``low`` and up to ``high``, with the roots beyond each of these.
    open_ = [(0, top, roots_beyond(scaled, 0), 0)]
    while open_ and taken < count:
        low, high, beyond_low, beyond_high = open_.pop()
        inside = beyond_low - beyond_high
        if not inside:
            continue
        if high - low == 1:
            found.append((high, inside))
            taken += inside
        elif inside == 1:
            negative = _negative_at(scaled, high)
            if negative == _negative_at(scaled, low) or not low:
                # The root is one of the ends, or the lower end is itself a root.
                middle = (low + high) // 2
                beyond = roots_beyond(scaled, middle)
                open_ += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
                continue
            while high - low > 1:
                middle = (low + high) // 2
                if _negative_at(scaled, middle) == negative:
                    high = middle
                else:
                    low = middle
            found.append((high, 1))
            taken += 1
        else:
            middle = (low + high) // 2
            beyond = roots_beyond(scaled, middle)
            open_ += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    return found


# -- components ----------------------------------------------------------------------

def null_vectors(matrix: np.ndarray, root: int, times: int) -> list[np.ndarray]:
    """Orthogonal unit vectors that ``matrix`` multiplies by ``root``, as many as the root has ``times``.

    The matrix less the root is nearly singular, so solving with it from any start leads to
    its null space.
    """
    n = len(matrix)
    a = matrix.astype(object) << VECTOR_BITS
    a[np.diag_indices(n)] -= root << VECTOR_BITS - ROOT_BITS
    order, factors = list(range(n)), []
    for k in range(n):
        pivot = k + int(np.argmax([abs(x) for x in a[k:, k]]))
        a[[k, pivot]] = a[[pivot, k]]
        if not a[k, k]:
            a[k, k] = 1
        f = (a[k + 1:, k] << VECTOR_BITS) // a[k, k]
        a[k + 1:, k:] -= f[:, None] * a[k, k:] >> VECTOR_BITS
        factors.append((pivot, f))

    def solve(b: np.ndarray) -> np.ndarray:
        b = b.copy()
        for k, (pivot, f) in enumerate(factors):
            b[[k, pivot]] = b[[pivot, k]]
            b[k + 1:] -= f * b[k] >> VECTOR_BITS
        for k in reversed(range(n)):
            b[k] = ((b[k] - (int((a[k, k + 1:] * b[k + 1:]).sum()) >> VECTOR_BITS)) << VECTOR_BITS) // a[k, k]
        return b

    def unit(b: np.ndarray) -> np.ndarray:
        return (b << VECTOR_BITS) // max(1, isqrt(int((b * b).sum())))

    found: list[np.ndarray] = []
    start = np.random.default_rng(n)
    for _ in range(times):
        b = unit(start.integers(1, 1 << 30, n).astype(object) << VECTOR_BITS)
        for _ in range(3):
            b = unit(solve(b))
            for other in found:
                b = unit(b - (other * int((b * other).sum() >> VECTOR_BITS) >> VECTOR_BITS))
        found.append(b)
    return found


def components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The variances and unit vectors (in columns) of the ``count`` largest components.

    Both belong to ``scatter``.  Components without variance are left out.
    """
    n = len(scatter)
    if not n or not scatter.trace():
        return np.zeros(0), np.zeros((n, 0))
    roots = largest_roots(characteristic_polynomial(spark, scatter), count)

    def solve(root: tuple[int, int]) -> Iterator[dict]:
        for i, v in enumerate(null_vectors(scatter, *root)):
            yield {"root": str(root[0]), "place": i, "unit": [int(x >> VECTOR_BITS - 100) / 2 ** 100 for x in v]}

    found = _spread(spark, roots, "root string, place long, unit array<double>", solve)
    found = sorted(found, key=lambda r: (-int(r["root"]), r["place"]))[:count]
    return np.array([int(r["root"]) / 2 ** ROOT_BITS for r in found]), np.array([r["unit"] for r in found]).T


# -- whitening -----------------------------------------------------------------------

def _covariance_error(rows: DataFrame, n: int, size: int) -> float:
    """The largest entry of the covariance of ``whitened`` less the identity."""

    def sums(centre: np.ndarray | None):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if batch.num_rows:
                    w = batch.column(0).flatten().to_numpy().reshape(-1, size)
                    total = total + (w.sum(0) if centre is None else (w - centre).T @ (w - centre)).ravel()
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

        parts = rows.select("whitened").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
        return np.array([r["total"] for r in sorted(parts.collect(), key=lambda r: r["at"])]) / n

    return float(np.abs(sums(sums(None)).reshape(size, size) - np.eye(size)).max())


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of ``vec_id, embedding``.

    One row for each vector and each of its ``count`` first components, numbered from 1 by falling
    variance.  ``whitened`` has variance 1 over all vectors; ``explained`` is the component's share of the
    variance; ``deviation`` is the exact squared distance from the mean in steps, times the square of
    ``n``; ``identity_error`` tells how far the covariance of the result is from the identity.

    Left out are vectors that are null or empty, hold null or non-finite entries, or have another length
    than most, and components without variance.  So equal vectors, and tables without any, give no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors)
    sums = product_sums(rows)
    n, total = (int(sums[0, 0]), sums[0, 1:]) if len(sums) else (0, np.zeros(0, object))
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    variance, units = components(spark, scatter, count)
    size = len(variance)
    # The scatter is the covariance times the square of n, and so are its roots.
    weights = units / np.sqrt(variance) if size else units

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column(1)) if batch.num_rows else np.zeros((0, len(total)), np.int64)
            largest = max(int(np.abs(x.astype(float)).max(initial=0)), *map(abs, total), 1)
            exact = np.int64 if (2 * n * largest) ** 2 * len(total) < 1 << 63 else object
            away = n * x.astype(exact) - total.astype(exact)
            whitened = away.astype(float) @ weights
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((away * away).sum(1).tolist(), pa.decimal128(38, 0)),
                 pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    if not size:
        rows = rows.limit(0)
    path = scratch_path(spark, "whitened")
    rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>").write.parquet(path)
    done = spark.read.parquet(path)
    error = _covariance_error(done, n, size) if size else 0.0
    trace = int(scatter.trace()) if size else 1
    explained = F.array(*[F.lit(float(v / trace)) for v in variance]) if size else F.lit(None).cast("array<double>")
    return (done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first components of every embedding."""
    return whiten(read_table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
