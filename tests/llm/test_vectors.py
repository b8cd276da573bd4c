import math

import numpy as np
import pytest

from ledgerline.llm.nearest import nearest
from ledgerline.llm.whitening import (characteristic_polynomial, largest_roots, null_vectors, roots_beyond, ROOT_BITS,
                                      whiten)

SCHEMA = "vec_id long, embedding array<float>, label int"
# Unusable vectors made up for these tests.
ODD = [None, [], [None] * 12, [0.5] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]


def _table(spark, vectors, extra=()):
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, None) for i, v in enumerate(extra)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    near = rng.normal(size=(40, 12))
    x = np.concatenate([rng.normal(size=(400, 12)), np.repeat(near, 5, axis=0) + rng.normal(size=(200, 12)) * 0.01,
                        np.repeat(near[:1], 300, axis=0)])
    return np.float32(x).astype(float)


def test_nearest_equals_brute_force(spark, vectors):
    table = _table(spark, vectors, [*ODD, [0.0] * 12])
    asked = table.where("vec_id % 50 = 0 or vec_id >= 10000")
    got = {}
    for r in nearest(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, len(vectors), 50))
    found = 0
    for q, rows in got.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(len(far)), far)) if i != q][:10]
        assert all(math.isclose(s, far[i], rel_tol=1e-12, abs_tol=1e-12) for i, s in rows)
        found += len(set(order) & {i for i, _ in rows})
    assert found >= 0.99 * 10 * len(got)


def test_nearest_takes_all_when_there_are_few(spark):
    table = _table(spark, [[1, 0], [2, 0], [2, 0], [5, 0]]).withColumnRenamed("label", "node")
    rows = nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 2, 0.0), (1, 2, 0, 1.0), (1, 3, 3, 3.0)]
    assert nearest(table.limit(0), table).count() == 0
    assert nearest(table, table.limit(0)).count() == 0


def test_whitened_vectors_equal_an_eigendecomposition(spark, vectors):
    rows = whiten(_table(spark, vectors, ODD), 5).toPandas()
    x = np.floor(vectors * 64)
    e, u = np.linalg.eigh(np.cov(x.T, bias=True))
    expect = (x - x.mean(0)) @ u[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert len(got) == len(vectors)
    assert np.allclose(got * np.sign((got * expect).sum(0)), expect, atol=1e-9)
    assert np.allclose(rows.groupby("component")["explained"].first(), e[::-1][:5] / e.sum())
    assert rows["identity_error"].max() < 1e-9
    away = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert [int(d) for d in rows.groupby("vec_id")["deviation"].first()] == away.astype(int).tolist()


def test_whitening_leaves_out_what_does_not_vary(spark):
    table = _table(spark, [[1, 5, 1], [2, 5, 2], [4, 5, 4]])
    rows = whiten(table).collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 3
    assert whiten(_table(spark, [[1, 2]] * 3)).count() == 0
    assert whiten(table.limit(0)).count() == 0


def test_whitening_of_very_large_entries_is_exact(spark):
    big = [2.0 ** 40, -(2.0 ** 40), 3.0]
    rows = whiten(_table(spark, [[b, 1] for b in big])).orderBy("vec_id").toPandas()
    x = [int(b) * 64 for b in big]
    assert [int(d) for d in rows["deviation"]] == [(3 * a - sum(x)) ** 2 for a in x]


def test_polynomial_roots_and_vectors_of_repeated_variances(spark):
    turn = np.array([[2, 1, 2], [1, 2, -2], [2, -2, -1]])
    matrix = (turn @ np.diag([5, 5, 2]) @ turn.T).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [-45 * 45 * 18, 45 * 45 + 2 * 45 * 18, -(45 + 45 + 18), 1]
    assert [roots_beyond(polynomial, t) for t in (0, 17, 18, 44, 45)] == [3, 3, 2, 2, 0]
    roots = largest_roots(polynomial, 3)
    assert [(round(r / 2 ** ROOT_BITS, 9), n) for r, n in roots] == [(45, 2), (18, 1)]
    found = np.array([[float(x) for x in v] for r, n in roots for v in null_vectors(matrix, r, n)])
    found /= np.linalg.norm(found, axis=1)[:, None]
    assert np.allclose(found @ found.T, np.eye(3))
    assert np.allclose(found @ matrix.astype(float) @ found.T, np.diag([45, 45, 18]))
