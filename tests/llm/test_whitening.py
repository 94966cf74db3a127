"""Whitened vectors against exact arithmetic and the properties that define them."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.llm import whitening


def whitened(spark, vectors, **kw):
    table = spark.createDataFrame([(i, v, "c") for i, v in enumerate(vectors)], "id long, vector array<long>, component string")
    return whitening.whiten(table, **kw).collect()


def test_plane_products_are_exact():
    values = np.random.default_rng(0).integers(0, 1 << 20, (150, 5)).astype(np.uint64)
    found = whitening.plane_products(whitening.bit_planes(values, 20)).astype(object)
    total = sum(p * (1 << w) for w, p in enumerate(found))
    assert (np.triu(total) == np.triu(values.astype(object).T @ values.astype(object))).all()


def test_results_have_unit_covariance_and_exact_deviations(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 200).astype(np.int64) + 10 ** 9
    vectors = [*data.tolist(), None, [], [1, None, 2, 3, 4, 5], [1, 2]]
    rows = whitened(spark, vectors, components=4)
    assert len(rows) == 1200 and {r.n for r in rows} == {300}
    places = np.zeros((300, 4))
    for r in rows:
        places[r.id, r.component - 1] = r.whitened
    assert np.allclose(places.T @ places / 300, np.eye(4), atol=1e-9) and np.allclose(places.mean(0), 0, atol=1e-9)
    assert all(r.identity_error < 1e-9 for r in rows)
    sums = [sum(c) for c in zip(*data.tolist())]
    exact = [sum((300 * x - s) ** 2 for x, s in zip(v, sums)) for v in data.tolist()]
    assert all(r.deviation == exact[r.id] for r in rows)
    centred = data - data.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    shares = {r.component: r.explained for r in rows}
    for k in range(4):
        assert shares[k + 1] == pytest.approx(values[-1 - k] / values.sum())
        want = centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(places[:, k], want, atol=1e-6) or np.allclose(places[:, k], -want, atol=1e-6)


def test_vectors_without_variance(spark):
    rows = whitened(spark, [[5, 1], [5, 3], [5, 3], [5, 1]])
    assert {(r.id, r.component): r.whitened and abs(r.whitened) for r in rows} == {
        (i, c): pytest.approx(1.0) if c == 1 else None for i in range(4) for c in (1, 2)}
    assert all(r.identity_error < 1e-12 for r in rows)
    same = whitened(spark, [[7, 7]] * 3)
    assert len(same) == 6 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(0, None, None, None)}
    assert whitened(spark, [None, []]) == []


def test_deviations_beyond_a_long_are_null():
    values = np.array([[3 * 10 ** 9, 0], [1, 1], [2 ** 62, 1]])
    assert whitening.exact_deviations(values[:2], 1, [0, 0]) == [9 * 10 ** 18, 2]
    assert whitening.exact_deviations(values[:2], 2, [0, 0]) == [None, 8]
    assert whitening.exact_deviations(values, 4, [0, 0]) == [None, 32, None]
