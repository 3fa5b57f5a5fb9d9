"""Principal components against plain linear algebra, also for clustered eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from settlekit.llm import whitening

SCHEMA = "vec_id long, x array<double>"


def symmetric(values, seed=1):
    size = len(values)
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    return (q * np.array(values)) @ q.T


def test_products_keep_more_digits_than_double_precision():
    rng = np.random.default_rng(3)
    a, b = (rng.standard_normal((40, 40)).astype(np.longdouble) for _ in "ab")
    exact = (a[:, :, None] * b[None]).sum(1)
    assert np.abs(whitening.product(a, b) - exact).max() < 1e-17


@pytest.mark.parametrize("values", [
    list(np.linspace(1, 5, 30)), [3.0] * 5, [1, 1, 1, 2, 2, 7], [1, 1 + 1e-9, 1 + 2e-9, 1.5, 4, 4 + 1e-12], [0, 0, 1e-14, 1e6],
    [0.0, 0.0], [5.0]])
def test_eigenvectors_to_double_precision(values):
    matrix = symmetric(values)
    found, vectors = whitening.eigen((matrix + matrix.T) / 2)
    size = max(1e-300, np.abs(matrix).max())
    assert np.abs(np.sort(found) - np.sort(values)).max() <= 4e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 4e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 8e-15 * size


def test_equals_plain_whitening_with_a_large_offset(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((3000, 12)) @ rng.standard_normal((12, 12)) * 100) + 1e5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(9)
    model = whitening.fit(table, "x", 5)
    got = whitening.whiten(table, "x", model)
    new = np.array([r.whitened for r in got.orderBy("vec_id").collect()])
    apart = x - x.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    want = apart @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    want *= np.sign((want * new).sum(0))
    assert np.abs(new - want).max() < 1e-9
    assert whitening.identity_error(got) < 1e-11
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    assert model.total.tolist() == x.sum(0).tolist()


def test_odd_vectors_are_left_out(spark):
    sound = [(i, [float(i % 5), float(i % 3), 2.0]) for i in range(30)]
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0]), (93, [float("nan"), 1.0, 1.0]), (94, [1.0, 1.0]),
           (95, [float("inf"), 0.0, 0.0]), (None, [4.0, 2.0, 2.0])]
    table = spark.createDataFrame(sound + odd, SCHEMA).selectExpr("*", "1 as WHITENED", "'a' as _vector")
    model = whitening.fit(table, "x", 8)
    got = whitening.whiten(table, "x", model).select("vec_id", "whitened").collect()
    assert model.n == 31 and len(model.variances) == 2  # the third entry never varies
    assert {r.vec_id for r in got} == {None, *range(30)}
    for nothing in (table.where("false"), table.where("vec_id > 89")
                    .where("vec_id <> 94")):
        assert whitening.fit(nothing, "x", 8) is None
        assert whitening.whiten(nothing, "x", None).count() == 0
    assert whitening.whiten(table, "x", whitening.fit(table.where("vec_id = 1"), "x", 8)).first().whitened == []
