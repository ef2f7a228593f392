"""Eigenvectors and whitened vectors against the usual solver."""

import random

import numpy as np
import pytest

from postlake.llm.whitening import eigenvectors, whiten

VECTORS = "vec_id long, embedding array<float>, component string"


def matrices():
    r = np.random.default_rng(1)
    turn = lambda n: np.linalg.qr(r.standard_normal((n, n)))[0]
    with_values = lambda v: (q := turn(len(v))) @ np.diag(v) @ q.T
    yield "random", (x := r.standard_normal((64, 64))) @ x.T
    yield "far apart", with_values(10.0 ** np.arange(-9, 6))
    yield "equal ones", with_values(np.array([5.0] * 10 + [2.0] * 10 + [0.0] * 4))
    yield "one large", with_values(np.array([1e6] + [1.0] * 30))
    yield "close", with_values(1 + 1e-9 * np.arange(12))
    yield "diagonal", np.diag(np.arange(9.0))
    yield "equal diagonal", np.full((6, 6), 0.5) + np.eye(6)
    yield "identity", np.eye(5)
    yield "zero", np.zeros((4, 4))
    yield "one", np.array([[3.0]])


@pytest.mark.parametrize("name,a", list(matrices()))
def test_eigenvectors(name, a):
    v = eigenvectors(a)
    assert np.abs(v.T @ v - np.eye(len(a))).max() < 1e-13
    turned, scale = v.T @ a @ v, np.linalg.norm(a)
    assert np.abs(turned - np.diag(np.diag(turned))).max() <= 1e-13 * scale
    assert np.allclose(np.sort(np.diag(turned)), np.linalg.eigvalsh(a), rtol=0, atol=1e-13 * scale)


def test_whitened_vectors(spark):
    r = np.random.default_rng(2)
    data = (r.standard_normal((700, 20)) * np.geomspace(0.05, 9, 20) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "c") for i, v in enumerate(data)]
    odd = [(900, None, None), (901, [None] * 20, "c"), (902, [float("nan")] * 20, "c"), (903, [float("inf")] + [0.0] * 19, "c"), (904, [1.0], "c"), (905, [], "c"), (906, [1e30] * 20, "c")]
    rows += [(i + 1000, data[0].tolist(), "c") for i in range(300)] + [(None, data[1].tolist(), "c"), rows[2]]
    got = whiten(spark.createDataFrame(rows + odd, VECTORS)).collect()
    x = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    sums, n = x.sum(0), len(np.unique(x, axis=0))
    assert n == 700 and len(got) == 16 * len(rows) and {g["n"] for g in got} == {n}
    values, vectors = np.linalg.eigh(np.cov(x.T - x.mean(0)[:, None], bias=True))
    by_id = {}
    for g in got:
        by_id.setdefault(g["vec_id"], {})[g["component"]] = g
    want = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    for k in range(16):
        mine = np.array([by_id[i][k + 1]["whitened"] for i in range(700)])
        assert np.allclose(mine * np.sign(mine @ want[:, k]), want[:, k], atol=1e-9)
        assert abs(by_id[0][k + 1]["explained"] * values.sum() / values[::-1][k] - 1) < 1e-9
    for i in (0, 699, 1000):
        assert by_id[i][1]["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i % 1000], sums))
    assert max(g["identity_error"] for g in got) < 1e-9


def test_few_vectors(spark):
    make = lambda *v: spark.createDataFrame([(i, x, None) for i, x in enumerate(v)], VECTORS)
    assert whiten(make()).collect() == [] and whiten(make([1.0, 2.0], [1.0, 2.0])).collect() == []
    line = whiten(make([0.0, 0.0], [1.0, 1.0], [2.0, 2.0])).collect()  # one component has all the variance
    assert sorted(round(abs(g["whitened"]), 9) for g in line) == [0, round(1.5**0.5, 9), round(1.5**0.5, 9)]
    assert all(g["explained"] == pytest.approx(1) and g["component"] == 1 for g in line)


def test_large_numbers_stay_exact(spark):
    r = random.Random(1)
    rows = [[r.choice([-1, 1]) * 2.0 ** r.randrange(30, 43), float(i)] for i in range(40)]
    got = whiten(spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)], VECTORS)).filter("component = 1").collect()
    x = [[int(c * 64) + 1_000_000 for c in v] for v in rows]
    sums, n = [sum(c) for c in zip(*x)], len(x)
    assert {g["vec_id"]: int(g["deviation"]) for g in got} == {i: sum((n * a - b) ** 2 for a, b in zip(v, sums)) for i, v in enumerate(x)}
