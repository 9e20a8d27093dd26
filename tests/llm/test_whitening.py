"""Whitening against exact whole numbers and the library eigenvalues of numpy."""

import numpy as np
import pytest

from reelhouse.llm.whitening import components, whiten

rng = np.random.default_rng(5)
SPIN, _ = np.linalg.qr(rng.standard_normal((24, 24)))


@pytest.mark.parametrize("values", [np.arange(24.0), np.ones(24), np.zeros(24), np.repeat([9.0, 4.0, 1.0], 8), np.logspace(0, -13, 24),
                                    1 + 1e-13 * np.arange(24), np.r_[-3.0, np.zeros(22), 5.0]])
def test_components_of_any_spectrum(values):
    matrix = (SPIN * values) @ SPIN.T
    found, vectors = components(matrix)
    size = max(1e-300, np.abs(values).max())
    assert np.allclose(found / size, np.sort(values)[::-1] / size, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-12) and np.allclose(matrix @ vectors / size, vectors * found / size, atol=1e-12)


def test_whitened_values(spark):
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]  # made up: not usable
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:3] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    found = whiten(table, limit=4).toPandas()
    x = np.floor(np.array(vectors + vectors[:3], np.float64) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviation = found[found.component == 1].set_index("vec_id").deviation
    assert all(deviation[i] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], total)) for i in range(n))
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for c, group in found.groupby("component"):
        want, got = centred @ axes[:, -c] / np.sqrt(values[-c]), group.sort_values("vec_id").whitened.to_numpy()
        assert min(np.abs(want - got).max(), np.abs(want + got).max()) < 1e-9
        assert np.allclose(group.explained, values[-c] / values.sum())


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).isEmpty()
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(line).collect()} == {1}
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
