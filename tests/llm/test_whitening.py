import numpy as np
import pytest

from tideline.llm.whitening import Spectrum, add_rows, merge, rank_one_update, whitened_components


def test_rank_one_updates_follow_the_matrix():
    rng = np.random.default_rng(3)
    values, vectors, whole = np.zeros(6), np.eye(6), np.zeros((6, 6))
    changes = [*rng.normal(size=(9, 6)), np.zeros(6), np.eye(6)[2], np.eye(6)[2] * 1e-9, np.ones(6) * 1e6]
    for change in changes:
        values, vectors = rank_one_update(values, vectors, change)
        whole += np.outer(change, change)
        size = np.abs(whole).max()
        assert np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-12
        assert np.abs((vectors * values) @ vectors.T - whole).max() < 1e-9 * size


def test_parts_combine_to_the_whole():
    rows = np.random.default_rng(4).normal(size=(300, 5)) + 1e6
    a, b = add_rows(Spectrum.empty(5), rows[:7]), add_rows(add_rows(Spectrum.empty(5), rows[7:8]), rows[8:])
    both = merge(a, b.n, b.mean, np.sqrt(np.maximum(b.values, 0))[:, None] * b.vectors.T)
    assert both.n == 300 and np.allclose(both.mean, rows.mean(0))
    assert np.allclose(np.sort(both.values), np.linalg.eigvalsh(np.cov(rows.T, bias=True) * 300), rtol=1e-7)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    return rng.integers(-40, 40, (200, 4)) * [1, 2, 3, 5] + 1_000_000


def test_whitened_like_a_full_decomposition(spark, vectors):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), None, 2)] * 60  # copies must not bend the fit
    rows += [(None, vectors[1].tolist(), None, 2), (900, None, "x", 2), (901, [1, None, 2, 3], "x", 2), (902, [], "x", 2), (903, [5, 6], "x", 2)]
    found = whitened_components(spark.createDataFrame(rows, "vec_id long, vector array<long>, key string, x int").repartition(5), components=3).toPandas()
    assert len(found) == 3 * 261 and set(found.component) == {1, 2, 3}
    fit = np.unique(vectors, axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    one = found[found.vec_id == 5].sort_values("component")
    expected = (vectors[5] - fit.mean(0)) @ basis[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(one.whitened), np.abs(expected))
    assert np.allclose(one.explained, values[::-1][:3] / values.sum())
    assert (found.n == len(fit)).all() and (found.identity_error < 1e-9).all()
    assert set(one.deviation) == {int(((len(fit) * vectors[5] - fit.sum(0)) ** 2).sum())}
    assert found.vec_id.isna().sum() == 3


def test_nothing_to_whiten(spark):
    schema = "vec_id long, vector array<long>"
    assert whitened_components(spark.createDataFrame([], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).count() == 0
