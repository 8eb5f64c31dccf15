import numpy as np
import pytest

from tideline.llm import vector_links
from tideline.llm.vector_links import near_vectors


def brute_force(x, cosine):
    """Links and smallest row of each component, from all pairs."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    part = np.arange(len(x))
    while True:
        least = np.where(near, part[None, :], len(x)).min(1)
        if (least == part).all():
            return near.sum(1) - 1, part
        part = least


def groups(rng, sizes, width, noise):
    centres = rng.normal(size=(len(sizes), width))
    return np.concatenate([c + rng.normal(size=(n, width)) * s for c, n, s in zip(centres, sizes, noise)])


def result(spark, rows, **more):
    schema = "vec_id long, embedding array<double>, node string, component int"
    found = near_vectors(spark.createDataFrame([(i, v, "x", None) for i, v in rows], schema).repartition(4), **more)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    return found.collect()


@pytest.mark.parametrize("block", [4096, 40])
def test_links_like_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "_BLOCK_ROWS", block)  # 40: buckets and components in several blocks
    rng = np.random.default_rng(11)
    x = groups(rng, [300, 60, 20, 2, 2] + [1] * 250, 24, [0.14, 0.2, 0.01, 0.01, 0.2] + [0] * 250)
    x = np.concatenate([x, x[:30], x[:5] * 4])  # copies, and the same direction at another length
    links, part = brute_force(x, 0.95)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result(spark, enumerate(x.tolist()))}
    expected = {i: (n, p, i == p) for i, (n, p) in enumerate(zip(links.tolist(), part.tolist()))}
    assert len(found) == len(x)
    lost = sum(abs(found[i][0] - expected[i][0]) for i in found)
    assert lost <= 0.001 * links.sum(), (lost, links.sum())
    assert sum(found[i][1:] != expected[i][1:] for i in found) <= 1


def test_vectors_without_a_direction(spark):
    a, inf, nan = [1.0, 0.0, 2.0], float("inf"), float("nan")
    rows = [(5, a), (3, a), (None, a), (7, [2.0, 0.0, 4.0]), (1, None), (2, []), (8, [0.0, 0.0, 0.0]), (9, [1.0, None, 2.0]),
            (10, [1.0, inf, 2.0]), (11, [1.0, nan, 2.0]), (12, [1.0, 0.0]), (13, [1e300, 0.0, 2e300]), (None, None), (14, [0.0, 5.0, 0.0])]
    found = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in result(spark, rows)}
    assert found == {
        (5, 4, 3, False), (3, 4, 3, True), (None, 4, 3, True), (7, 4, 3, False), (13, 4, 3, False), (None, 0, None, True),
        *((i, 0, i, True) for i in (1, 2, 8, 9, 10, 11, 12, 14)),
    }


def test_no_vectors(spark):
    assert result(spark, []) == []
    assert [tuple(r) for r in result(spark, [(4, None)])] == [(4, 0, 4, True)]


def test_recall_at_the_bound():
    rng = np.random.default_rng(12)
    for size, vertices in ((48, 1), (64, 2)):
        a, b = rng.normal(size=(2, 3000, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
        x, y, met = vector_links._padded(a), vector_links._padded(b), np.zeros(3000, bool)
        for table in range(vector_links.tables_needed(size, 0.95, vertices)):
            p, q = (vector_links.buckets(v, table, vertices) for v in (x, y))
            met |= (p[:, :, None] == q[:, None, :]).any((1, 2))
        close = np.bitwise_count((vector_links.marks(x) ^ vector_links.marks(y)).view(np.uint64)) <= vector_links._reach(0.95)
        assert (met & close).mean() > 0.995
