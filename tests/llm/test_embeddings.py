"""Whitening and hard negatives against direct computations, on vectors made up for the tests."""

import numpy as np
import pytest

from rivulet.llm.hard_negatives import Searcher, cover_tree, hard_negatives
from rivulet.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, slot string, tree string"


def vectors(spark, rows):
    """Embeddings with extra columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, v, label, "x", "s", "t") for i, v, label in rows], SCHEMA)


def odd_rows():
    """Vectors that take no part."""
    return [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("nan"), 0.0, 0.0, 0.0], 1),
            (904, [float("inf"), 0.0, 0.0, 0.0], 1), (905, [1.0, 2.0], 1)]


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.zeros((4, 4)), np.diag([1.0, 1, 2, 2, 3]), np.ones((6, 6)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).normal(size=(40, 300))), np.cov(np.random.default_rng(2).normal(size=(30, 9)))])
def test_eigenvectors_match_a_direct_solver(matrix):
    values, found = eigenvectors(matrix)
    scale = max(1, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * scale)
    assert np.allclose(found.T @ found, np.eye(len(matrix)), atol=1e-12)
    assert np.allclose(matrix @ found, found * values, atol=1e-12 * scale)


def test_whitened_vectors_match_a_direct_projection(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=4) * [3, 2, 1, 0.5]).astype("f4").tolist(), 1) for i in range(200)]
    found = whiten(vectors(spark, rows + rows[:1] + odd_rows()), components=3).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows + rows[:1]], dtype=float)).astype(int) + 1_000_000
    n, mean = len(x), x.mean(axis=0)
    spread = np.cov(x.T, bias=True)
    values, own = (a[..., ::-1] for a in np.linalg.eigh(spread))
    white = ((x - mean) @ own / np.sqrt(values))[:-1, :3]
    rows = found.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert len(found) == 3 * n and set(found.n) == {n}
    assert np.allclose(np.abs(rows.whitened.to_numpy().reshape(-1, 3)), np.abs(white), atol=1e-9)
    assert rows.deviation[rows.component == 1].tolist() == ((n * x - x.sum(axis=0))**2).sum(axis=1)[:-1].tolist()
    assert np.allclose(rows.explained[:3], values[:3] / np.trace(spread))
    assert found.identity_error.max() < 1e-9


def test_components_without_variance_are_zero(spark):
    found = whiten(vectors(spark, [(1, [1.0, 2.0], 1), (2, [3.0, 2.0], 1)])).toPandas().sort_values(["component", "vec_id"])
    assert np.abs(found.whitened).round(9).tolist() == [1, 1, 0, 0]


def brute(rows, anchors, positives, negatives):
    x = {k: np.floor(256 * np.array(v, dtype=float)).astype(int) for k, (_, v, _) in enumerate(rows)}
    result = []
    for a in anchors:
        order = sorted((k for k in x if k != a), key=lambda k: (-int(x[k] @ x[a]), rows[k][0]))
        for p in [k for k in order if rows[k][2] == rows[a][2]][:positives]:
            top = int(x[p] @ x[a])
            fit = [k for k in order if rows[k][2] != rows[a][2] and 30 * top <= 100 * int(x[k] @ x[a]) <= 90 * top]
            result += [(rows[a][0], rows[p][0], i + 1, rows[k][0], top, int(x[k] @ x[a]))
                       for i, k in enumerate(fit[:negatives])]
    return sorted(result)


@pytest.mark.parametrize("trees", [4096, 50])
def test_hard_negatives_match_all_products(spark, monkeypatch, trees):
    monkeypatch.setattr("rivulet.llm.hard_negatives.TREE_ROWS", trees)
    monkeypatch.setattr("rivulet.llm.hard_negatives.ANCHORS", trees // 10)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 4))
    # Groups of near vectors, copies of one vector and of whole scores that tie.
    rows = [(i, (centres[i % 6] + rng.normal(size=4) * 0.2).astype("f4").tolist(), i % 3) for i in range(300)]
    rows += [(300 + i, [1.0, 0.0, 0.0, 0.0], i % 2) for i in range(40)] + [(350, [0.5, 0.0, 0.0, 0.0], 2)]
    anchors = [i for i, r in enumerate(rows) if r[0] % 10 == 0]
    from pyspark.sql import functions as F
    found = hard_negatives(vectors(spark, rows + odd_rows() + [(910, [1.0] * 4, None)]), F.col("vec_id") % 10 == 0, 4, 6)
    assert sorted(map(tuple, found.collect())) == brute(rows, anchors, 4, 6)


def test_searches_skip_balls_outside_the_window():
    rng = np.random.default_rng(5)
    points = np.concatenate([np.full((500, 3), 100.0) + rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (500, 3))])
    parent, radius, top = cover_tree(points)
    assert sorted(np.flatnonzero(parent < 0)) == [0]
    searcher = Searcher(points, np.arange(1000), parent, radius, top)
    visited = []
    children = searcher.children
    searcher.children = type("Seen", (), {"__getitem__": lambda _, i: visited.append(i) or children[i]})()
    query = np.array([1.0, 1.0, 1.0])
    found, = searcher.best(query, np.ones(1000, dtype=bool), np.array([[-50.0, 50.0]]), 3)
    scores = points @ query
    assert sorted(scores[found]) == sorted(scores[scores <= 50])[-3:]
    assert len(visited) < 0.5 * searcher.covers.sum()


def test_empty_tables(spark):
    from pyspark.sql import functions as F
    for rows in ([], odd_rows()[:5]):
        assert whiten(vectors(spark, rows)).count() == 0
        assert hard_negatives(vectors(spark, rows), F.lit(True)).count() == 0
