import numpy as np
import pytest

from heliotel.llm.whitening import singular_pairs, whitened

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [c if c is None else float(c) for c in v], "x")
                                  for i, v in enumerate(vectors)], SCHEMA)


def plain(vectors):
    """ids, x, eigenvalues and eigenvectors of the covariance, by a direct method."""
    good = [(i, v) for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(64 * np.array([v for _, v in good], dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return [i for i, _ in good], x, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("rows, size", [(400, 40), (60, 7)])
def test_components_equal_those_of_the_covariance(spark, rows, size):
    pick = np.random.default_rng(rows)
    vectors = (pick.normal(size=(rows, size)) @ np.diag(np.linspace(0.1, 3, size)) @ pick.normal(size=(size, size))).tolist()
    vectors += [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), vectors[0]]
    ids, x, values, directions = plain(vectors)
    found = whitened(frame(spark, vectors).repartition(6)).toPandas().sort_values(["vec_id", "component"])
    kept = min(size, 32)
    assert found.vec_id.tolist() == np.repeat(ids, kept).tolist()
    assert found.component.tolist() == list(range(1, kept + 1)) * len(ids)
    assert set(found.n) == {len(ids)} and found.identity_error.max() < 1e-9
    apart = len(ids) * x - x.sum(axis=0)
    assert found.deviation.tolist() == np.repeat((apart.astype(object) ** 2).sum(axis=1), kept).tolist()
    got = found.whitened.to_numpy().reshape(len(ids), kept)
    expected = (x - x.mean(axis=0)) @ directions[:, :kept] / np.sqrt(values[:kept])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-7)
    assert np.allclose(found.explained[:kept], values[:kept] / values.sum(), rtol=1e-10)


def test_directions_without_variance_are_left_out(spark):
    vectors = [[i, 2 * i, 5] for i in range(10)]
    found = whitened(frame(spark, vectors)).toPandas()
    assert set(found.component) == {1} and np.isclose(found.explained[0], 1)
    assert whitened(frame(spark, [[1, 2]] * 3)).count() == whitened(frame(spark, [None])).count() == 0


@pytest.mark.parametrize("values", [[3, 3, 3, 1], [1, 1e-4, 1e-8, 1e-12], [5, 5, 2, 0], [1.0], [2 + 1e-9, 2, 2 - 1e-9, 1, 1]])
def test_repeated_tiny_and_zero_singular_values(values):
    pick = np.random.default_rng(3)
    n = len(values)
    turn = lambda: np.linalg.qr(pick.normal(size=(n, n)))[0]
    r = np.linalg.qr(turn() @ np.diag(values) @ turn(), mode="r")
    squares, directions = singular_pairs(r)
    assert np.allclose(np.sqrt(squares), values, rtol=1e-8, atol=1e-15 * max(values) * n)
    assert np.allclose(directions.T @ directions, np.eye(n), atol=1e-10)
    assert np.allclose(np.linalg.norm(r @ directions, axis=0), values, atol=1e-8)


def test_large_matrices_agree_with_a_direct_decomposition():
    r = np.linalg.qr(np.random.default_rng(1).normal(size=(600, 200)), mode="r")
    squares, directions = singular_pairs(r)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(r, compute_uv=False), rtol=1e-12)
    assert np.allclose(directions.T @ directions, np.eye(200), atol=1e-11)
    assert np.allclose(r.T @ (r @ directions), directions * squares, atol=1e-9 * squares[0])
