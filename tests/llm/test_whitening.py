"""Whitening against numpy's decomposition and plain exact sums."""

import numpy as np
import pytest

from loglens.llm import exact_spectrum, whitening


def decomposed(matrix, count=99):
    bound = exact_spectrum.coefficient_bound(matrix)
    residues = {p: exact_spectrum.polynomial_modulo(matrix, p) for p in exact_spectrum.primes_over(bound)}
    polynomial = exact_spectrum.combined(residues)
    return polynomial, list(exact_spectrum.top_roots(polynomial, count, 64))


def test_polynomial_and_repeated_roots():
    polynomial, roots = decomposed([[2, 0, 0, 0], [0, 2, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]])
    assert polynomial == [0, -20, 24, -9, 1]
    assert roots == [(5 << 64, 1), (2 << 64, 2)]
    plane = exact_spectrum.null_vectors([[2, 0, 0], [0, 2, 0], [0, 0, 5]], 2 << 64, 64, 2)
    assert np.allclose(plane @ plane.T, np.eye(2), atol=1e-15) and np.allclose(plane[:, 2], 0, atol=1e-15)


@pytest.mark.parametrize("size", [1, 2, 3, 17])
def test_decomposition_matches_numpy(size):
    side = np.random.default_rng(size).integers(-900, 900, (size, size + 2))
    matrix = side @ side.T
    _, roots = decomposed(matrix.tolist())
    values, vectors = np.linalg.eigh(matrix.astype(float))
    assert np.allclose([r / 2**64 for r, _ in roots], values[::-1], rtol=1e-9)
    for (root, _), vector in zip(roots[:3], vectors.T[::-1]):
        found = exact_spectrum.null_vectors(matrix.tolist(), root, 64, 1)[0]
        assert abs(abs(found @ vector) - 1) < 1e-9


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_whitened_rows(spark, scratch):
    pick = np.random.default_rng(1)
    good = (pick.standard_normal((300, 6)) @ pick.standard_normal((6, 6)) / 3).tolist()
    good += [good[0]] * 50
    odd = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5]
    frame(spark, good + odd).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    rows = whitening.whitened_embeddings(spark, scratch).collect()
    assert len(rows) == 6 * len(good)
    x = np.floor(np.array(good) * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    found, exact = np.zeros_like(expected), ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(x), exact[r.vec_id])
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9
        assert r.identity_error < 1e-9
    assert np.allclose(found * np.sign(found[0]), expected * np.sign(expected[0]), atol=1e-6)


def test_large_entries_stay_exact(spark):
    vectors = whitening.usable(frame(spark, [[1e10, 1.0], [3e10, 2.0], [-1e10, 2.0]]))
    fitted = whitening.fit(vectors, steps=1)
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(vectors, fitted).collect()}
    assert found == {0: 4, 1: 36 * 10**20 + 1, 2: 36 * 10**20 + 1}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, scratch, vectors):
    frame(spark, vectors).write.parquet(f"{scratch}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, scratch).count() == 0
