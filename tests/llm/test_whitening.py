"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from postlens.llm import whitening
from postlens.llm.queries import whole_vectors


def frame(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [int(x) for x in r], "x") for i, r in enumerate(rows)], "vec_id long, vector array<long>, n string").repartition(3)


@pytest.mark.parametrize("size, wanted", [(12, 12), (40, 8), (40, 3)])
def test_components_equal_those_of_the_whole_matrix(spark, size, wanted):
    rng = np.random.default_rng(size)
    x = np.floor(rng.standard_normal((700, size)) * np.linspace(90, 30, size)).astype(np.int64) + 10**9
    vectors = whitening.usable_vectors(frame(spark, [*x, None, x[0][:5]]))
    basis = whitening.fit(vectors, wanted)
    centred = (x * len(x) - x.sum(0)) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:wanted], axes[:, ::-1][:, :wanted]
    assert basis.n == len(x) and basis.sums == x.sum(0).tolist()
    np.testing.assert_allclose(basis.eigenvalues, values, rtol=1e-11)
    np.testing.assert_allclose(basis.explained, values / np.square(centred).sum() * len(x), rtol=1e-10)
    np.testing.assert_allclose(np.abs(np.sum(axes * basis.components, axis=0)), 1, atol=1e-10)
    assert basis.identity_error < 1e-9
    rows = whitening.whiten(vectors, basis).orderBy("vec_id").collect()
    expected = centred @ axes / np.sqrt(values) * np.sign(np.sum(axes * basis.components, axis=0))
    np.testing.assert_allclose([r.whitened for r in rows], expected, atol=1e-8)
    assert [r.deviation for r in rows] == [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]


def test_few_directions_equal_rows_and_no_rows(spark):
    """Vectors on a line have one component; equal ones have none."""
    line = whitening.usable_vectors(frame(spark, [[k, 2 * k, 7] for k in range(9)]))
    basis = whitening.fit(line)
    assert len(basis.eigenvalues) == 1 and basis.explained[0] == pytest.approx(1)
    equal = whitening.usable_vectors(frame(spark, [[1, 2]] * 4))
    rows = whitening.whiten(equal, whitening.fit(equal)).collect()
    assert [(r.deviation, r.whitened) for r in rows] == [(0, [])] * 4
    assert whitening.fit(whitening.usable_vectors(frame(spark, [None, None]))) is None
    assert whitening.fit(whitening.usable_vectors(frame(spark, [None]).limit(0))) is None


def test_numbers_too_large_for_a_long(spark):
    vectors = whitening.usable_vectors(frame(spark, [[2**61, 0], [-(2**61), 0], [0, 0], [1, 2]]))
    basis = whitening.fit(vectors)
    assert basis.sums == [1, 2]
    assert [r.deviation for r in whitening.whiten(vectors, basis).orderBy("vec_id").collect()] == [None, None, 5, 45]


def test_odd_embeddings_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [3e38, 1.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in whole_vectors(embeddings, 3, 10).select("vec_id", "vector").collect()] == [(1, [11, 8])]
