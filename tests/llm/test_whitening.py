import numpy as np
import pytest

from ridelens.llm.whitening import count_above, fit_whitening, main_components


@pytest.mark.parametrize("kind", ["spread", "whole", "equal", "flat"])
def test_components_equal_a_full_decomposition(kind):
    draw = np.random.default_rng(3)
    for _ in range(25):
        size = int(draw.integers(1, 60))
        rank = int(draw.integers(0, size + 1))
        rows = {"spread": draw.standard_normal((rank, size)) * 10.0 ** draw.uniform(-2, 2, (rank, 1)),
                "whole": draw.integers(-1, 2, (rank, size)).astype(float),
                "equal": np.eye(size) * 3, "flat": np.ones((rank, size))}[kind]
        matrix = rows.T @ rows
        all_values = np.linalg.eigvalsh(matrix)[::-1]
        values, vectors = main_components(matrix, 16)
        assert len(values) == min(16, np.linalg.matrix_rank(matrix, hermitian=True))
        assert np.allclose(values, all_values[:len(values)], rtol=0, atol=1e-11 * max(all_values[0], 1))
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10 * max(all_values[0], 1))


def test_eigenvalues_are_counted_without_being_found():
    draw = np.random.default_rng(4)
    matrix = draw.standard_normal((90, 90))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in draw.uniform(values[0] - 1, values[-1] + 1, 40):
        assert count_above(matrix, shift) == (values > shift).sum()


def test_a_table_with_odd_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = [draw.standard_normal(20).tolist() for _ in range(60)]
    rows = list(enumerate(vectors)) + [(100, vectors[0]), (100, vectors[0]), (None, vectors[1])]
    left_out = [(200, None), (201, []), (202, [None] + vectors[0][1:]), (203, [float("nan")] * 20),
                (204, [float("inf")] * 20)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + left_out], "vec_id long, v array<double>, whitened string")
    found = fit_whitening(table, "v", steps=64, most=16)
    levels = np.floor(64 * np.array(vectors))
    covariance = np.cov(levels.T, bias=True)
    assert found.n == 60 and found.identity_error < 1e-10
    assert np.allclose(found.explained, np.linalg.eigvalsh(covariance)[::-1][:16] / np.trace(covariance))
    got = found.apply(table, "vec_id", "v").collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows)
    by_id = {r.vec_id: r for r in got}
    white = np.array([by_id[i].whitened for i in range(60)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(16), atol=1e-9) and np.allclose(white.mean(axis=0), 0, atol=1e-9)
    sums = levels.sum(axis=0)
    assert all(int(by_id[i].deviation) == int(((60 * levels[i] - sums) ** 2).sum()) for i in range(60))
    assert by_id[100].whitened == by_id[0].whitened and by_id[None].whitened == by_id[1].whitened


def test_very_large_entries_are_added_exactly(spark):
    vectors = [[1e12, 1.0], [-1e12, 2.0], [3e12, 4.0]]
    found = fit_whitening(spark.createDataFrame([(v,) for v in vectors], "v array<double>"), "v", steps=1)
    assert found.sums == [3 * 10**12, 7] and found.n == 3


@pytest.mark.parametrize("rows", [[], [([1.0, 2.0],)], [([1.0, 2.0],), ([1.0, 2.0],)]])
def test_tables_without_two_different_vectors(spark, rows):
    table = spark.createDataFrame([(1, *r) for r in rows], "vec_id long, v array<double>")
    found = fit_whitening(table, "v")
    assert len(found.variances) == 0
    assert [list(r.whitened) for r in found.apply(table, "vec_id", "v").collect()] == [[] for _ in rows]
