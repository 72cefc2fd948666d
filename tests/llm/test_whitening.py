import numpy as np
import pytest

from drivelens.llm.jobs import whitened_components
from drivelens.llm.whitening import leading_eigenpairs, solve_minres, whiten

SCHEMA = "vec_id bigint, embedding array<double>, label int, n string"
ODD = [(900, None, 1, ""), (901, [float("nan")] + [1.0] * 11, 1, ""), (902, [None] + [1.0] * 11, 1, ""), (903, [float("-inf")] * 12, 1, ""),
       (904, [], 1, ""), (905, [1.0] * 5, 1, ""), (906, [1e300] * 12, 1, "")]


def table(spark, points):
    return spark.createDataFrame([(i, p.tolist(), None, "") for i, p in enumerate(points)] + ODD, SCHEMA)


@pytest.mark.parametrize("length, count", [(12, 32), (150, 6), (90, 20)])
def test_eigenpairs_equal_those_of_the_whole_matrix(length, count):
    random = np.random.default_rng(length)
    half = random.normal(size=(length, length)) * np.linspace(1, 3, length)
    whole = half @ half.T
    products = []

    def apply(columns):
        products.append(columns.shape[1])
        return whole @ columns

    values, vectors = leading_eigenpairs(apply, length, count)
    true = np.linalg.eigvalsh(whole)[::-1][:count]
    assert np.allclose(values, true, rtol=1e-12, atol=0) and len(products) < 60
    assert np.abs(whole @ vectors - vectors * values).max() < 1e-10 * true[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(true))).max() < 1e-12


def test_minres_solves_an_indefinite_system():
    random = np.random.default_rng(3)
    turn = np.linalg.qr(random.normal(size=(9, 9)))[0]
    whole = turn @ np.diag([-3, -2, -1, 1, 2, 3, 4, 5, 6]) @ turn.T
    right = random.normal(size=(9, 4))
    assert np.allclose(whole @ solve_minres(lambda c: whole @ c, right, 9), right)


def test_whitening_matches_a_dense_computation(spark):
    random = np.random.default_rng(1)
    points = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) * 0.3 + 5
    points[40:60] = points[3]
    points[:, 11] = 0.25
    rows = whiten(table(spark, points)).orderBy("vec_id").collect()
    grid = np.floor(64 * points).astype(np.int64) + 1_000_000
    centred = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[:0:-1], vectors[:, :0:-1]  # without the constant component
    found = np.array([r.whitened for r in rows])
    expected = centred @ vectors / np.sqrt(values)
    assert [r.vec_id for r in rows] == list(range(300)) and {r.n for r in rows} == {300}
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-9
    assert [r.deviation for r in rows] == [sum(int(d) ** 2 for d in 300 * x - grid.sum(axis=0)) for x in grid]
    assert np.allclose(rows[0].explained, values / values.sum(), rtol=1e-12) and rows[0].identity_error < 1e-10


def test_rows_without_spread_have_no_coordinates(spark):
    same = table(spark, np.ones((4, 12)))
    assert [(r.n, r.deviation, r.whitened) for r in whiten(same).collect()] == [(4, 0, [])] * 4
    assert whiten(same.filter("vec_id > 899 AND vec_id < 905")).count() == 0


def test_job_returns_a_row_per_vector_and_component(spark, sf001):
    rows = whitened_components(spark, sf001).toPandas()
    n = int(rows["n"][0])
    assert len(rows) == 32 * n and set(rows["component"]) == set(range(1, 33)) and rows["identity_error"][0] < 1e-4
    shares = rows.groupby("component")["explained"].first()
    assert shares.is_monotonic_decreasing and shares.sum() < 1
    assert np.allclose(rows.groupby("component")["whitened"].var(ddof=0), 1)
