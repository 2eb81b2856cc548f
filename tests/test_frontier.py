"""Properties of the exact long-only frontier solver and the sampled frontier."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.operators import portfolio as pf


def floats(xs):
    return [float(x) for x in xs]


def random_problem(seed: int, k: int):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(40, k)) * 0.05
    cov = np.cov(a, rowvar=False) * 12
    mu = rng.normal(0.01, 0.02, size=k) * 12
    return mu, cov


def test_candidates_are_reproducible_and_normalised(spark):
    mu, cov = random_problem(5, 4)
    moments = spark.createDataFrame(
        [(9, dt.date(2021, 4, 30), ["A", "B", "C", "D"], 40, floats(mu / 12), [floats(r / 12) for r in cov])],
        "basket_id long, as_of date, assets array<string>, n_obs long, mu array<double>, cov array<array<double>>",
    )
    a = pf.candidate_portfolios(moments, n=3_000).orderBy("portfolio_id").toPandas()
    b = pf.candidate_portfolios(moments.repartition(3), n=3_000).orderBy("portfolio_id").toPandas()
    assert len(a) == 3_000 and a["portfolio_id"].tolist() == list(range(3_000))
    w = np.vstack(a["weights"].to_numpy())
    assert np.allclose(w.sum(axis=1), 1) and (w > 0).all()
    assert np.array_equal(w, np.vstack(b["weights"].to_numpy()))
    assert np.allclose(a["ret"], 12 * w @ (mu / 12))
    assert np.allclose(a["risk"], np.sqrt(12 * np.einsum("ti,ij,tj->t", w, cov / 12, w)))


def by_supports(mu, cov, targets):
    """Least variance per target by trying every set of held assets."""
    best = np.full(len(targets), np.inf)
    for held in (list(c) for size in range(1, len(mu) + 1) for c in itertools.combinations(range(len(mu)), size)):
        n = len(held)
        kkt = np.zeros((n + 2, n + 2))
        kkt[:n, :n], kkt[:n, n], kkt[:n, n + 1] = 2 * cov[np.ix_(held, held)], 1, mu[held]
        kkt[n:, :n] = kkt[:n, n:].T
        right = np.zeros((n + 2, len(targets)))
        right[n], right[n + 1] = 1, targets
        w = (np.linalg.pinv(kkt, rcond=1e-13) @ right)[:n].T
        ok = (w >= -1e-9).all(1) & (np.abs(w.sum(1) - 1) < 1e-9) & (np.abs(w @ mu[held] - targets) < 1e-9)
        variance = np.einsum("ti,ij,tj->t", w, cov[np.ix_(held, held)], w)
        best = np.where(ok, np.minimum(best, variance), best)
    return best


def test_moments_without_a_solution_are_an_error(spark):
    schema = "basket_id string, as_of date, mu array<double>, cov array<array<double>>"
    row = lambda mean, variance: ("b7", dt.date(2020, 1, 31), [0.01, mean], [[variance, 0.0], [0.0, variance]])
    assert pf.efficient_frontier(spark.createDataFrame([row(0.02, 1e20)], schema)).count() == 100
    with pytest.raises(Exception, match="basket_id b7, as of 2020-01-31"):
        pf.efficient_frontier(spark.createDataFrame([row(float("nan"), 1.0)], schema)).collect()


def test_candidates_of_one_basket_are_drawn_in_many_tasks(spark):
    moments = spark.createDataFrame([(1, dt.date(2020, 1, 31), [0.01, 0.02], [[0.1, 0.0], [0.0, 0.1]])],
                                    "basket_id long, as_of date, mu array<double>, cov array<array<double>>")
    tasks = pf.candidate_portfolios(moments, n=100_000).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 4
