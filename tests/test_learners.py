"""The learners on small rows that the tests make up: optima are checked against their
conditions, and the parts of a shared fit against separate fits."""

import numpy as np
import pytest
from marketlens.operators import knn


def rows(n=300, seed=0, noise=0.01):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [0.03, 0.05, 0.02]
    return x, (x[:, 2] + x[:, 1] ** 2 * 5 + rng.normal(size=n) * noise > 0.01).astype(int)


def test_neighbours_are_exact_and_few_rows_are_compared(monkeypatch):
    rng = np.random.default_rng(4)
    train, test = rng.normal(size=(3000, 3)).round(1), np.vstack([rng.normal(size=(2000, 3)).round(1), [[1e6, 0, 0]]])
    labels, plain, compared = rng.integers(0, 2, 3000), knn.distances, []

    def counted(a, b, metric):
        compared.append(len(a) * len(b))
        return plain(a, b, metric)

    monkeypatch.setattr(knn, "distances", counted)
    for metric in ("euclidean", "manhattan"):
        want = labels[knn.neighbours(plain(train, test, metric), 7)].mean(axis=1)
        assert np.allclose(knn.class_share(train, labels, test, metric, 7, "uniform"), want)
    assert sum(compared) < len(train) * len(test)  # half of all pairs for both metrics
