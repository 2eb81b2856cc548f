"""Nearest-neighbour market-or-cash classifier, per asset.

A ticker's labelled rows are monthly, so a group holds at most a few hundred
rows whatever the size of the bar history. Each ticker is one
``applyInPandas`` group: its training and test points meet inside the task as
a small distance matrix, so no pair rows are ever materialised or shuffled.

Voting rules: neighbours are the k training points of least distance, ties in
distance going to the earlier date. ``uniform`` counts votes; ``distance``
weights them by 1/d, except that when any neighbour is at distance 0 only
those vote, equally. A tied vote gives class 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ["volatility", "momentum", "moving_avg"]

# The tuning grid in candidate order: metric, then neighbours, then weights.
METRICS = ["minkowski", "euclidean", "manhattan"]
NEIGHBOURS = [3, 5, 7, 10]
WEIGHTS = ["uniform", "distance"]
GRID = [(m, k, w) for m in METRICS for k in NEIGHBOURS for w in WEIGHTS]


def distances(train: np.ndarray, test: np.ndarray, metric: str) -> np.ndarray:
    diff = test[:, None, :] - train[None, :, :]
    if metric == "manhattan":
        return np.abs(diff).sum(axis=2)
    return np.sqrt((diff ** 2).sum(axis=2))


def neighbours(dist: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k nearest training points per test row; training
    points are in date order, so a stable sort breaks ties by date."""
    return np.argsort(dist, axis=1, kind="stable")[:, :k]


def vote(dist: np.ndarray, labels: np.ndarray, k: int, weights: str) -> np.ndarray:
    idx = neighbours(dist, k)
    d = np.take_along_axis(dist, idx, axis=1)
    y = labels[idx]
    if weights == "uniform":
        w = np.ones_like(d)
    else:
        zero = d == 0
        with np.errstate(divide="ignore"):
            w = np.where(zero.any(axis=1, keepdims=True), zero.astype(float), 1.0 / d)
    ones = (w * (y == 1)).sum(axis=1)
    zeros = (w * (y != 1)).sum(axis=1)
    return (ones > zeros).astype(np.int32)


def _close_rows(train: np.ndarray, test: np.ndarray, metric: str, k: int, rows: np.ndarray, close: np.ndarray,
                most: int = 8) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of test rows with the training rows among which their ``k`` neighbours are.
    By the triangle inequality these lie within a known distance of the block's centre.
    Blocks are halved along their widest side, and each half searches what is left."""
    block = test[rows]
    centre = (block.min(axis=0) + block.max(axis=0))[None] / 2
    away = distances(train[close], centre, metric)[0]
    bound = np.partition(away, k - 1)[k - 1] + 2 * distances(centre, block, metric).max()
    close = close[~(away > bound * (1 + 1e-9))]
    if len(rows) <= most:
        yield rows, close
    else:
        half = len(rows) // 2
        order = rows[np.argpartition(block[:, np.ptp(block, axis=0).argmax()], half)]
        for part in (order[:half], order[half:]):
            yield from _close_rows(train, test, metric, k, part, close, most)


def class_share(train: np.ndarray, labels: np.ndarray, test: np.ndarray, metric: str, k: int, weights: str) -> np.ndarray:
    """Share of the votes for class 1 per test row; ties in distance go to the earlier
    training row."""
    shares, k = np.empty(len(test)), min(k, len(train))
    blocks = _close_rows(train, test, metric, k, np.arange(len(test)), np.arange(len(train))) if len(test) else []
    for rows, close in blocks:
        dist = distances(train[close], test[rows], metric)
        near = np.sort(neighbours(dist, k), axis=1)
        d, ones = np.take_along_axis(dist, near, axis=1), labels[close][near] == 1
        if weights == "distance":
            exact = (d == 0).any(axis=1, keepdims=True)
            votes = np.where(exact, d == 0, 1 / np.where(d == 0, 1, d))
        else:
            votes = np.ones_like(d)
        shares[rows] = (votes * ones).sum(axis=1) / votes.sum(axis=1)
    return shares


CLASSIFY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("votes_1", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("kth_distance", T.DoubleType()),
])


def knn_classify(labelled: DataFrame, train_end, k: int = 5) -> DataFrame:
    """Five-nearest-neighbour decision for each test row from the same
    ticker's training rows (Euclidean, unscaled features)."""
    split = F.col("date") <= F.lit(train_end)
    rows = labelled.select("ticker", "date", *FEATURES, "target", split.alias("is_train"))

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        train = pdf[pdf.is_train]
        test = pdf[~pdf.is_train]
        if len(train) < k or test.empty:
            return pd.DataFrame(columns=[f.name for f in CLASSIFY_SCHEMA.fields])
        dist = distances(train[FEATURES].to_numpy(float), test[FEATURES].to_numpy(float), "euclidean")
        idx = neighbours(dist, k)
        votes = (train["target"].to_numpy()[idx] == 1).sum(axis=1)
        return pd.DataFrame({
            "ticker": test["ticker"].to_numpy(), "date": test["date"].to_numpy(),
            "votes_1": votes.astype(np.int32), "prediction": (votes >= (k // 2 + 1)).astype(np.int32),
            "kth_distance": np.take_along_axis(dist, idx, axis=1)[:, -1],
        })

    return rows.groupBy("ticker").applyInPandas(per_ticker, CLASSIFY_SCHEMA)


GRID_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("candidate", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("n_neighbors", T.IntegerType()),
    T.StructField("weights", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("accuracy", T.DoubleType()),
])


def fold_accuracies(x: np.ndarray, y: np.ndarray, folds: np.ndarray, n_folds: int):
    """Accuracy of every grid candidate on every fold, fitting on the others.
    Rows must be in date order. Yields (candidate, fold, accuracy)."""
    for f in range(n_folds):
        held = folds == f
        if not held.any() or held.all():
            continue
        per_metric = {}
        for c, (metric, k, weights) in enumerate(GRID):
            if metric not in per_metric:
                per_metric[metric] = distances(x[~held], x[held], metric)
            dist = per_metric[metric]
            kk = min(k, dist.shape[1])
            pred = vote(dist, y[~held], kk, weights)
            yield c, f, float((pred == y[held]).mean())


def knn_fold_scores(folded: DataFrame, n_folds: int = 3, min_rows: int = 15) -> DataFrame:
    """Per ticker with at least ``min_rows`` training rows: every candidate's
    accuracy on every fold of ``folded`` (ticker, date, features, target, fold)."""
    rows = folded.select("ticker", "date", *FEATURES, "target", "fold")

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=[f.name for f in GRID_SCHEMA.fields])
        pdf = pdf.sort_values("date", kind="stable")
        x = pdf[FEATURES].to_numpy(float)
        y = pdf["target"].to_numpy()
        out = [(pdf["ticker"].iloc[0], c, GRID[c][0], GRID[c][1], GRID[c][2], f, acc)
               for c, f, acc in fold_accuracies(x, y, pdf["fold"].to_numpy(), n_folds)]
        frame = pd.DataFrame(out, columns=[f.name for f in GRID_SCHEMA.fields])
        return frame.astype({"candidate": "int32", "n_neighbors": "int32", "fold": "int32"})

    return rows.groupBy("ticker").applyInPandas(per_ticker, GRID_SCHEMA)


def knn_grid_search(folded: DataFrame, n_folds: int = 3, min_rows: int = 15) -> DataFrame:
    """Mean fold accuracy per ticker and candidate, with the best marked
    (highest mean, lowest candidate on ties)."""
    scores = knn_fold_scores(folded, n_folds, min_rows)
    mean = scores.groupBy("ticker", "candidate", "metric", "n_neighbors", "weights").agg(
        F.avg("accuracy").alias("mean_accuracy"))
    best = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("mean_accuracy"), "candidate")) == 1
    return mean.withColumn("is_best", best)


# Reference SQL (DuckDB): brute-force neighbours of every test row.
def _knn_sql() -> str:
    from marketlens.operators.features import LABELLED_SQL_BASE

    return LABELLED_SQL_BASE + """,
tr AS (SELECT * FROM labelled WHERE date <= DATE '2014-10-31'),
te AS (SELECT * FROM labelled WHERE date >= DATE '2014-11-01'),
n_train AS (SELECT ticker, count(*) AS n FROM tr GROUP BY ticker),
nb AS (
  SELECT te.ticker, te.date, tr.target,
    sqrt((te.volatility - tr.volatility) ^ 2 + (te.momentum - tr.momentum) ^ 2
         + (te.moving_avg - tr.moving_avg) ^ 2) AS d,
    tr.date AS train_date
  FROM te JOIN tr ON te.ticker = tr.ticker
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY d, train_date) AS rn FROM nb
)
SELECT r.ticker, r.date, CAST(sum(r.target) AS INTEGER) AS votes_1,
       CAST(sum(r.target) >= 3 AS INTEGER) AS prediction, max(r.d) AS kth_distance
FROM ranked r JOIN n_train n ON r.ticker = n.ticker AND n.n >= 5
WHERE r.rn <= 5 GROUP BY r.ticker, r.date"""


KNN_CLASSIFY_SQL = _knn_sql()
