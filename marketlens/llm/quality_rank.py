"""Rank documents by quality with a Bradley-Terry model.

Each text gets a score, and the probability that one text is preferred to another is
the logistic function of their score difference. The score is linear in a few dozen
measures of the whole text. It is fitted to preference pairs, each a labelled good
and a labelled bad document, by logistic loss on the differences of their measures.
Every labelled document takes part in several pairs, and each step of the fit is one
aggregation over all of them. Scores are shifted so that the cut of 0.7 falls on the
score quantile below which lies the share of bad labels.

Null texts are measured as empty ones. Without labels of both kinds every score is
0.5. Repeated rows are scored alike; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import fold
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

PAIRS = 40_000  # least number of pairs, if the labels allow as many
PARTNERS = 4    # least number of pairs for a document of the more frequent label
GROUP = 64      # documents of the rarer label that are paired in one group
BINS = 1024
RIDGE = 1e-3
CUT = 0.7

_SIGNS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def measures(text: bytes | None) -> np.ndarray:
    """Measures of a whole text: shares of characters, words and repetition."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).astype(float)
    size = max(1, len(text))
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(1, len(words))
    distinct = len(set(words))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    shares = np.array([
        counts[65:91].sum() / max(1, letters), counts[48:58].sum() / size, counts[128:].sum() / size,
        counts[_SIGNS].sum() / n, (counts[33] + counts[63]) / n, letters / size, counts[32] / size, counts[10] / size,
        1 - distinct / n, 1 - len(set(lines)) / max(1, len(lines)), max((len(w) for w in words), default=0) / size,
        sum(a == b for a, b in zip(words, words[1:])) / n])
    plain = np.array([np.log1p(len(words)), np.log1p(size / n), np.log1p(distinct), np.log1p(len(lines)),
                      distinct / n ** 0.8, float(not words)])
    signs = np.minimum(counts[_SIGNS] / n, 2)
    return np.concatenate([plain, shares, np.sqrt(shares), np.sqrt(signs), shares > 0.3])


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``measures`` of each text in place of the text."""
    kept = [c for c in docs.columns if c not in ("text", "measures")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measures(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(rows, pa.list_(pa.float64()))], [*kept, "measures"])

    schema = docs.select(kept).withColumn("measures", F.array(F.lit(0.0))).schema
    return docs.select(*kept, "text").mapInArrow(run, schema)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("measures").flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``part`` over blocks of all rows' measures, added up within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return sum(np.frombuffer(r.total) for r in rows.select("measures").mapInArrow(run, "total binary").collect())


def _pairs(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Differences of measures, better less worse. Documents are dealt into groups, and in
    each group every document meets several of the other label."""
    groups = max(1, min(good, bad) // GROUP)
    partners = max(PARTNERS, -(-PAIRS // max(good, bad)))

    def pair(group: pd.DataFrame) -> pd.DataFrame:
        x, is_good = np.stack(group["measures"]), group["quality"].to_numpy() == 1
        x, is_good = (v[np.lexsort(x.T)] for v in (x, is_good))
        better, worse = np.flatnonzero(is_good), np.flatnonzero(~is_good)
        most, least = max(len(better), len(worse)), min(len(better), len(worse))
        i, turn = np.arange(most)[:, None], np.arange(min(partners, least))[None]
        a, b = np.broadcast_to(i, (most, turn.size)).ravel(), ((i + turn) % max(least, 1)).ravel()
        a, b = (a, b) if len(better) == most else (b, a)
        return pd.DataFrame({"measures": list(x[better[a]] - x[worse[b]])})

    return (rows.groupBy(F.pmod(F.xxhash64("measures"), F.lit(groups)).alias("group"))
            .applyInPandas(pair, "measures array<double>"))


def _ranked_score(rows: DataFrame, weights: np.ndarray, below: int) -> float:
    """The score of the row with ``below`` rows before it, by ever finer counts of all scores."""
    def span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = _matrix(batch) @ weights
                yield pa.RecordBatch.from_arrays([pa.array([scores.min()]), pa.array([scores.max()])], ["low", "high"])

    low, high = rows.select("measures").mapInArrow(span, "low double, high double").agg(F.min("low"), F.max("high")).first()
    for _ in range(4):
        edges = np.linspace(low, high, BINS + 1)
        if not low < high:
            break
        under = np.cumsum(_total(rows, lambda x: np.bincount(np.searchsorted(edges, x @ weights, "right"), minlength=BINS + 2).astype(float)))
        at = min(int(np.searchsorted(under, below, "right")), BINS)
        low, high = edges[max(at - 1, 0)], edges[max(at, 1)]
    return float(low)


def fit(rows: DataFrame) -> tuple[np.ndarray, float, float]:
    """Weights, the score at the cut, and the scale of scores, from all ``rows``
    (``measures``, ``quality``)."""
    work = Workspace(rows.sparkSession, "quality")
    rows = work.save(rows.select("measures", "quality"), "labelled")
    counts = {r.quality: r.n for r in rows.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    width = len(measures(b""))
    if not good or not bad:
        return np.zeros(width), 0.0, 0.0
    n = good + bad
    mean = _total(rows, lambda x: x.sum(0)) / n
    spread = np.sqrt(_total(rows, lambda x: ((x - mean) ** 2).sum(0)) / n)
    unit = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0)
    pairs = work.save(_pairs(rows, good, bad), "pairs")
    count, weights = pairs.count(), np.zeros(width)
    for _ in range(30):  # Newton steps on the convex loss
        def slopes(gap: np.ndarray) -> np.ndarray:
            gap = gap * unit
            p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            return np.concatenate([gap.T @ p, ((gap * (p * (1 - p))[:, None]).T @ gap).ravel()])

        total = _total(pairs, slopes) / count
        move = np.linalg.solve(total[width:].reshape(width, width) + RIDGE * np.eye(width), RIDGE * weights - total[:width])
        weights = weights - move
        if np.abs(move).max() < 1e-8:
            break
    weights = weights * unit
    scale = np.sqrt(_total(rows, lambda x: np.array([(((x - mean) @ weights) ** 2).sum()]))[0] / n)
    # The cut lies between the two scores that the share of bad labels falls between.
    last, first = (_ranked_score(rows, weights, below) for below in (bad - 1, bad))
    middle = last + (1 - bad / n) * (first - last)
    work.drop("labelled", "pairs")
    return weights, middle, float(scale or 1)


def learn_quality(labelled: DataFrame) -> tuple[np.ndarray, float, float]:
    """Fit on all rows of ``labelled`` (``text``, ``quality`` 0 or 1)."""
    return fit(measured(labelled.select("text", "quality")))


def score_measured(rows: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """``doc_id`` and ``score`` of texts already measured."""
    weights, middle, scale = model
    shift = np.log(CUT / (1 - CUT)) if scale else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = np.clip((_matrix(batch) @ weights - middle) * (4 / scale if scale else 0) + shift, -30, 30)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-z)))], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "measures").mapInArrow(run, f"doc_id {kind}, score double")


def rank_quality(docs: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, ``CUT`` at the chosen quantile)."""
    return score_measured(measured(docs.select("doc_id", "text")), model)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of four is never learned from."""
    docs = spark.read.parquet(table_file(folder, "documents"))
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = (spark.read.parquet(table_file(folder, "labels")).where(~held_out & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("int")))
    rows = Workspace(spark, "quality-report").save(measured(docs.select("doc_id", "text")), "measured")
    return score_measured(rows, fit(rows.join(labels, "doc_id"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
