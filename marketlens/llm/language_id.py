"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the sets of byte n-grams (lengths 1 to 4) that occur in
them, however often: ``k(x, y) = |X & Y| / sqrt(|X| |Y|)``. A few hundred landmark
texts span the kernel's Nyström features, and one-versus-rest kernel ridge
regression on them gives a score per language. Since the features are linear in the
n-gram sets, landmarks and ridge weights fold into one matrix, and texts are scored
by batched matrix products of whole-text n-gram sets with it.

Null texts and texts without a letter are ``und`` with score 0, as is everything if
no labelled row exists. Only letters count, so digits and marks do not matter.
Repeated rows are scored alike; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.sampling import fold, sample_per_label
from marketlens.sources.tables import table_file

TRAINING_ROWS = 1600  # most labelled rows the model is fitted on, shared evenly by language
LANDMARKS = 320
BUCKETS = 1 << 14
RIDGE = 1e-2
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


def ngram_set(text: str | None) -> np.ndarray:
    """Which hashed n-grams of lengths 1 to 4 occur in the text."""
    present = np.zeros(BUCKETS, bool)
    codes = _LOWER[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, 5):
        if len(codes) < n:
            break
        gram = (gram[:len(codes) - n + 1] << np.uint32(8)) | codes[n - 1:]
        present[(gram * np.uint32(2654435761 + 2 * n)) >> np.uint32(32 - 14)] = True
    return present


def _unit(sets: np.ndarray) -> np.ndarray:
    return sets / np.sqrt(np.maximum(sets.sum(1, keepdims=True), 1)).astype(np.float32)


def fit(sets: np.ndarray, labels: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages, and the matrix that maps normalised n-gram sets to scores."""
    names = sorted(set(labels))
    if not names:
        return names, np.zeros((BUCKETS, 0), np.float32)
    rows = _unit(sets.astype(np.float32))
    landmarks = rows[np.random.default_rng(1).permutation(len(rows))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = (rows @ landmarks.T) @ project
    wanted = np.where(np.array(labels)[:, None] == np.array(names), 1.0, -1.0)
    gram = features.T @ features + RIDGE * len(rows) / len(landmarks) * np.eye(features.shape[1])
    return names, (landmarks.T @ (project @ np.linalg.solve(gram, features.T @ wanted))).astype(np.float32)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.packbits(ngram_set(t.as_py())).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(sets, pa.binary())], ["lang", "grams"])

    rows = sample_per_label(labelled.where("lang is not null and text is not null"), "lang", TRAINING_ROWS)
    sample = sorted(map(tuple, rows.select("lang", "text").mapInArrow(run, "lang string, grams binary").collect()))
    sets = np.array([np.unpackbits(np.frombuffer(g, np.uint8)) for _, g in sample], np.uint8).reshape(-1, BUCKETS)
    return fit(sets, [lang for lang, _ in sample])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], whole_rows: bool = False) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``. With
    ``whole_rows`` a struct ``row`` of all its columns takes the place of ``doc_id``."""
    names, weights = model
    own = F.struct("*").alias("row") if whole_rows else F.col("doc_id")
    given = docs.select(own, "text")
    name = given.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for start in range(0, batch.num_rows, 128):
                texts = batch.column("text").slice(start, 128).to_pylist()
                known = np.array([bool(names and t and _LETTER.search(t)) for t in texts])
                values = _unit(np.array([ngram_set(t) for t in texts]).astype(np.float32)) @ weights
                top = values.argmax(1) if names else np.zeros(len(texts), int)
                best += [names[k] if ok else UNKNOWN for k, ok in zip(top, known)]
                score += [float(np.clip((1 + v[k]) / 2, 0, 1)) if ok else 0.0 for v, k, ok in zip(values, top, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                [name, "lang_pred", "score"])

    schema = StructType([given.schema[0]]).add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(run, schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of three is never learned from."""
    docs = spark.read.parquet(table_file(folder, "documents"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
