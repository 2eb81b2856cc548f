"""Language and quality models by held-out accuracy, and their odd cases."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.language_id import identify, language_report, learn_languages
from marketlens.llm.quality_rank import learn_quality, quality_report, rank_quality
from marketlens.sources.tables import table_file

ODD = [(1, None), (2, ""), (3, "12 — !!"), (4, "and the " * 200_000), (5, "a"), (5, "a")]


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(table_file(sf001, "documents"))
    got = language_report(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null and n_chars > 20")
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right >= 0.97
    model = learn_languages(docs)
    odd = [tuple(r) for r in identify(spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, score string"), model).collect()]
    assert [r[1] for r in odd[:4]] == ["und", "und", "und", "en"]
    assert [r[2] for r in odd[:3]] == [0, 0, 0] and odd[4] == odd[5]
    assert identify(docs.limit(0), model).collect() == []


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify(docs, learn_languages(docs)).collect()] == [(1, "und", 0.0)]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(table_file(sf001, "labels"))
    rows = quality_report(spark, sf001).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 5
    assert sum(a > b for a in good for b in bad) >= 0.97 * len(good) * len(bad)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_is_learned_from_all_labels(spark, scratch):
    """Made-up texts with noisy labels: the cut leaves exactly as many of the learned
    documents below it as have a bad label."""
    rng = np.random.default_rng(2)
    digits = rng.integers(0, 12, 14_000)
    rows = [(i, " ".join(["".join(rng.choice(list("abcdeXYZ"), rng.integers(2, 9))) for _ in range(rng.integers(8, 20))]) + "7" * int(d),
             int(d + rng.normal() * 3 < 8)) for i, d in enumerate(digits)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.drop("quality").write.parquet(os.path.join(scratch, "documents.parquet"))
    table.drop("text").write.parquet(os.path.join(scratch, "labels.parquet"))
    learned = quality_report(spark, scratch).where("not held_out").join(table, "doc_id").select("predicted", "quality").toPandas()
    assert len(learned) > 10_000 and (learned["quality"] == 0).sum() > 1000
    assert abs((learned["predicted"] == 0).sum() - (learned["quality"] == 0).sum()) <= 1


@pytest.mark.parametrize("labelled", [[], [("fine text", 1)]])
def test_quality_without_both_labels(spark, labelled):
    model = learn_quality(spark.createDataFrame(labelled, "text string, quality int"))
    docs = spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, quality int")
    assert [r.score for r in rank_quality(docs, model).collect()] == [0.5] * len(ODD)
    assert rank_quality(docs.limit(0), model).collect() == []
