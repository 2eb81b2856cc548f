"""The pipeline over all documents, and each stage on odd rows."""

import importlib.util
import os

from pyspark.sql import functions as F

from marketlens.sources.tables import table_file

_spec = importlib.util.spec_from_file_location(
    "corpus_pipeline", os.path.join(os.path.dirname(__file__), "..", "..", "corpus_pipeline.py"))
corpus = importlib.util.module_from_spec(_spec)
_spec.loader.exec_module(corpus)


def test_all_stages(spark, odd):
    docs = spark.read.parquet(table_file(odd, "documents"))
    kept, columns = docs, docs.columns
    for _, stage in corpus.STAGES[:4]:
        before, kept = kept.count(), corpus.Workspace(spark, "test").save(stage(spark, kept, odd), "stage")
        assert kept.columns == columns and 0.3 * before < kept.count() <= 3 * before
    assert not kept.where(F.col("text").rlike("AKIA[A-Z0-9]{16,}|[0-9a-f]{24,}")).count()
    packed = corpus.packed_documents(spark, kept, odd)
    assert packed.where("piece = 0").count() == kept.count()


def test_stages_on_few_rows(spark):
    rows = [(1, None, None, None, None), (2, "123", "en", "a", 3), (3, "and the other of that " * 9, None, "a", 198),
            (4, "and the other of that " * 9, "en", None, 198), (4, "and the other of that " * 9, "en", None, 198)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, copies int, row string, spans string, lang_pred string"
    docs = spark.createDataFrame([(*r, 1, "r", "s", "l") for r in rows], schema)
    stages = dict(corpus.STAGES)
    got = stages["language ID"](spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(3, "en"), (4, "en"), (4, "en")]
    assert sorted(r.doc_id for r in stages["near duplicates"](spark, docs, "").collect()) == [1, 2, 3]
    for name in list(stages)[:4]:
        assert stages[name](spark, docs, "").columns == docs.columns
        assert stages[name](spark, docs.limit(0), "").collect() == []
    assert stages["secret scans"](spark, docs, "").count() == len(rows)


def test_documents_without_any_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "других слов", None)],
                                 "doc_id long, text string, lang string")
    got = corpus.known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(1, None), (4, None)]


def test_missing_and_repeated_ids_lose_no_text(spark):
    texts = [" ".join(f"{word}{k}" for k in range(30)) for word in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3])]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    kept = corpus.Workspace(spark, "test").save(corpus.distinct_documents(spark, docs, ""), "kept")
    for got in (kept, corpus.mixed_sources(spark, kept, "")):
        assert sorted(((r.doc_id, r.text) for r in got.collect()), key=lambda r: texts.index(r[1])) == rows[:4]
