"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the
``documents`` table. All but the last return the same columns; the last returns the
packed pieces. ``run`` writes each stage's result and reads it back for the next, so
a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.language_id import BUCKETS, UNKNOWN, identify, learn_languages
from marketlens.llm.packing import pack_documents
from marketlens.llm.secret_scan import mask_spans, secret_spans
from marketlens.llm.shingle_join import similar_documents
from marketlens.llm.source_mix import mix_sources
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file


def _rows(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of the struct ``row``, some of them changed."""
    return [changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema]


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a text in a known language, and fill in a missing
    ``lang`` with the language found. If no document has a ``lang`` to learn from, only
    texts without a letter are dropped, and ``lang`` stays as it is."""
    names, weights = learn_languages(docs)
    if not names:
        any_language = ["any"], np.zeros((BUCKETS, 1), np.float32)
        return identify(docs, any_language, whole_rows=True).where(F.col("lang_pred") != UNKNOWN).select(_rows(docs))
    found = identify(docs, (names, weights), whole_rows=True)
    return found.where(F.col("lang_pred") != UNKNOWN).select(_rows(docs, lang=F.coalesce("row.lang", "lang_pred")))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies. Rows are told
    apart by a key of their own, so missing and repeated ids lose no text."""
    keyed = Workspace(spark, "distinct").save(docs.select(
        F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component_id").agg(first.alias("key"))
    return keyed.join(kept, "key", "left_semi").select(_rows(docs))


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret found by a mask; no document is dropped."""
    found = secret_spans(docs, whole_rows=True).withColumn("masked", mask_spans(F.col("row.text"), F.col("spans")))
    return found.select(_rows(docs, text=F.col("masked"), n_chars=F.when(
        F.size("spans") > 0, F.length("masked")).otherwise(F.col("row.n_chars"))))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares.
    A document without an id is drawn by its text."""
    own = F.coalesce("doc_id", F.xxhash64("text", "source")).alias("doc_id")
    copies = (mix_sources(docs.select(own, "text", "source")).groupBy("doc_id")
              .agg(F.max("copies").alias("copies")).where("copies > 0"))
    repeated = docs.select(own, F.struct("*").alias("row")).join(copies, "doc_id")
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(_rows(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("near duplicates", distinct_documents),
    ("secret scans", masked_secrets),
    ("source mix", mixed_sources),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, work = spark.read.parquet(table_file(folder, "documents")), Workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
