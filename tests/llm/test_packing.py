"""Packing: exact token pieces, gapless sequences and a near-minimal count."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.packing import pack, pack_documents
from marketlens.llm.tokens import token_ids
from marketlens.sources.tables import table_file

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quick_ids_equal_the_library(spark, sf001):
    encode = token_ids(TOKENIZER)
    assert encode.quick is not None
    texts = [r.text or "" for r in spark.read.parquet(table_file(sf001, "documents")).limit(300).collect()]
    texts += ["", " ", "a<|endoftext|>b", "tab\tand\r\n  spaces   ", "naïve “quotes” — 12½ €", "漢字   \x85 \x1c ʼ", "x" * 5000]
    for text in texts:
        assert encode(text).tolist() == encode.exact.encode(text, add_special_tokens=False).ids


def _check(rows, docs, sequence=2048):
    encode = token_ids(TOKENIZER)
    ids = {i: np.array([*encode.exact.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in docs}
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, found in by_doc.items():
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [sum(p.length for p in found[:k]) for k in range(len(found))]
        assert sum(r.length for r in found) == len(ids[i])
        assert all(r.length == sequence for r in found[1:])
    assert set(by_doc) == set(ids)
    for found in by_sequence.values():
        end = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= sequence
    return len(by_sequence), -(-sum(map(len, ids.values())) // sequence)


def test_round_trip_and_count(spark, sf001):
    docs = spark.read.parquet(table_file(sf001, "documents"))
    used, least = _check(pack_documents(docs, TOKENIZER).collect(), [(r.doc_id, r.text) for r in docs.collect()])
    assert used <= 1.01 * least + 1


@pytest.mark.parametrize("texts", [[], [None, "", " "], ["word " * 2047, "word " * 2048, "word " * 5000, "x", "x"]])
def test_odd_rows(spark, texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, TOKENIZER).collect()
    assert bool(rows) == bool(texts)
    _check(rows, list(enumerate(texts)))


def test_hard_sizes_reach_the_bound(spark):
    """Made-up lengths that fill sequences exactly when grouped well."""
    from marketlens.llm.packing import evolve

    rnd = random.Random(3)
    lengths = []
    for _ in range(60):
        cuts = sorted(rnd.sample(range(1, 100), 3))
        lengths += [b - a for a, b in zip([0, *cuts], [*cuts, 100])]
    bins = evolve(lengths, [], 100, 1)
    assert sorted(i for g in bins for i in g) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in g) <= 100 for g in bins)
    assert len(bins) <= 62


def test_short_documents_fill_their_sequences(spark):
    """Made-up pieces of 5 to 15 tokens."""
    pieces = spark.range(60_000).selectExpr(
        "id as doc_id", "0 as piece", "0L as start", "5 + pmod(xxhash64(id), 11) as length", "id as ids_crc32")
    packed = pack(pieces)
    used, tokens, rows = packed.selectExpr("count(distinct sequence_id)", "sum(length)", "count(*)").first()
    assert rows == 60_000 and used <= -(-tokens // 2048) + 1


def test_many_shards(spark, monkeypatch):
    """Made-up pieces in so many shards that their sequence ids pass 32 bits."""
    monkeypatch.setattr("marketlens.llm.packing.SHARD_ROWS", 8)
    monkeypatch.setattr("marketlens.llm.packing.SHARD_SEQUENCES", 1)
    pieces = spark.range(3000).selectExpr("id as doc_id", "0 as piece", "0L as start", "3 + id % 4 as length", "id as ids_crc32")
    used = pack(pieces, 16).groupBy("sequence_id").agg(F.sum("length").alias("full"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in used) == 3000 and max(r.full for r in used) <= 16
    assert max(r.sequence_id for r in used) >= 1 << 32
