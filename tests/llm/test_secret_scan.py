"""Secret spans against Python's regular expressions, and the randomness battery.
All credentials here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm.secret_scan import KINDS, mask_spans, secret_spans
from marketlens.sources.tables import table_file

PATTERNS = [
    (re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    (re.compile("[0-9a-f]+"), 0, 24),
]


def _known(text):
    return sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(PATTERNS, 1)
                  for m in p.finditer(text or "") if len(m[g]) >= least)


def _spans(docs):
    return [(r.doc_id, [tuple(s) for s in r.spans]) for r in secret_spans(docs).collect()]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_known_formats_in_every_document(spark, request, table):
    docs = spark.read.parquet(table_file(request.getfixturevalue(table), "documents"))
    got = sorted((i, [s for s in spans if s[1] < len(KINDS)]) for i, spans in _spans(docs))
    want = sorted((r.doc_id, _known(r.text)) for r in docs.collect())
    assert got == want
    assert sum(bool(s) for _, s in want) > 10


def test_odd_texts(spark):
    texts = [None, "", "secret=token : abcdefgh", "ſecret=abcdefgh", "é😀 PASSWORD='abc123' x", "AKIA" + "B" * 15, "AKIA" + "B" * 16,
             "a" * 23, "f" * 24, "token=" + "a1" * 30_000, "word " * 100_000 + "Token: abcdef", "api_key=short ApiKey =  longer7"]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans array<int>")
    got = _spans(docs)
    assert len(got) == 2 * len(texts)
    for i, spans in got:
        assert [s for s in spans if s[1] < len(KINDS)] == _known(texts[i])
    assert _spans(docs.limit(0)) == []


def test_random_tokens_are_told_from_structured_ones(spark):
    rnd = random.Random(5)
    alphabets = ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
                 "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    secret = ["".join(rnd.choice(rnd.choice(alphabets[i % 3:i % 3 + 1])) for _ in range(rnd.choice([32, 40, 64]))) + "7" for i in range(150)]
    plain = [w * 20 + str(i) for i, w in enumerate(["abc", "on", "item-", "aaaa/", "page_"] * 30)]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(secret + plain)], "doc_id long, text string")
    flagged = {i for i, spans in _spans(docs) if any(s[1] == len(KINDS) for s in spans)}
    assert len([i for i in flagged if i < 150]) >= 0.85 * 150
    assert len([i for i in flagged if i >= 150]) <= 0.05 * 150


def test_mask(spark):
    row = spark.createDataFrame([("né secret=abcdef1 end", [(3, 1, 17), (10, 4, 17), (18, 3, 21)]), ("x", [])],
                                "t string, s array<struct<start:int,kind:int,end:int>>")
    assert [r[0] for r in row.select(mask_spans(F.col("t"), F.col("s"))).collect()] == ["né [SECRET] [SECRET]", "x"]
