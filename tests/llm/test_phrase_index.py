"""Passages of test items in documents against a plain word-by-word search."""

import hashlib
import re

import pytest

from marketlens.llm.phrase_index import contamination_report, find_passages
from marketlens.sources.tables import table_file

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, window=10):
    """Per document its id, number of words, hit words and matching items."""
    windows = {}
    for item_id, text in items:
        words = _words(text)
        for s in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[s:s + window]), set()).add(item_id)
    found = []
    for doc_id, text in docs:
        words, hit, ids = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                of = windows.get(tuple(words[i:i + size]))
                if of:
                    hit.update(range(i, i + size))
                    ids |= of
        found.append((doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found, key=str)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_every_document(spark, request, table):
    folder = request.getfixturevalue(table)
    docs, items = (spark.read.parquet(table_file(folder, t)).collect() for t in ("documents", "benchmark"))
    want = [(d, n, h, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), h > 0)
            for d, n, h, ids in _plain([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])]
    rows = contamination_report(spark, folder).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(want, key=str)
    assert sum(w[5] for w in want) > 5 and all(r.n_near_items >= r.n_items for r in rows)


ITEMS = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "the the the"), (3, None), (4, "!?"),
         (5, "Solo"), (None, "alpha beta gamma"), (1, "the the the"), (6, "a b a b a b a b a b a b")]
DOCS = [(1, "ONE two, three four five six seven eight nine ten x eleven twelve"), (1, "two three four five six seven eight nine ten eleven"),
        (None, None), (2, ""), (3, "the the the the"), (3, "the the the the"), (4, "solo"), (None, "x alpha beta gamma y alpha gamma"),
        (5, "b a b a b a b a b a b a b"), (6, "one two three four five six seven eight nine x ten eleven twelve"), (7, "ten nine eight"),
        (8, "the " * 3000 + "one two three four five six seven eight nine ten eleven twelve")]


def test_small_rows(spark):
    docs = spark.createDataFrame([(*d, "made up") for d in DOCS], "doc_id long, text string, term string")
    items = spark.createDataFrame([(*i, 0) for i in ITEMS], "item_id long, text string, place int")
    rows = find_passages(docs, items).collect()
    got = sorted(((r.doc_id, r.n_words, len({w for p in r.passages for w in range(p.first_word, p.last_word + 1)}),
                   sorted({str(p.item_id) for p in r.passages if p.item_id is not None})) for r in rows), key=str)
    assert got == _plain(DOCS, ITEMS)
    near = {r.doc_id: r.near_items for r in rows if not r.passages}
    assert near[6] == [1] and near[7] == [] and near[2] == []
    assert [r.passages for r in find_passages(docs, items.limit(0)).collect()] == [[]] * len(DOCS)
    assert find_passages(docs.limit(0), items).count() == 0
