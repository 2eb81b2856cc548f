"""Mined phrases against a count of every phrase."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm.collocations import collocations, document_collocations
from marketlens.sources.tables import table_file


def _plain(rows, least=30, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, count = lang or "und", counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                count.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(a, inside.get(p[i:i + size], 0))
        found = []
        for p, a in phrases.items():
            score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            if 100 * inside.get(p, 0) < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, text.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, text, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_every_document(spark, request, table):
    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(table_file(folder, "documents")).select("lang", "text").collect()
    want = _plain([(r.lang, r.text) for r in docs])
    assert sorted(map(tuple, document_collocations(spark, folder).collect())) == want
    assert len(want) > 100


def test_small_rows(spark):
    draw = random.Random(5)
    words = ["The", "the", "New", "York", "é", "x\x1cy", "of"]
    rows = [(draw.choice(["en", None, "und", "fr"]), "".join(draw.choice(words) + draw.choice([" ", "\t ", " ", ", ", "\n", " . "]) for _ in range(draw.randint(0, 80))))
            for _ in range(60)] + [("en", None), (None, ""), ("de", "kurz"), ("en", "new york " * 500)] * 2
    docs = spark.createDataFrame([(*r, 1, "made up") for r in rows], "lang string, text string, n int, phrase string")
    got = sorted(map(tuple, collocations(docs, least=5, top=40).collect()))
    assert got == _plain(rows, 5, 40) and len(got) > 60
    assert collocations(docs.limit(0)).count() == 0
