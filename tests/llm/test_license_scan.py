"""Licence phrases against a plain word-by-word search."""

import re

import pytest

from marketlens.llm.license_scan import PHRASES, license_report, scan_words
from marketlens.sources.tables import table_file

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _plain(words):
    return sorted((i, i + len(p.split()) - 1, label) for p, label in PHRASES.items()
                  for i in range(len(words)) if words[i:i + len(p.split())] == p.split())


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_every_document(spark, request, table):
    folder = request.getfixturevalue(table)
    want = {}
    for r in spark.read.parquet(table_file(folder, "documents")).collect():
        places, words = _plain(_words(r.text)), _words(r.text)
        starts = [p[0] for p in places]
        want.setdefault(r.doc_id, []).append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                                              ",".join(sorted({p[2] for p in places}))))
    got = {}
    for r in license_report(spark, folder).collect():
        got.setdefault(r.doc_id, []).append((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in want.items()}
    assert sum(v[0][1] > 0 for v in want.values()) > 5


@pytest.mark.parametrize("text,labels", [
    (None, []), ("", []), ("mit license", []), ("Under the MIT License under the mit license.", ["mit", "mit"]),
    ("given undr the MIT lisense here", ["mit"]), ("under the BSD license", []), ("under the mpl license", []),
    ("Apache Licence, Version 2.0", ["apache-2"]), ("apache license version 1", []), ("x " * 50_000 + "GNU Genral public licence", ["gpl"]),
])
def test_near_notices(text, labels):
    _, _, near = scan_words(text and text.encode())
    assert [n[2] for n in near] == labels
    for first, last, label, similarity in near:
        assert 0.8 < similarity <= 1
        assert len(_words(text)[first:last + 1]) == last - first + 1
