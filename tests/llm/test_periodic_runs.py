"""Periodic runs against a plain search, and their collapsed texts."""

import random

import numpy as np

from marketlens.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least=6, repeats=4):
    """All runs by comparing every word with the one a period on, for every period."""
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j - i + p >= max(least, repeats * p):
                found.setdefault((i, j - i + p), p)
            i = max(i + 1, j)
    return sorted((start, length, p) for (start, length), p in found.items())


def test_random_texts_with_repeats():
    draw = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 6)):
            words = []
            for _ in range(draw.randint(0, 5)):
                unit = [draw.randint(0, draw.choice([1, 2, 5])) for _ in range(draw.randint(1, 7))]
                words += unit * draw.randint(1, 8)
                words = words[:len(words) - draw.randint(0, 2)]
            texts.append(np.array(words, np.int64))
        for text, runs in zip(texts, find_runs(texts), strict=True):
            assert sorted(map(tuple, runs.tolist())) == plain_runs(list(text))


def test_long_texts():
    unit = np.arange(700)
    one, many, none = find_runs([np.zeros(50_000, np.int64), np.tile(unit, 40)[5:-9], np.arange(30_000)])
    assert one.tolist() == [[0, 50_000, 1]]
    assert many.tolist() == [[0, 40 * 700 - 14, 700]]
    assert none.tolist() == []


def test_rows(spark):
    rows = [(1, "a b a b\ta b\x0ba b c", "x"), (1, "a b a b\ta b\x0ba b c", "x"), (None, None, None), (2, "", None),
            (3, " \n ", None), (4, "no no no no no no No", "y"), (5, "é é é é é é é é é é é é", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 9, [(0, 8, 2)], "a b c"), (1, 9, [(0, 8, 2)], "a b c"), (None, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 7, [(0, 6, 1)], "no No"), (5, 6, [(0, 6, 1)], "é é")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
