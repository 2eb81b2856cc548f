"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.hashing import shingle_set
from marketlens.llm.pair_blocks import pair_blocks
from marketlens.llm.shingle_join import overlap_links, similar_documents, sketch_components


def _words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def _set(text, k):
    w = _words(text)
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def _brute(rows, k, percent):
    sets = {}
    for i, t in rows:
        sets.setdefault(i, []).append(_set(t, k))
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                label[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in ids}


def _corpus(seed, n):
    """Made-up texts: families of edited copies, shared passages and odd rows."""
    rnd = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)] + ["Ärger", "été", "x" * 300]
    passage = [rnd.choice(vocab) for _ in range(60)]
    rows = []
    while len(rows) < n:
        base = [rnd.choice(vocab) for _ in range(rnd.choice([1, 2, 4, 6, 9, 12, 20, 40, 120, 400]))]
        if rnd.random() < 0.3:
            base += passage
        for _ in range(rnd.choice([1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2, 3, 6])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocab)
            if rnd.random() < 0.3:
                copy = copy[rnd.randrange(2):]
            rows.append((len(rows), rnd.choice([" ", "  ", "\n"]).join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", " \t\n", "One", "one", "ONE two", "a b c", "A B C"])]
    return rows + [rows[5], (rows[9][0], "another text under a repeated id")]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_components_equal_all_pairs(spark, words, percent):
    rows = _corpus(words, 400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    got = similar_documents(docs, words, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == _brute(rows, words, percent)
    sizes = sorted((i, len(_set(t, words))) for i, t in rows)
    assert sorted((r.doc_id, r.n_shingles) for r in got) == sizes


def test_common_passages_do_not_group_documents(spark, monkeypatch):
    """Made-up texts of their own words and common passages, ten of them with a near copy."""
    rnd = random.Random(5)
    passages = [" ".join(f"p{p}w{i}" for i in range(12)) for p in range(6)]
    texts = [" ".join(f"d{d}w{i}" + (" " + rnd.choice(passages) if i % 20 == 0 else "") for i in range(120)) for d in range(300)]
    rows = list(enumerate(texts + [t + " more" for t in texts[:10]]))
    compared = []

    def spy(members, group, member, *args):
        compared.append(members.select(member).distinct().count())
        return pair_blocks(members, group, member, *args)

    monkeypatch.setattr("marketlens.llm.shingle_join.pair_blocks", spy)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i, _ in rows}
    assert compared == [20, 20]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []


def test_overlap_links_over_many_column_slices():
    rnd = np.random.default_rng(1)
    base = np.unique(rnd.integers(0, 1 << 60, 9000, dtype=np.uint64))
    sets = [np.sort(rnd.choice(base, 8900 - 200 * (i % 5), replace=False)) for i in range(12)]
    want = [[100 * len(np.intersect1d(a, b)) >= 96 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert (overlap_links(sets, list(sets), 96, 100) == np.array(want)).all()
    off_diagonal = ~np.eye(12, dtype=bool)
    assert (overlap_links(sets, sets, 96, 100) == np.array(want))[off_diagonal].all()


@pytest.mark.parametrize("own", [True, False])
def test_sketch_components_equal_all_pairs(own):
    rnd = np.random.default_rng(3)
    centres = rnd.integers(0, 9, (30, 128))
    rows = (centres[rnd.integers(0, 30, 400)] + rnd.integers(0, 2, (400, 128))).astype(np.int16)
    left, right = (rows, None) if own else (rows[:150], rows[150:])
    other = left if own else right
    room = rnd.integers(50, 75, (len(left), len(other)))
    room = np.minimum(room, room.T) if own else room
    label = list(range(400))
    for i, row in enumerate(left):
        for j in np.flatnonzero(np.abs(row - other).sum(1) <= room[i]):
            old, new = sorted((label[i], label[j + (0 if own else 150)]))[::-1]
            label = [new if x == old else x for x in label]
    assert 10 < len(set(label)) < 390
    assert sketch_components(left, right, room).tolist() == label


def test_blocks_are_bounded_in_bytes(spark):
    rows = spark.createDataFrame([(1, i, "x" * 100) for i in range(200)] + [(2, 900, "x")], "g long, m long, t string")
    blocks = pair_blocks(rows, "g", "m", 1000, F.octet_length("t"), 1000).collect()
    held, meet = {}, {}
    for r in blocks:
        held[r.part_a, r.part_b] = held.get((r.part_a, r.part_b), 0) + 100
        meet.setdefault((r.part_a, r.part_b), []).append(r.m)
    assert len(held) == 20 * 21 // 2 and max(held.values()) <= 5000
    assert len({frozenset((a, b)) for ms in meet.values() for a in ms for b in ms}) == 200 * 201 // 2


def test_long_text_without_spaces():
    assert len(shingle_set(b"x" * 3_000_000, 3)) == 1
