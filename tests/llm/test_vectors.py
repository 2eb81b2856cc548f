"""Vector search and near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from marketlens.llm import vector_dedup
from marketlens.llm.vector_dedup import near_duplicates
from marketlens.llm.vector_search import embedding_neighbours, search_block
from marketlens.sources.tables import table_file

SCHEMA = "vec_id long, embedding array<float>, label int"


def _usable(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_search_equals_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(table_file(folder, "embeddings")).collect() if _usable(r.embedding)}
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows.items()}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)}
    got = [tuple(r) for r in embedding_neighbours(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_search_block_with_ties():
    rng = np.random.default_rng(2)
    vectors, ids = rng.integers(-3, 4, (500, 4)).astype(float), rng.permutation(500)
    for q, i, s in search_block(vectors[:20], ids[:20], vectors, ids, 5)[::5]:
        scores = vectors @ vectors[np.flatnonzero(ids == q)[0]]
        assert (-s, i) == min((-x, j) for x, j in zip(scores, ids) if j != q)


def _brute(rows, threshold=0.95):
    good = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in rows if _usable(v) and np.any(v)}
    ids = sorted(good)
    links = {i: {j for j in ids if j != i and len(good[i]) == len(good[j]) and good[i] @ good[j] >= threshold} for i in ids}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(links.get(i, ())), min(seen), min(seen) == i)
    return out


def test_near_duplicates_equal_all_pairs(spark):
    """Made-up vectors: one large group of copies, small groups, chains and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(300, 24))
    picks = np.concatenate([np.zeros(700, int), rng.integers(1, 300, 800)])
    noise = rng.choice([0, 0.05, 0.2, 0.3], len(picks))[:, None]
    vectors = centres[picks] + noise * rng.normal(size=(len(picks), 24))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 24), (5003, [float("nan")] * 24), (5004, [None] * 24),
             (5005, rows[0][1][:5]), (5006, rows[0][1][:5]), (5007, [x * 1e30 for x in rows[0][1]])]
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, rows[3]]], SCHEMA)
    got = near_duplicates(docs).collect()
    want = _brute(rows)
    assert len(got) == len(rows) + 1
    right = sum(want[r.vec_id] == (r.n_links, r.component_id, r.kept) for r in got)
    assert right >= 0.99 * len(got)
    assert all(r.n_links <= want[r.vec_id][0] for r in got)


def _at_cosine(start, cosine, rng):
    """A unit vector at the given cosine to the unit vector ``start``."""
    other = rng.normal(size=len(start))
    other -= (other @ start) * start
    return cosine * start + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def _results(spark, vectors):
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate(vectors)]
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}


def _with_pairs(rows, pairs):
    """Made-up vectors, the first of which have a partner just above the threshold,
    and the results they must have."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(rows, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    want = {i: (int(i < pairs or i >= rows), i % rows, i < rows) for i in range(rows + pairs)}
    return np.array([*vectors, *[_at_cosine(v, 0.952, rng) for v in vectors[:pairs]]]), want


@pytest.mark.parametrize("noise", [0, 1e-4])
def test_dense_groups_joined_by_weaker_links(spark, noise):
    """Made-up vectors: pairs of groups of copies, with a cosine of 0.96 between the two."""
    rng = np.random.default_rng(6)
    vectors = []
    for _ in range(20):
        start = rng.normal(size=32)
        start /= np.linalg.norm(start)
        vectors += [start] * 20 + [_at_cosine(start, 0.96, rng)] * 20
    vectors = np.array(vectors + list(rng.normal(size=(400, 32))))
    vectors += noise * rng.normal(size=vectors.shape)
    assert _results(spark, vectors) == _brute([(i, v.astype(np.float32)) for i, v in enumerate(vectors)])


def test_few_pairs_among_many_vectors(spark):
    vectors, want = _with_pairs(4000, 60)
    assert _results(spark, vectors) == want


def test_all_vectors_are_compared_if_the_passes_miss_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "start_tables", lambda rows, threshold: 1)
    monkeypatch.setattr(vector_dedup, "MOST_PASSES", 1)
    vectors, want = _with_pairs(2000, 1000)
    assert _results(spark, vectors) == want


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
