"""Targets against a plain loop, and what the mix takes."""

from marketlens.llm.source_mix import mix_sources, mixture_report, source_targets
from marketlens.sources.tables import table_file


def _targets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, stop sources at their cap, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in capped)
        open_weight = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        capped |= over


def test_targets(spark):
    for sizes in ({"b": 100, "a": 10, "é": 0, None: 500, "Z": 30, "": 7}, {"x": 5}, {f"s{i}": i * i for i in range(40)}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = _targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_mix_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(table_file(folder, "documents"))
        rows = mixture_report(spark, folder).collect()
        assert len(rows) == docs.count()
        assert sorted(rows) == sorted(mixture_report(spark, folder).collect())
        assert all(r.taken <= 3 * r.size for r in rows)
        taken = {}
        for r in rows:
            taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
        assert abs(sum(taken.values()) - sum(r.size for r in rows)) < 0.1 * sum(r.size for r in rows)
        assert all(abs(got - target) < 0.35 * target for (_, target), got in taken.items())


def test_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, " ", "a", 1)], "doc_id long, text string, source string, size int")
    assert [(r.size, r.target, r.copies) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mix_sources(docs.limit(0)).collect() == []
