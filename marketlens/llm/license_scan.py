"""Find short licence notices in texts, with and without small errors.

A text is reduced to its words: A-Z lower-cased, and every run of digits, letters
and non-ASCII characters kept. Exact phrases are looked up as they stand. For
notices with up to ``edits`` errors the pigeonhole principle gives the search: of
``edits + 1`` pieces of the notice one must occur unchanged. Where a piece occurs,
the ``regex`` library matches the whole notice with bounded errors around it.
The notice's telling word must be unchanged, since one edit there names another
licence.

Null texts are read as empty: no words, no places, score 0. Rows are scanned one by
one, repeats included; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import table_file

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Label, notice, telling words, errors allowed (inserted, deleted or replaced bytes).
NOTICES = [
    ("mit", "under the mit license", "mit", 2),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "granted", 5),
    ("apache-2", "apache license version 2", "apache 2", 2),
    ("apache-2", "licensed under the apache license version 2 0", "apache 2", 3),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution", 5),
    ("gpl", "gnu general public license", "gnu public", 2),
    ("lgpl", "gnu lesser general public license", "gnu lesser", 2),
    ("mpl", "mozilla public license", "mozilla", 2),
    ("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial", 3),
]
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@lru_cache(maxsize=1)
def _seeds() -> list[tuple[bytes, int, int]]:
    """Pieces of every notice: the bytes, their offset and the notice's number."""
    seeds = []
    for k, (_, notice, _, edits) in enumerate(NOTICES):
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        seeds += [(notice[a:b].encode(), a, k) for a, b in zip(cuts, cuts[1:])]
    return seeds


@lru_cache(maxsize=1)
def _matchers() -> list:
    import regex

    return [regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (notice.encode(), edits)) for _, notice, _, edits in NOTICES]


def scan_words(text: bytes | None) -> tuple[int, list[tuple[int, int, str]], list[tuple[int, int, str, float]]]:
    """Number of words, exact places and near matches. Places are
    ``(first_word, last_word, label)``, and near matches add a similarity."""
    words = (text or b"").translate(_LOWER).split()
    line = b" " + b" ".join(words) + b" "
    ends = array("q")  # where the words end, filled at the first match

    def word_at(place: int) -> int:
        if not ends:
            ends.extend(accumulate((len(w) + 1 for w in words)))
        return bisect_right(ends, place)

    exact = []
    for phrase, label in PHRASES.items():
        padded, at = b" %s " % phrase.encode(), -1
        while (at := line.find(padded, at + 1)) >= 0:
            first = word_at(at)
            exact.append((first, first + phrase.count(" "), label))
    near = {}
    for piece, offset, k in _seeds():
        label, notice, telling, edits = NOTICES[k]
        at = -1
        while (at := line.find(piece, at + 1)) >= 0:
            start = max(0, at - offset - edits - 1)
            m = _matchers()[k].search(line, start, at - offset + len(notice) + edits + 1)
            if m and set(telling.encode().split()) <= set(m[0].split()):
                first = word_at(m.start() - 1)
                near[first, label] = (first, first + m[0].strip().count(b" "), label, 1 - sum(m.fuzzy_counts) / len(notice))
    return len(words), sorted(exact), sorted(near.values())


def license_matches(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, the ``exact`` places and the
    ``near`` matches, as arrays of spans in words."""
    exact = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("label", pa.string())]))
    near = pa.list_(pa.struct([*exact.value_type, ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_words(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            named = lambda spans, kind: [dict(zip((f.name for f in kind.value_type), s)) for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([named(f[1], exact) for f in found], exact), pa.array([named(f[2], near) for f in found], near)],
                ["doc_id", "n_words", "exact", "near"])

    span = "first_word:long,last_word:long,label:string"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, exact array<struct<{span}>>, near array<struct<{span},similarity:double>>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word count, exact places and all labels with the best score."""
    found = license_matches(spark.read.parquet(table_file(folder, "documents")))
    starts, labels = F.col("exact.first_word"), lambda *c: F.array_join(F.array_sort(F.array_distinct(F.concat(*c))), ",")
    best = F.coalesce(F.array_max("near.similarity"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("exact.label")).alias("base_labels"), labels(F.col("exact.label"), F.col("near.label")).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(best).alias("score"))
