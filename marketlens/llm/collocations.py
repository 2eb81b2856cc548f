"""Mine word sequences that occur together more often than their parts suggest.

Frequent phrases are found with Toivonen's algorithm. A random sample proposes phrases. A
pass over all documents then counts these and their negative border: every phrase whose
two shorter parts (all but the last word, all but the first) were proposed. If a phrase of
the border turns out frequent, longer phrases containing it may have been missed. It joins
the proposals, and an expansion pass counts every phrase that this makes possible,
extensions of phrases counted in the same pass included, which closes the search. All
counts are exact, whatever the sample held.

These passes handle phrases as 64-bit hashes, and the proposals reach the tasks as bits set
at hashes, in a table of fixed size. Phrases that share a hash or a bit only make a pass
count more than it needs to: a last pass spells out what seems frequent and counts the
phrases themselves.

Texts have A-Z lower-cased and are cut into pieces at ``.,;:!?`` and line ends; words are
what spaces and tabs separate within a piece. Null texts are empty, and documents without a
``lang`` form a group of their own, ``und``. Repeated rows count each time. Columns other
than ``lang`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.hashing import U, mix, word_hashes
from marketlens.llm.workspace import Workspace
from marketlens.sources.tables import table_file

LONGEST = 4
FREQUENT = 30
SAMPLE = 0.2      # share of the documents that proposes phrases
SAMPLE_LEAST = 4  # how often a phrase occurs in the sample to be proposed
BITS = 1 << 27
BLOCK_BYTES = 2 << 20
HASHED_BYTES = 1 << 17
CUT = b"\xff"     # stands between pieces; no UTF-8 text contains it
_PIECES = bytes(0xFF if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def _next_hash(first: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(first * U(0x9E3779B97F4A7C15) + word)


def _language_hash(lang: str) -> np.ndarray:
    return np.array([crc32(lang.encode())], U)


def _has(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is proposed; without ``bits`` all are."""
    if bits is None:
        return np.ones(len(hashes), bool)
    place = hashes & U(BITS - 1)
    return (bits[place >> U(6)] >> (place & U(63)) & U(1)).astype(bool)


def _plain(texts: list[bytes]) -> bytes:
    """The texts in lower case, with a cut around each piece and white space between words."""
    return CUT.join([b"", *texts, b""]).lower().translate(_PIECES).replace(CUT, b" \xff ")


def _phrase_hashes(lang: str, words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length, the hash of the phrase that starts at each word."""
    hashes = [_next_hash(_language_hash(lang), words)]
    for size in range(2, longest + 1):
        hashes.append(_next_hash(hashes[-1][:-1], words[size - 1:]))
    return hashes


def _countable(hashes: list[np.ndarray], real: np.ndarray, bits: np.ndarray | None, counted: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """For each length, where phrases start whose two parts are proposed. A part that was
    not ``counted`` before may turn out frequent, so it passes as well."""
    found = [real]
    for here, done in zip(hashes, counted or [None] * len(hashes)):
        proposed, at = found[-1].copy(), found[-1] if done is None else found[-1] & done
        proposed[at] = _has(bits, here[at])
        found.append(proposed[:-1] & proposed[1:])
    return found[:-1]


def _by_language(docs: DataFrame, block_bytes: int, run, schema: str) -> DataFrame:
    """Apply ``run(lang, texts)`` to blocks of texts of one language."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_buffer().to_pybytes()  # one text at a time, as a batch may be large
                held.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if size[lang] >= block_bytes:
                    yield from run(lang, held.pop(lang))
                    del size[lang]
        for lang, texts in held.items():
            yield from run(lang, texts)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(scan, schema)


def count_hashes(docs: DataFrame, longest: int, bits: np.ndarray | None = None, missed: np.ndarray | None = None) -> DataFrame:
    """Counts (``hash``, ``size``, ``n``) of the phrases that ``bits`` make countable, or of
    those that only become so with the bits ``missed``."""
    sent = docs.sparkSession.sparkContext.broadcast((bits, None if missed is None else bits | missed))

    def run(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        # Most of the work is done on stretches that fit a processor's cache.
        bits, wider = sent.value
        ends = np.cumsum([len(t) for t in texts]) // HASHED_BYTES
        chosen = [[] for _ in range(longest)]
        for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
            words = word_hashes(_plain([texts[i] for i in group]))
            real, hashes = words != words[0], _phrase_hashes(lang, words, longest)
            new = _countable(hashes, real, bits)
            if wider is not None:
                new = [now & ~before for now, before in zip(_countable(hashes, real, wider, new), new)]
            for found, here, countable in zip(chosen, hashes, new):
                found.append(here[countable])
        for size, found in enumerate(chosen, 1):
            numbers, names = pd.factorize(np.concatenate(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.repeat(pa.scalar(size, pa.int32()), len(names)),
                 pa.array(np.bincount(numbers, minlength=len(names)))], ["hash", "size", "n"])

    return (_by_language(docs, BLOCK_BYTES, run, "hash long, size int, n long")
            .groupBy("hash", "size").agg(F.sum("n").alias("n")))


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """The bits of a table of hashes."""
    place = F.col("hash").bitwiseAND(BITS - 1)
    table = (hashes.select(F.shiftright(place, 6).alias("slot"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("mask"))
             .groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow())  # at most one row per 64 bits
    bits = np.zeros(BITS // 64, U)
    bits[table["slot"].to_numpy()] = table["mask"].to_numpy().view(U)
    return bits


def count_phrases(docs: DataFrame, longest: int, bits: np.ndarray) -> DataFrame:
    """Exact counts (``lang``, ``size``, ``phrase``, ``n``) of the phrases that have a bit,
    with the number of words of each language as the empty phrase."""
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        coded = pa.array(_plain(texts).split(), pa.binary()).dictionary_encode()
        codes, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        real, words = codes != codes[0], word_hashes(b" ".join(names.to_pylist()))[codes]
        hashes = _phrase_hashes(lang, words, longest)
        known = [at & _has(sent.value, here) for at, here in zip(_countable(hashes, real, sent.value), hashes)]

        def batch(size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts)),
                 phrases.cast(pa.string()), pa.array(counts)], ["lang", "size", "phrase", "n"])

        yield batch(0, pa.array([b""]), np.array([real.sum()]))
        # Phrases are told apart by the number of their head and that of their last word.
        head, parts = np.zeros(len(codes), np.int64), []
        for size, has in enumerate(known, 1):
            at = np.flatnonzero(has)
            numbers, keys = pd.factorize(head[at] * len(names) + codes[at + size - 1])
            parts = [p[keys // len(names)] for p in parts] + [keys % len(names)]
            yield batch(size, pc.binary_join_element_wise(*(names.take(pa.array(p)) for p in parts), b" "), np.bincount(numbers, minlength=len(keys)))
            head[at] = numbers

    return (_by_language(docs, BLOCK_BYTES, run, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int = FREQUENT, longest: int = LONGEST) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in their
    language, with exact counts, and per language the empty phrase with the number of words."""
    work = Workspace(docs.sparkSession, "phrases")
    bits = hash_bits(count_hashes(docs.where(F.rand(7) < SAMPLE), longest - 1).where(F.col("n") >= SAMPLE_LEAST))
    counted = work.save(count_hashes(docs, longest, bits).where(F.col("n") >= least), "counted")
    found, missed = hash_bits(counted), hash_bits(counted.where(F.col("size") < longest)) & ~bits
    if missed.any():
        found |= hash_bits(count_hashes(docs, longest, bits, missed).where(F.col("n") >= least))
    return work.save(count_phrases(docs, longest, found).where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, least: int = FREQUENT, longest: int = LONGEST, top: int = 2000) -> DataFrame:
    """The first ``top`` phrases of each ``lang`` by ``score``, then number ``a``, then text.

    A phrase is cut where its two parts, found ``l`` and ``r`` times, explain it best; its
    score is ``floor(2_000_000 * a / (l + r))``. A phrase is left out if a longer one
    contains it and occurs at least 0.8 times as often."""
    found = frequent_phrases(docs, least, longest)
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    text = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    part = lambda name, count: found.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = (cuts.select("lang", "phrase", "size", "a", "k", text(F.lit(1), F.col("k")).alias("head"),
                        text(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
            .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]))
    score = F.expr("(cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    size, start = F.col("inner"), F.col("start")
    inner = (phrases.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - size + 1)).alias("start"))
             .select("lang", text(start, size).alias("phrase"), F.col("a").alias("within"))
             .groupBy("lang", "phrase").agg(F.max("within").alias("within")))
    explained = F.coalesce(F.col("within").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * 80, F.lit(False))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.join(inner, ["lang", "phrase"], "left").where(~explained)
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    totals = found.where("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(table_file(folder, "documents")))
