"""Find credentials in texts with SQL functions only.

Known formats are matched by pattern: assignments to names such as ``password``,
cloud access keys, and long hexadecimal strings. Secrets without a known format
are found by how random they are. Every long token that contains a digit gets an
inferred encoding and a battery of tests of the hypothesis "these characters were
drawn evenly from that alphabet":

* chi-squared: does the alphabet occur evenly (exact mean and variance of the
  statistic, so short tokens are judged fairly);
* runs above and below the middle of the alphabet (Wald-Wolfowitz);
* serial correlation of neighbouring characters.

A token counts as structured, not random, if the Benjamini-Hochberg procedure at
``RATE`` rejects the hypothesis. It is applied within bands of token length, since
long tokens give the tests far more power than short ones. p-values are rounded up
to a grid, so the procedure needs only counts per grid step, over all documents.

Positions count code points from 0, with exclusive ends. Null texts are read as
empty and have no spans. Each row is scanned by itself, repeated rows included, and
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import table_file

# Kind, pattern, number of the group that must be long enough, its least length.
FORMATS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 6),
    ("access", r"AKIA[A-Z0-9]+", 2, 20),
    ("hex", r"[0-9a-f]{24,}", 2, 24),
]
KINDS = [*[f[0] for f in FORMATS], "random"]
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
# Encodings in the order they are tried: which tokens, and their alphabet in order.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("^[0-9A-Za-z_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
RATE = 0.05
STEPS_PER_DECADE = 20
MOST_STEPS = 16 * STEPS_PER_DECADE
BANDS = 13  # of token length, two for each doubling


def _matches(text: Column, pattern: str, group: int = 2) -> Column:
    """All leftmost matches as ``(start, end, value)``. Each match is taken along
    with the text before it, whose length gives the position; the end of the text
    closes the last gap, so the scan is a single pass."""
    full = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    part = lambda g: F.regexp_extract_all(text, full, F.lit(g))
    found = F.arrays_zip(part(1).alias("gap"), part(2).alias("hit"), part(group).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(m["hit"]) > 0, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    located = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), located).otherwise(none)


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal for z >= 0 (a polynomial good to 1e-7)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) / 2.5066282746310002 * series


def _battery(tokens: Column) -> Column:
    """For each token its length band and its combined p-value as a grid step."""
    body = lambda t: F.rtrim(t["value"], F.lit("="))

    def alphabet(t: Column) -> Column:
        choice = F
        for pattern, letters in ENCODINGS:
            choice = choice.when(t["value"].rlike(pattern), F.lit(letters))
        return choice

    def encode(t: Column) -> Column:
        return F.struct(t["start"], t["end"], body(t).alias("value"), alphabet(t).alias("letters"))

    def read(t: Column) -> Column:
        codes = F.transform(F.filter(F.split(t["value"], ""), lambda c: c != ""),
                            lambda c: F.instr(t["letters"], c).cast("double"))
        counts = F.transform(F.filter(F.split(t["letters"], ""), lambda c: c != ""),
                             lambda c: F.length(t["value"]) - F.length(F.replace(t["value"], c)))
        pairs = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * (c - 1))
        return F.struct(t["start"], t["end"], F.length(t["value"]).cast("double").alias("n"),
                        F.length(t["letters"]).cast("double").alias("m"), codes.alias("codes"), pairs.alias("pairs"))

    def centre(t: Column) -> Column:
        mean = F.aggregate(t["codes"], F.lit(0.0), lambda a, c: a + c) / t["n"]
        high = F.aggregate(t["codes"], F.lit(0.0), lambda a, c: a + F.when(c > t["m"] / 2, 1.0).otherwise(0.0))
        return F.struct(t["start"], t["end"], t["n"], t["m"], t["codes"], t["pairs"], mean.alias("mean"),
                        high.alias("high"), (2 * high * (t["n"] - high)).alias("mixed"))

    def sums(t: Column) -> Column:
        before, after = F.slice(t["codes"], F.lit(1), t["n"].cast("int") - 1), F.slice(t["codes"], F.lit(2), t["n"].cast("int"))
        total = lambda a, x: a + x
        square = F.aggregate(t["codes"], F.lit(0.0), lambda a, c: a + (c - t["mean"]) * (c - t["mean"]))
        product = F.aggregate(F.zip_with(before, after, lambda a, b: (a - t["mean"]) * (b - t["mean"])), F.lit(0.0), total)
        turns = F.aggregate(F.zip_with(before, after, lambda a, b: F.when(
            (a > t["m"] / 2) != (b > t["m"] / 2), 1.0).otherwise(0.0)), F.lit(1.0), total)
        n, m, mixed = t["n"], t["m"], t["mixed"]
        spread = mixed * (mixed - n) / (n * n * (n - 1))
        return F.struct(
            t["start"], t["end"], n.alias("n"),
            ((t["pairs"] - n * (n - 1) / m) / F.sqrt(2 * n * (n - 1) * (m - 1) / (m * m))).alias("uneven"),
            F.when(spread > 0, F.abs(turns - mixed / n - 1) / F.sqrt(spread)).otherwise(F.lit(9.0)).alias("runs"),
            F.when(square > 0, F.abs(product / square + 1 / n) * F.sqrt(n)).otherwise(F.lit(9.0)).alias("serial"))

    def grade(t: Column) -> Column:
        least = F.least(_tail(F.greatest(t["uneven"], F.lit(0.0))), 2 * _tail(t["runs"]), 2 * _tail(t["serial"]))
        step = F.floor(-F.log10(F.greatest(F.least(3 * least, F.lit(1.0)), F.lit(1e-300))) * STEPS_PER_DECADE)
        return F.struct(t["start"], t["end"], F.greatest(F.lit(0), F.least(F.floor(F.log2(t["n"] / 20) * 2), F.lit(BANDS - 1))).cast("int").alias("band"),
                        F.least(step, F.lit(MOST_STEPS)).cast("int").alias("step"))

    for stage in (encode, read, centre, sums, grade):
        tokens = F.transform(tokens, stage)
    return tokens


def _least_structured_step(tokens: DataFrame) -> DataFrame:
    """Benjamini-Hochberg per band: tokens at or beyond ``from_step`` are structured.
    At most one row per band and grid step reaches the window."""
    counts = tokens.groupBy("band", "step").agg(F.count("*").alias("n"))
    ranked = counts.selectExpr(
        "band", "step", "sum(n) over (partition by band order by step desc) as rank", "sum(n) over (partition by band) as n")
    p = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE)
    return ranked.where(p * F.col("n") <= RATE * F.col("rank")).groupBy("band").agg(F.min("step").alias("from_step"))


def _digest(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _known_spans(text: Column, k: int) -> Column:
    _, pattern, group, least = FORMATS[k]
    long_enough = F.filter(_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(
        m["start"].alias("start"), F.lit(k + 1).alias("kind"), m["end"].alias("end")))


def secret_spans(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(start, kind, end)`` in order, where
    ``kind`` counts ``KINDS`` from 1. With ``whole_rows`` also ``row``, a struct of all
    columns of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    graded = _battery(F.filter(_matches(text, TOKEN), lambda m: m["value"].rlike("[0-9]")))
    bounds = _least_structured_step(docs.select(F.explode(graded).alias("t")).select("t.band", "t.step"))
    first = {r.band: r.from_step for r in bounds.collect()}  # one row per band at most
    limits = F.array(*[F.lit(first.get(band, MOST_STEPS + 1)) for band in range(BANDS)])

    kinds = [_known_spans(text, k) for k in range(len(FORMATS))]
    found = docs.select("doc_id", *[F.struct("*").alias("row")] * whole_rows,
                        F.array_sort(F.concat(*kinds)).alias("known"), graded.alias("tokens"))
    random = F.filter("tokens", lambda t: (t["step"] < F.element_at(limits, t["band"] + 1))
                      & ~F.exists("known", lambda s: (s["start"] <= t["start"]) & (t["end"] <= s["end"])))
    spans = F.array_sort(F.concat("known", F.transform(random, lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), t["end"].alias("end")))))
    return found.select("doc_id", *["row"] * whole_rows, spans.alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span, merged where they overlap, replaced by ``mask``."""
    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["out"], between, F.lit(mask))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the known formats, their checksum and all spans."""
    spans = secret_spans(spark.read.parquet(table_file(folder, "documents")))
    known = F.filter("spans", lambda s: s["kind"] <= len(FORMATS))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return spans.select("doc_id", *[count(k).alias(f"n_{f[0]}") for k, f in enumerate(FORMATS, 1)],
                        F.sha2(_digest(known), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))
