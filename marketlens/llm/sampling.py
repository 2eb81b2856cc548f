"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def sample_per_label(rows: DataFrame, label: str, most: int, balanced: bool = True) -> DataFrame:
    """About ``most`` rows of ``rows`` (``doc_id`` and ``label``), chosen by a hash of
    the id: the same number for each label, or in the labels' own proportions."""
    counts = rows.groupBy(label).agg(F.count("*").alias("n")).collect()  # one row per label
    total = sum(r.n for r in counts)
    kept = F.lit(False)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    for r in counts:
        share = most / len(counts) / r.n if balanced else most / total
        kept = kept | ((F.col(label) == F.lit(r[label])) & (draw < share))
    return rows.where(kept)
