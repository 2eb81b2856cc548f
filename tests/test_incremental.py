"""Incremental and streaming jobs end equal to the batch jobs, whatever the
delivery split, and replays change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.plans.features import labelled_frame
from marketlens.sources import bars, signals
from marketlens.sources.tables import BARS_SCHEMA, SIGNALS_SCHEMA, Tables
from marketlens.streaming import upserts
from support import frames_match


def _same(a, b, keys):
    return frames_match(a.select(*b.columns).toPandas(), b.toPandas(), keys) == []


def _write_by_year(df, column, folder):
    """Split a table into one file per year of ``column``, each a delivery."""
    years = sorted(r.y for r in df.select(F.year(column).alias("y")).distinct().collect())
    for i, y in enumerate(years):
        df.filter(F.year(column) == y).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return len(years)


def _bar(day, price, received, source="eod"):
    """A made-up bar."""
    ts = dt.datetime.fromisoformat(f"{day}T16:30:00+00:00")
    return ("ABC.L", ts, price, price, price, price, price, 10, source, dt.datetime.fromisoformat(f"{received}T00:00:00+00:00"), 1)


@pytest.fixture()
def late_fix(spark, scratch):
    """Deliveries of one ticker in three files, the last with a fix two years late."""
    deliveries = [[_bar("2009-01-19", 10.0, "2009-01-20"), _bar("2009-01-20", 11.0, "2009-01-21"), _bar("2009-01-21", -1.0, "2009-01-22")],
                  [_bar("2011-02-01", 20.0, "2011-02-02")], [_bar("2009-01-20", 12.0, "2011-03-01", "fix")]]
    folder = os.path.join(scratch, "bars.parquet")
    for rows in deliveries:
        spark.createDataFrame(rows, BARS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return scratch


def test_streams_take_late_fixes_from_a_folder_over_micro_batches(spark, late_fix, scratch):
    raw = Tables(spark, late_fix).bars
    stream = lambda: upserts.read_stream(spark, late_fix, "bars", BARS_SCHEMA, max_files=1)
    table = upserts.stream_clean_bars(stream(), os.path.join(scratch, "a"), os.path.join(scratch, "ca"))
    assert len(table.commits()) == 3
    assert _same(table.read(), bars.clean_bars(raw), ["ticker", "ts"])
    monthly = upserts.stream_monthly_bars(stream(), os.path.join(scratch, "b"), os.path.join(scratch, "cb"))
    assert [(str(r.date), r.price, r.n_bars) for r in monthly.read().orderBy("date").collect()] == [
        ("2009-01-01", 12.0, 2), ("2011-02-01", 20.0, 1)]
    assert _same(upserts.bars_stream_upsert(spark, late_fix), bars.clean_bars(raw), ["ticker", "ts"])


def test_bar_stream_equals_the_batch_job(spark, sf001, scratch):
    raw = Tables(spark, sf001).bars
    src = os.path.join(scratch, "src")
    assert _write_by_year(raw, "received_at", src) > 2
    stream = spark.readStream.schema(BARS_SCHEMA).option("maxFilesPerTrigger", 5).parquet(os.path.join(src, "part*", "*.parquet"))
    table = upserts.stream_clean_bars(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert _same(table.read(), bars.clean_bars(raw), ["ticker", "ts"])


def test_monthly_stream_revises_months(spark, sf001, scratch):
    raw = Tables(spark, sf001).bars
    src = os.path.join(scratch, "src")
    _write_by_year(raw, "received_at", src)
    stream = spark.readStream.schema(BARS_SCHEMA).option("maxFilesPerTrigger", 4).parquet(os.path.join(src, "part*", "*.parquet"))
    table = upserts.stream_monthly_bars(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    expected = feat.monthly_price_bars(bars.clean_bars(raw))
    assert _same(table.read(), expected, ["ticker", "date"])


def test_signal_stream_in_deliveries(spark, sf001, scratch):
    raw = Tables(spark, sf001).signals
    src = os.path.join(scratch, "src")
    _write_by_year(raw, "emitted_at", src)
    stream = spark.readStream.schema(SIGNALS_SCHEMA).option("maxFilesPerTrigger", 3).parquet(os.path.join(src, "part*", "*.parquet"))
    table = upserts.stream_latest_signals(stream, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))
    assert _same(table.read(), signals.signals_latest(raw), ["model", "ticker", "month"])


@pytest.mark.parametrize("price", [None, -1.0])
def test_monthly_stream_without_valid_bars_is_empty(spark, scratch, price):
    rows = [] if price is None else [_bar("2020-01-02", price, "2020-01-03")]
    spark.createDataFrame(rows, BARS_SCHEMA).write.parquet(os.path.join(scratch, "in", "bars.parquet"))
    assert upserts.monthly_bars_stream(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect() == []
