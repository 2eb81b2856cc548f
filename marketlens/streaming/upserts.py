"""Structured Streaming upkeep of the clean bar table, the monthly bars and
the resolved decision table.

Every micro-batch writes its own rows, normalised and resolved as in the batch
jobs, as one committed segment (``sources.segments``). Reading resolves the versions
of all segments by the same total order, so rows may arrive arbitrarily late, in any
order and more than once, and no state has to be kept per key. Offsets live in the
checkpoint folder. A micro-batch that is replayed after a stop finds its commit and
is skipped, or repeats it if the stop came before the commit was finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_month
from marketlens.operators import features as feat
from marketlens.session import run_folder
from marketlens.sources import bars, signals, store
from marketlens.sources.segments import SegmentTable
from marketlens.sources.tables import BARS_SCHEMA, SIGNALS_SCHEMA, table_file


def read_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` under ``root``, a folder of Parquet files or one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if store.is_folder(spark, table_file(root, name)):
        return reader.parquet(table_file(root, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def _commit_id(batch_id: int) -> str:
    return f"epoch-{batch_id:012d}"


def stream_clean_bars(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> SegmentTable:
    """Upsert streamed bars into the segment table under ``out``; invalid rows
    go to ``out/quarantine``."""
    spark = stream.sparkSession
    table = SegmentTable(spark, os.path.join(out, "clean_bars"), bars.resolve_versions)
    quarantine = SegmentTable(spark, os.path.join(out, "quarantine"), lambda rows: rows)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = bars.normalise_bars(batch)
        quarantine.commit(_commit_id(batch_id), bars.quarantined_bars(rows))
        table.commit(_commit_id(batch_id), bars.resolve_versions(bars.valid_bars(rows)))

    _run(stream.writeStream.foreachBatch(sink), os.path.join(checkpoint, "bars"), available_now)
    return table


def bars_stream_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream ``root``'s bars into a clean table; returns the table."""
    out = out or run_folder(spark, "bars_stream")
    stream = read_stream(spark, root, "bars", BARS_SCHEMA)
    return stream_clean_bars(stream, out, os.path.join(out, "_checkpoint")).read()


def stream_monthly_bars(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> SegmentTable:
    """Keep monthly last-price bars current. Each micro-batch adds its clean bars, in
    order of their year, and recomputes the (ticker, month) keys that it touched. The
    Parquet statistics let it skip the files and row groups of other years."""
    spark = stream.sparkSession
    clean = SegmentTable(spark, os.path.join(out, "clean_bars"), bars.resolve_versions)

    def latest(rows: DataFrame) -> DataFrame:
        version = F.max("version").over(Window.partitionBy("ticker", "date"))
        return rows.withColumn("_latest", version).filter("version = _latest").drop("_latest", "version")

    monthly = SegmentTable(spark, os.path.join(out, "monthly_bars"), latest)

    def sink(batch: DataFrame, batch_id: int) -> None:
        commit = _commit_id(batch_id)
        if monthly.is_committed(commit):
            return
        own = bars.resolve_versions(bars.valid_bars(bars.normalise_bars(batch)))
        clean.commit(commit, own.withColumn("year", F.year(utc_month("ts"))).repartitionByRange("year", "ticker"))
        touched = spark.read.parquet(clean.live()[commit]).select(
            "ticker", utc_month("ts").alias("date"), "year").distinct()
        years = [r.year for r in touched.select("year").distinct().collect()]  # one row per year
        current = clean.read(where=F.col("year").isin(years)).withColumn("date", utc_month("ts"))
        fresh = feat.monthly_price_bars(current.join(touched, ["ticker", "date"], "left_semi"))
        monthly.commit(commit, fresh.withColumn("version", F.lit(batch_id).cast("long")))

    _run(stream.writeStream.foreachBatch(sink), os.path.join(checkpoint, "monthly"), available_now)
    return monthly


def monthly_bars_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "monthly_bars_stream")
    stream = read_stream(spark, root, "bars", BARS_SCHEMA)
    return stream_monthly_bars(stream, out, os.path.join(out, "_checkpoint")).read()


def stream_latest_signals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> SegmentTable:
    """Upsert streamed decisions into the resolved decision table."""
    table = SegmentTable(stream.sparkSession, os.path.join(out, "signals_latest"), signals.resolve_signals)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.commit(_commit_id(batch_id), signals.signals_latest(batch))

    _run(stream.writeStream.foreachBatch(sink), checkpoint, available_now)
    return table


def signals_stream_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "signals_stream")
    stream = read_stream(spark, root, "signals", SIGNALS_SCHEMA)
    table = stream_latest_signals(stream, out, os.path.join(out, "_checkpoint"))
    return table.read()
