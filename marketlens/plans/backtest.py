"""Backtest jobs over stored model decisions (the ``signals`` table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import backtest as bt
from marketlens.plans.features import labelled_frame
from marketlens.session import run_folder
from marketlens.sources import signals as sig
from marketlens.sources import store
from marketlens.sources.tables import Tables


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    return sig.signals_latest(Tables(spark, root).signals)


def _test(spark: SparkSession, root: str) -> DataFrame:
    return bt.test_rows(labelled_frame(spark, root))


def strategy_returns_frame(spark: SparkSession, root: str) -> DataFrame:
    return bt.strategy_returns(_decisions(spark, root), _test(spark, root))


def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    return strategy_returns_frame(spark, root)


def strategy_curves(spark: SparkSession, root: str) -> DataFrame:
    return bt.strategy_curves(strategy_returns_frame(spark, root))


def benchmark_curves(spark: SparkSession, root: str) -> DataFrame:
    return bt.benchmark_curves(_test(spark, root))


def interval_sample(spark: SparkSession, root: str) -> DataFrame:
    return bt.interval_sample(_test(spark, root))


def strategy_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return bt.strategy_sharpe(strategy_returns_frame(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return bt.classification_metrics(strategy_returns_frame(spark, root))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return bt.model_leaderboard(strategy_returns_frame(spark, root))


def top_models(spark: SparkSession, root: str) -> DataFrame:
    return bt.top_models(bt.model_leaderboard(strategy_returns_frame(spark, root)))


def prediction_pivot(spark: SparkSession, root: str) -> DataFrame:
    return bt.prediction_pivot(bt.interval_sample(_test(spark, root)), _decisions(spark, root))


# ---------------------------------------------------------------------------
# CSV export

EXPORT_TABLE = "prediction_export"


def export_headers(models: list[str] = bt.MODELS) -> list[str]:
    return ["Ticker", "Date"] + [f"{m}_Predictions" for m in models]


def write_prediction_export(pivot: DataFrame, models: list[str] = bt.MODELS) -> str:
    """Write the pivot as CSV (header row, ISO dates, empty cells for nulls)
    into a new export version; readers see the previous export until the new
    one has finished."""
    headers = export_headers(models)
    cols = [F.col("ticker").alias(headers[0]), F.date_format("date", "yyyy-MM-dd").alias(headers[1])]
    cols += [F.col(bt.model_column(m)).alias(h) for m, h in zip(models, headers[2:])]
    path = store.version_path(pivot.sparkSession, EXPORT_TABLE)
    pivot.select(*cols).write.option("header", True).csv(path)
    return path


def read_prediction_export(spark: SparkSession, path: str, models: list[str] = bt.MODELS) -> DataFrame:
    """Read an export back with the pivot's column names; ``date`` stays text."""
    names = ["ticker", "date"] + [bt.model_column(m) for m in models]
    schema = T.StructType(
        [T.StructField(n, T.StringType()) for n in names[:2]] + [T.StructField(n, T.IntegerType()) for n in names[2:]]
    )
    return spark.read.option("header", True).schema(schema).csv(path)


def prediction_export(spark: SparkSession, root: str) -> DataFrame:
    path = write_prediction_export(prediction_pivot(spark, root))
    return read_prediction_export(spark, path)


def latest_export_path(spark: SparkSession) -> str | None:
    return store.latest_version(spark, EXPORT_TABLE)


# ---------------------------------------------------------------------------
# End-to-end backtest


def run_backtest(decisions: DataFrame, test: DataFrame, out: str) -> DataFrame:
    """Backtest resolved decisions against labelled test rows and write every
    report under ``out`` (a new folder): strategy returns, strategy and
    benchmark curves, Sharpe ratios, top models, monthly decisions and the
    six-monthly CSV export. Returns the leaderboard (per model and ticker).

    The strategy table is written once and read back, so each report starts
    from stored rows instead of recomputing the join.
    """
    spark = decisions.sparkSession
    test_path = os.path.join(out, "labelled_test")
    test.write.parquet(test_path)
    test = spark.read.parquet(test_path)
    strat_path = os.path.join(out, "strategy_returns")
    bt.strategy_returns(decisions, test).write.parquet(strat_path)
    strategy = spark.read.parquet(strat_path)
    bt.strategy_curves(strategy).write.parquet(os.path.join(out, "strategy_curves"))
    bt.benchmark_curves(test).write.parquet(os.path.join(out, "benchmark_curves"))
    bt.strategy_sharpe(strategy).write.parquet(os.path.join(out, "strategy_sharpe"))
    board_path = os.path.join(out, "leaderboard")
    bt.model_leaderboard(strategy).write.parquet(board_path)
    board = spark.read.parquet(board_path)
    bt.top_models(board).write.parquet(os.path.join(out, "top_models"))
    sig.monthly_decisions(decisions).write.parquet(os.path.join(out, "monthly_decisions"))
    write_prediction_export(bt.prediction_pivot(bt.interval_sample(test), decisions))
    return board


def timing_backtest_from_signals(spark: SparkSession, root: str) -> DataFrame:
    """Backtest the stored decisions of every model and asset."""
    decisions = store.write_and_read(_decisions(spark, root), "signals_latest")
    labelled = store.write_and_read(labelled_frame(spark, root), "labelled_features", sort_by=["ticker", "date"])
    return run_backtest(decisions, bt.test_rows(labelled), run_folder(spark, "backtest"))
