"""Feature jobs: monthly returns, rolling features and labelled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.plans.ingest import monthly_bars_frame, rates_frame
from marketlens.sources import rates, store
from marketlens.sources.tables import Tables


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return feat.monthly_returns(monthly_bars_frame(spark, root))


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.rolling_features(feat.monthly_returns(monthly_bars_frame(spark, root)))


def positional_align(spark: SparkSession, root: str) -> DataFrame:
    return feat.positional_align(monthly_bars_frame(spark, root), Tables(spark, root).assets, rates_frame(spark, root))


def labelled_frame(spark: SparkSession, root: str) -> DataFrame:
    return feat.labelled_features(monthly_bars_frame(spark, root), Tables(spark, root).assets, rates_frame(spark, root))


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Main job's labelled table; written as a table version."""
    return store.write_and_read(labelled_frame(spark, root), "labelled_features", sort_by=["ticker", "date"])


def labelled_features_chrono(spark: SparkSession, root: str) -> DataFrame:
    return feat.labelled_features_chrono(
        monthly_bars_frame(spark, root), Tables(spark, root).assets, rates_frame(spark, root)
    )


def labelled_features_recent(spark: SparkSession, root: str) -> DataFrame:
    return feat.labelled_features_recent(
        monthly_bars_frame(spark, root), Tables(spark, root).assets, rates.cash_rolling_log(rates_frame(spark, root))
    )


def labelled_features_by_month(spark: SparkSession, root: str) -> DataFrame:
    return feat.labelled_features_by_month(
        monthly_bars_frame(spark, root), Tables(spark, root).assets, rates_frame(spark, root)
    )


def labelled_features_forward(spark: SparkSession, root: str) -> DataFrame:
    return feat.labelled_features_forward(
        monthly_bars_frame(spark, root), Tables(spark, root).assets, rates_frame(spark, root)
    )


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.chronological_split(labelled_frame(spark, root))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return feat.random_split(labelled_features_recent(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    train = labelled_frame(spark, root).filter(F.col("date") <= F.lit(feat.TRAIN_END))
    return feat.stratified_folds(train.select("ticker", "date", "target"))
