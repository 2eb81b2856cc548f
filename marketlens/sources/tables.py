"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (rather than trusting whatever the files say)
keeps column types stable across deliveries and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ASSETS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("universe", T.StringType()),
        T.StructField("cash_series", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

RATE_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("rate_text", T.StringType()),
    ]
)

BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("basket_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

SVM_MARGINS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("margin", T.DoubleType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "bars": BARS_SCHEMA,
    "assets": ASSETS_SCHEMA,
    "rate_sheet": RATE_SHEET_SCHEMA,
    "baskets": BASKETS_SCHEMA,
    "signals": SIGNALS_SCHEMA,
    "svm_margins": SVM_MARGINS_SCHEMA,
}


def table_file(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    The wide ``panel`` has one column per stock, so its schema is read from
    the file and only ``obs_date`` is relied on.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_file(root, name))


class Tables:
    """Lazily opened input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
