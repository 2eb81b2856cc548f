"""The wide monthly price panel: one column per stock, plus a market index level
and a one-month government yield. It has one row per month and does not grow,
so it is reshaped with ``unpivot`` and kept in long form from then on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATE_COLUMN = "obs_date"
INDEX_COLUMN = "all_share_index"
YIELD_COLUMN = "gvt_yield_1m"


def stock_columns(panel: DataFrame) -> list[str]:
    return [c for c in panel.columns if c not in (DATE_COLUMN, INDEX_COLUMN, YIELD_COLUMN)]


def panel_unpivot(panel: DataFrame) -> DataFrame:
    """Long rows (date, kind, asset, value) for every numeric cell."""
    values = stock_columns(panel) + [INDEX_COLUMN, YIELD_COLUMN]
    long = panel.select(DATE_COLUMN, *[F.col(c).cast("double").alias(c) for c in values]).unpivot(
        DATE_COLUMN, values, "asset", "value"
    )
    kind = (
        F.when(F.col("asset") == INDEX_COLUMN, F.lit("index"))
        .when(F.col("asset") == YIELD_COLUMN, F.lit("yield"))
        .otherwise(F.lit("stock"))
    )
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value")).select(
        F.col(DATE_COLUMN).alias("date"), kind.alias("kind"), "asset", "value"
    )


def panel_stock_prices(panel: DataFrame) -> DataFrame:
    """Long (asset, date, price) for stock columns, nulls kept, NaN as null."""
    stocks = stock_columns(panel)
    long = panel.select(DATE_COLUMN, *[F.col(c).cast("double").alias(c) for c in stocks]).unpivot(
        DATE_COLUMN, stocks, "asset", "price"
    )
    return long.select("asset", F.col(DATE_COLUMN).alias("date"), F.when(~F.isnan("price"), F.col("price")).alias("price"))


PANEL_UNPIVOT_SQL = """
SELECT obs_date AS date,
       CASE asset WHEN 'all_share_index' THEN 'index' WHEN 'gvt_yield_1m' THEN 'yield' ELSE 'stock' END AS kind,
       asset, value
FROM (UNPIVOT panel ON COLUMNS(* EXCLUDE (obs_date)) INTO NAME asset VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value)"""
