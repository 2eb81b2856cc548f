"""Security master and basket membership.

Both tables are small next to the bars, but they still grow with the number of
securities, so joins against them are left to Catalyst and adaptive execution
(which broadcast them from measured sizes) instead of forcing a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import norm_ticker


def assets_normalised(assets: DataFrame) -> DataFrame:
    """Security master with tickers trimmed and upper-cased."""
    return assets.withColumn("ticker", norm_ticker("ticker"))


def basket_rows(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket_id", "basket_name", norm_ticker("ticker").alias("ticker"))


def unknown_basket_members(baskets: DataFrame, assets: DataFrame) -> DataFrame:
    """Member rows whose ticker names no asset, one row per basket and ticker."""
    known = assets_normalised(assets).select("ticker")
    return basket_rows(baskets).join(known, "ticker", "left_anti").select("basket_id", "ticker").distinct()


def basket_members(baskets: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct known member tickers per basket, with the basket's smallest
    name and its number of known members."""
    rows = basket_rows(baskets)
    names = rows.groupBy("basket_id").agg(F.min("basket_name").alias("basket_name"))
    known = assets_normalised(assets).select("ticker")
    members = rows.join(known, "ticker", "left_semi").select("basket_id", "ticker").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("basket_id")).cast("int")
    return members.join(names, "basket_id").select("basket_id", "basket_name", "ticker", size.alias("size"))


BASKET_MEMBERS_CTE = """
basket_rows AS (SELECT basket_id, basket_name, upper(trim(ticker)) AS ticker FROM baskets),
known_assets AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM assets),
basket_members AS (
  SELECT m.basket_id, n.basket_name, m.ticker,
         CAST(count(*) OVER (PARTITION BY m.basket_id) AS INTEGER) AS size
  FROM (SELECT DISTINCT basket_id, ticker FROM basket_rows WHERE ticker IN (SELECT ticker FROM known_assets)) m
  JOIN (SELECT basket_id, min(basket_name) AS basket_name FROM basket_rows GROUP BY basket_id) n
    ON m.basket_id = n.basket_id
)"""

BASKET_MEMBERS_SQL = f"""WITH {BASKET_MEMBERS_CTE}
SELECT * FROM basket_members"""
