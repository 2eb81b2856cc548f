"""Screening jobs on the wide panel and on vendor bars per universe, and the
allocations that follow them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import features as feat
from marketlens.operators import portfolio as pf
from marketlens.operators import screening as sc
from marketlens.plans.allocation import run_allocation
from marketlens.plans.ingest import monthly_bars_frame, rates_frame
from marketlens.session import run_folder
from marketlens.sources import rates as rates_src
from marketlens.sources.panel import DATE_COLUMN, YIELD_COLUMN, panel_unpivot
from marketlens.sources.tables import Tables

G = ("universe",)


def _panel_screen(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    returns = sc.panel_returns(Tables(spark, root).panel, *sc.PANEL_WINDOW)
    return sc.screen(returns.withColumn("universe", F.lit(sc.PANEL_UNIVERSE)), G)


def panel_excess_returns(spark: SparkSession, root: str) -> DataFrame:
    return sc.excess_returns(sc.panel_returns(Tables(spark, root).panel, *sc.PANEL_WINDOW))


def panel_asset_moments(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["moments"].drop("universe")


def panel_annualised_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["sharpe"].drop("universe")


def top_sharpe_assets(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["top"].select("rank", "asset", "sharpe")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["corr"].drop("universe")


def diversification_score(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["scores"].select("asset", "abs_corr_sum", "sharpe", "score")


def least_correlated(spark: SparkSession, root: str) -> DataFrame:
    return _panel_screen(spark, root)["chosen"].select(F.col("keep_rank").alias("rank"), "asset", "score")


def _write_screen(stages: dict[str, DataFrame], out: str) -> DataFrame:
    spark = stages["screen"].sparkSession
    path = os.path.join(out, "screen")
    stages["screen"].write.parquet(path)
    table = spark.read.parquet(path)
    chosen = table.filter("selected").select(*G, F.col("asset"))
    corr = stages["corr"].join(chosen.withColumnRenamed("asset", "asset_a"), [*G, "asset_a"], "left_semi").join(
        chosen.withColumnRenamed("asset", "asset_b"), [*G, "asset_b"], "left_semi")
    corr.write.parquet(os.path.join(out, "selected_correlation"))
    return table


def asset_screen(spark: SparkSession, root: str) -> DataFrame:
    """Panel screen; writes the screen table and the correlation matrix of the
    five selected stocks."""
    table = _write_screen(_panel_screen(spark, root), run_folder(spark, "asset_screen"))
    return table.drop("universe")


def _universe_stages(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    returns = feat.monthly_returns(monthly_bars_frame(spark, root))
    month_rates = rates_src.monthly_rate(rates_frame(spark, root))
    long = sc.universe_returns(returns, t.assets, month_rates).withColumnRenamed("ticker", "asset")
    return sc.screen(long, G)


def universe_screen(spark: SparkSession, root: str) -> DataFrame:
    """The two-stage screen within every universe of the security master."""
    table = _write_screen(_universe_stages(spark, root), run_folder(spark, "universe_screen"))
    return table.withColumnRenamed("asset", "ticker")


def screened_universe_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Allocate across each universe's five screened stocks at every
    rebalance date; universes with fewer than two selected give no rows."""
    out = run_folder(spark, "screened_universe_allocation")
    table = _write_screen(_universe_stages(spark, root), os.path.join(out, "screen"))
    chosen = table.filter("selected").select("universe", F.col("asset").alias("ticker"))
    size = F.count(F.lit(1)).over(Window.partitionBy("universe"))
    members = chosen.withColumn("size", size).filter(F.col("size") >= 2)
    returns = feat.monthly_returns(monthly_bars_frame(spark, root))
    return run_allocation(spark, returns, members, rates_frame(spark, root), os.path.join(out, "allocation"), G)


# ---------------------------------------------------------------------------
# The panel allocation

PANEL_RETURNS_FROM = dt.date(2009, 9, 1)
PANEL_AS_OF = dt.date(2024, 10, 31)
PANEL_SAMPLE_START = dt.date(2019, 10, 1)


def run_panel_allocation(panel: DataFrame, selected: DataFrame, out: str) -> DataFrame:
    """Frontier and chosen weights for the selected panel stocks at one date.
    The rate is the last sample row's ``gvt_yield_1m`` as written (percent),
    even when missing. Writes the frontier, its efficient branch and the
    capital allocation line under ``out``; returns (kind, asset, weight)."""
    spark = panel.sparkSession
    returns = sc.panel_returns(panel, PANEL_RETURNS_FROM, PANEL_AS_OF).withColumnRenamed("asset", "ticker")
    members = selected.select(F.lit(sc.PANEL_UNIVERSE).alias("universe"), F.col("asset").alias("ticker"))
    members = members.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("universe")))
    cal = spark.createDataFrame([(PANEL_AS_OF, PANEL_SAMPLE_START)], "as_of date, sample_start date")
    sample = pf.lookback_sample(pf.complete_dates(returns, members, G), cal, G)
    moments = pf.basket_moments(sample, G)
    moments_path = os.path.join(out, "moments")
    moments.write.parquet(moments_path)
    moments = spark.read.parquet(moments_path)
    frontier_path = os.path.join(out, "frontier")
    pf.efficient_frontier(moments, keys=G).write.parquet(frontier_path)
    frontier = spark.read.parquet(frontier_path)
    last = panel.filter(F.col(DATE_COLUMN).between(F.lit(PANEL_SAMPLE_START), F.lit(PANEL_AS_OF))).agg(
        F.max(F.struct(DATE_COLUMN, YIELD_COLUMN)).alias("last"))
    rate = last.select(F.lit(PANEL_AS_OF).alias("as_of"), F.col(f"last.{YIELD_COLUMN}").alias("rf_annual"))
    min_var = pf.min_variance_portfolio(frontier, G)
    max_sharpe = pf.max_sharpe_portfolio(frontier, rate, G)
    pf.efficient_branch(frontier, min_var, max_sharpe, G).write.parquet(os.path.join(out, "efficient_branch"))
    pf.capital_allocation_line(max_sharpe, G).write.parquet(os.path.join(out, "capital_allocation_line"))
    history = pf.allocation_history(min_var, max_sharpe, moments, G)
    return history.select("kind", F.col("ticker").alias("asset"), "weight")


def panel_allocation(spark: SparkSession, root: str) -> DataFrame:
    panel = Tables(spark, root).panel
    out = run_folder(spark, "panel_allocation")
    screen = _write_screen(_panel_screen(spark, root), os.path.join(out, "screen"))
    return run_panel_allocation(panel, screen.filter("selected").select("asset"), out)


def allocation_notebook(spark: SparkSession, root: str) -> DataFrame:
    """Panel reshaped, screened to five stocks, then allocated."""
    panel = Tables(spark, root).panel
    out = run_folder(spark, "allocation_notebook")
    panel_unpivot(panel).write.parquet(os.path.join(out, "panel_long"))
    screen = _write_screen(_panel_screen(spark, root), os.path.join(out, "screen"))
    return run_panel_allocation(panel, screen.filter("selected").select("asset"), out)
