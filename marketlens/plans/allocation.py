"""Allocation jobs over vendor bars: every basket at every rebalance date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import features as feat
from marketlens.operators import portfolio as pf
from marketlens.plans.ingest import monthly_bars_frame, rates_frame
from marketlens.session import run_folder
from marketlens.sources import master, store
from marketlens.sources.tables import Tables


def calendar(spark: SparkSession) -> DataFrame:
    return pf.rebalance_calendar(spark)


def rebalance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Six-monthly rebalance dates with their lookback starts. The dates are
    parameters of the allocation, not derived from the data under ``root``."""
    return calendar(spark)


def complete_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    returns = feat.monthly_returns(monthly_bars_frame(spark, root))
    return pf.complete_dates(returns, master.basket_members(t.baskets, t.assets))


def lookback_sample(spark: SparkSession, root: str) -> DataFrame:
    return pf.lookback_sample(complete_dates(spark, root), calendar(spark))


def moments_frame(spark: SparkSession, root: str) -> DataFrame:
    return pf.basket_moments(lookback_sample(spark, root))


def stored_moments(spark: SparkSession, root: str) -> DataFrame:
    return store.write_and_read(moments_frame(spark, root), "basket_moments")


def basket_moments(spark: SparkSession, root: str) -> DataFrame:
    return moments_frame(spark, root)


def covariance_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pf.covariance_long(moments_frame(spark, root))


def rate_asof(spark: SparkSession, root: str) -> DataFrame:
    return pf.rate_asof(rates_frame(spark, root), calendar(spark))


def corner_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return pf.corner_portfolios(moments_frame(spark, root))


def candidate_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """100,000 drawn portfolios plus the corners per basket and date."""
    moments = stored_moments(spark, root)
    both = pf.candidate_portfolios(moments).unionByName(pf.corner_portfolios(moments))
    return pf.with_simple_sharpe(both)


def target_returns(spark: SparkSession, root: str) -> DataFrame:
    return pf.target_grid(moments_frame(spark, root))


def stored_frontier(spark: SparkSession, moments: DataFrame) -> DataFrame:
    """The frontier solved once and stored, since several reports read it."""
    return store.write_and_read(pf.efficient_frontier(moments), "efficient_frontier")


def efficient_frontier(spark: SparkSession, root: str) -> DataFrame:
    return pf.efficient_frontier(stored_moments(spark, root))


def min_variance_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return pf.min_variance_portfolio(pf.efficient_frontier(stored_moments(spark, root)))


def max_sharpe_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return pf.max_sharpe_portfolio(pf.efficient_frontier(stored_moments(spark, root)), rate_asof(spark, root))


def _chosen(spark: SparkSession, root: str):
    moments = stored_moments(spark, root)
    frontier = stored_frontier(spark, moments)
    min_var = pf.min_variance_portfolio(frontier)
    max_sharpe = pf.max_sharpe_portfolio(frontier, rate_asof(spark, root))
    return moments, frontier, min_var, max_sharpe


def efficient_branch(spark: SparkSession, root: str) -> DataFrame:
    _, frontier, min_var, max_sharpe = _chosen(spark, root)
    return pf.efficient_branch(frontier, min_var, max_sharpe)


def capital_allocation_line(spark: SparkSession, root: str) -> DataFrame:
    return pf.capital_allocation_line(max_sharpe_portfolio(spark, root))


def allocation_history(spark: SparkSession, root: str) -> DataFrame:
    moments, _, min_var, max_sharpe = _chosen(spark, root)
    return pf.allocation_history(min_var, max_sharpe, moments)


def portfolio_stats(spark: SparkSession, root: str) -> DataFrame:
    moments, _, min_var, max_sharpe = _chosen(spark, root)
    return pf.portfolio_stats(pf.allocation_history(min_var, max_sharpe, moments), moments)


def sampled_frontier(spark: SparkSession, root: str) -> DataFrame:
    return pf.sampled_frontier(stored_moments(spark, root))


def run_allocation(spark: SparkSession, returns: DataFrame, members: DataFrame, rates: DataFrame,
                   out: str, keys: tuple[str, ...] = ("basket_id",)) -> DataFrame:
    """Allocate every basket at every rebalance date and write the frontier,
    the efficient branch, the capital allocation lines and the weight
    history under ``out``. Returns the weight history."""
    cal = calendar(spark)
    sample = pf.lookback_sample(pf.complete_dates(returns, members, keys), cal, keys)
    moments_path = os.path.join(out, "moments")
    pf.basket_moments(sample, keys).write.parquet(moments_path)
    moments = spark.read.parquet(moments_path)
    frontier_path = os.path.join(out, "frontier")
    pf.efficient_frontier(moments, keys=keys).write.parquet(frontier_path)
    frontier = spark.read.parquet(frontier_path)
    rate = pf.rate_asof(rates, cal)
    min_var = pf.min_variance_portfolio(frontier, keys)
    max_sharpe_path = os.path.join(out, "max_sharpe")
    pf.max_sharpe_portfolio(frontier, rate, keys).write.parquet(max_sharpe_path)
    max_sharpe = spark.read.parquet(max_sharpe_path)
    pf.efficient_branch(frontier, min_var, max_sharpe, keys).write.parquet(os.path.join(out, "efficient_branch"))
    pf.capital_allocation_line(max_sharpe, keys).write.parquet(os.path.join(out, "capital_allocation_line"))
    history_path = os.path.join(out, "allocation_history")
    pf.allocation_history(min_var, max_sharpe, moments, keys).write.parquet(history_path)
    return spark.read.parquet(history_path)


def rolling_allocation(spark: SparkSession, root: str) -> DataFrame:
    """End to end from raw bars, baskets and rates to the weight history."""
    t = Tables(spark, root)
    returns = feat.monthly_returns(monthly_bars_frame(spark, root))
    members = master.basket_members(t.baskets, t.assets)
    return run_allocation(spark, returns, members, rates_frame(spark, root), run_folder(spark, "allocation"))
