"""Jobs that report how decisions and allocations would have performed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import features as feat
from marketlens.operators import performance
from marketlens.plans.allocation import calendar, run_allocation
from marketlens.plans.ingest import monthly_bars_frame, rates_frame
from marketlens.session import run_folder
from marketlens.sources import master, store
from marketlens.sources.signals import signals_latest
from marketlens.sources.tables import Tables


def signal_portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Follow every model's decisions across each universe of assets."""
    t = Tables(spark, root)
    return performance.signal_portfolios(
        signals_latest(t.signals), monthly_bars_frame(spark, root), t.assets, rates_frame(spark, root))


def timing_skill_test(spark: SparkSession, root: str) -> DataFrame:
    """Test whether each model times each asset better than chance would, with
    q-values that allow for the many pairs tested. The tests are written first, since
    their correction reads them several times."""
    t, out = Tables(spark, root), run_folder(spark, "timing-skill")
    held = performance.held_decisions(
        signals_latest(t.signals), monthly_bars_frame(spark, root), t.assets, rates_frame(spark, root))
    path = os.path.join(out, "tests")
    performance.timing_skill(held).write.parquet(path)
    return performance.with_false_discovery_rate(spark.read.parquet(path))


def allocation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Hold every basket's chosen portfolios between rebalance dates. The weights
    bought are written beside the other tables of the allocation."""
    t, out = Tables(spark, root), run_folder(spark, "allocation-backtest")
    monthly = store.write_and_read(monthly_bars_frame(spark, root), "monthly_bars", sort_by=["ticker", "date"])
    members = master.basket_members(t.baskets, t.assets)
    history = run_allocation(spark, feat.monthly_returns(monthly), members, rates_frame(spark, root), out)
    moments = spark.read.parquet(os.path.join(out, "moments"))
    path = os.path.join(out, "purchase_weights")
    performance.purchase_weights(history, moments).write.parquet(path)
    return performance.held_portfolios(spark.read.parquet(path), monthly, calendar(spark))
