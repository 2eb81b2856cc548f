"""Ingest jobs: each reads raw tables under ``root`` and returns a DataFrame.

Jobs that the data team runs on a schedule also write their tables (clean
bars, quarantines, parsed rates) as new versions under the warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import features as feat
from marketlens.sources import bars, master, panel, rates, signals, store
from marketlens.sources.tables import Tables


def clean_bars_frame(spark: SparkSession, root: str) -> DataFrame:
    return bars.clean_bars(Tables(spark, root).bars)


def monthly_bars_frame(spark: SparkSession, root: str) -> DataFrame:
    return feat.monthly_bars_from_raw(Tables(spark, root).bars)


def rates_frame(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_sheet_ingest(Tables(spark, root).rate_sheet)


def bars_ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw bars, write the quarantine (with reasons) and the clean
    table keyed by ticker and ts, and return the clean table."""
    normalised = bars.normalise_bars(Tables(spark, root).bars)
    store.write_table(bars.quarantined_bars(normalised), "bars_quarantine")
    clean = bars.resolve_versions(bars.valid_bars(normalised))
    return store.write_and_read(clean, "clean_bars", sort_by=["ticker", "ts"])


def monthly_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Last clean adjusted price per ticker and month; writes the monthly table."""
    return store.write_and_read(monthly_bars_frame(spark, root), "monthly_bars", sort_by=["ticker", "date"])


def rate_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the rate workbook; junk cells become null and are quarantined."""
    raw = Tables(spark, root).rate_sheet
    store.write_table(rates.rate_quarantine(raw), "rates_quarantine")
    return store.write_and_read(rates.rate_sheet_ingest(raw), "rates")


def signals_latest(spark: SparkSession, root: str) -> DataFrame:
    """Resolve emitted decisions to one per model, ticker and month."""
    return store.write_and_read(signals.signals_latest(Tables(spark, root).signals), "signals_latest")


def monthly_decisions(spark: SparkSession, root: str) -> DataFrame:
    return signals.monthly_decisions(signals.signals_latest(Tables(spark, root).signals))


def basket_members(spark: SparkSession, root: str) -> DataFrame:
    """Known distinct basket members; unknown members are written as a report."""
    t = Tables(spark, root)
    store.write_table(master.unknown_basket_members(t.baskets, t.assets), "basket_unknown_members")
    return master.basket_members(t.baskets, t.assets)


def panel_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_unpivot(Tables(spark, root).panel)


def cash_log_scaled(spark: SparkSession, root: str) -> DataFrame:
    return rates.cash_log_scaled(rates_frame(spark, root))


def cash_rolling_log(spark: SparkSession, root: str) -> DataFrame:
    return rates.cash_rolling_log(rates_frame(spark, root))
