"""Vendor bar ingest: normalise, validate, quarantine and resolve versions.

The vendor re-delivers batches, restates bars with ``fix`` rows and delivers
late ``backfill`` rows. The clean table keeps one winning version per ticker
and bar time. The winner is decided by a total order on the row's own values
(latest ``received_at``, then larger ``batch_id``, ``adj_close``, ``close``),
so the result never depends on row order, partitioning or how often a batch
was repeated.

Versions of a key are brought together by one shuffle and resolved by one sort.
The key has the cardinality of bars, so no single ticker can overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null, norm_ticker, utc_month

BAR_COLUMNS = [
    "ticker", "ts", "open", "high", "low", "close", "adj_close",
    "volume", "source", "received_at", "batch_id",
]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]

# Order in which versions of one (ticker, ts) bar win: the first field that
# differs decides, larger wins; the tail fields only make the order total.
WINNER_ORDER = ["received_at", "batch_id", "adj_close", "close", "open", "high", "low", "volume", "source"]


def quarantine_reason(adj_close: str = "adj_close"):
    """Why a raw row is rejected, or null when it is valid."""
    c = F.col(adj_close)
    return (
        F.when(c.isNull(), F.lit("null adj_close"))
        .when(F.isnan(c), F.lit("NaN adj_close"))
        .when(c == F.lit(float("inf")), F.lit("infinite adj_close"))
        .when(c <= 0, F.lit("non-positive adj_close"))
    )


def normalise_bars(raw: DataFrame) -> DataFrame:
    """Trim and upper-case tickers, turn NaN prices into nulls and attach
    a ``reason`` column that is null for valid rows."""
    cols = [norm_ticker("ticker").alias("ticker"), F.col("ts")]
    cols += [nan_to_null(c).alias(c) for c in PRICE_COLUMNS]
    cols += [F.col(c) for c in ("volume", "source", "received_at", "batch_id")]
    cols += [quarantine_reason().alias("reason")]
    return raw.select(*cols)


def valid_bars(normalised: DataFrame) -> DataFrame:
    return normalised.filter(F.col("reason").isNull()).select(*BAR_COLUMNS)


def quarantined_bars(normalised: DataFrame) -> DataFrame:
    return normalised.filter(F.col("reason").isNotNull())


def resolve_versions(valid: DataFrame) -> DataFrame:
    """One winning row per ticker and bar time among valid rows."""
    return _winners(valid.select(*BAR_COLUMNS).repartition("ticker", "ts"), ["ticker", "ts"], WINNER_ORDER)


def _winners(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each key. ``rows`` are already partitioned by the keys or some
    of them, so this sorts but does not shuffle."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]))
    return rows.withColumn("_place", place).filter("_place = 1").drop("_place")


def winning_prices(raw: DataFrame, where: Column) -> DataFrame:
    """``ticker``, UTC ``date`` (month), ``ts`` and ``adj_close`` of the clean bars that
    satisfy ``where``, partitioned by ticker and month. The price of a bar is settled by
    five columns, so nothing else is read."""
    rows = raw.filter(where & quarantine_reason().isNull()).select(
        norm_ticker("ticker").alias("ticker"), utc_month("ts").alias("date"), "ts", "adj_close", "received_at", "batch_id")
    won = _winners(rows.repartition("ticker", "date"), ["ticker", "date", "ts"], ["received_at", "batch_id", "adj_close"])
    return won.select("ticker", "date", "ts", "adj_close")


def clean_bars(raw: DataFrame) -> DataFrame:
    """The clean bar table: one winner per ticker and ts."""
    return resolve_versions(valid_bars(normalise_bars(raw)))


# Reference SQL (DuckDB) for the clean bar table, used by tests as an
# independent statement of the same rules.
CLEAN_BARS_CTE = """
bars_norm AS (
  SELECT upper(trim(ticker)) AS ticker, ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume, source, received_at, batch_id
  FROM bars
),
clean_bars AS (
  SELECT ticker, ts, open, high, low, close, adj_close, volume, source, received_at, batch_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticker, ts
      ORDER BY received_at DESC, batch_id DESC, adj_close DESC, close DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               volume DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM bars_norm
    WHERE adj_close > 0 AND isfinite(adj_close)
  ) WHERE rn = 1
)"""

CLEAN_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT * FROM clean_bars"""
