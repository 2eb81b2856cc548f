"""Cash-rate workbook ingest and the cash legs derived from it.

The workbook arrives one spreadsheet row per record: each sheet opens with a
preamble and a header row whose rate cell reads ``Risk Free Asset``, and junk
cells are common. Only rows below a sheet's header are data. Text cells are
parsed strictly; anything that is not a real ``YYYY-MM-DD`` date or a plain
decimal becomes null, and such rows are also sent to quarantine.

The sheet is small and does not grow with the price history (a few hundred
rows per series), so joins against it are broadcast and its per-sheet windows
are cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEADER_TEXT = "Risk Free Asset"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Date ranges the timing jobs read rates over.
MAIN_RATE_START = dt.date(1995, 12, 31)
MAIN_RATE_END = dt.date(2024, 10, 31)
RECENT_RATE_START = dt.date(2014, 6, 30)


def parse_rate_sheet(raw: DataFrame) -> DataFrame:
    """Rows below each sheet's header with parsed ``date`` and ``rate_pct``."""
    headers = (
        raw.filter(F.trim("rate_text") == HEADER_TEXT)
        .groupBy("sheet")
        .agg(F.min("row_no").alias("header_row"))
    )
    body = raw.join(F.broadcast(headers), "sheet").filter(F.col("row_no") > F.col("header_row"))
    date_txt = F.trim("date_text")
    rate_txt = F.trim("rate_text")
    date = F.when(date_txt.rlike(DATE_PATTERN), F.try_to_date(F.substring(date_txt, 1, 10), "yyyy-MM-dd"))
    rate_pct = F.when(rate_txt.rlike(NUMBER_PATTERN), rate_txt.try_cast("double"))
    return body.select(
        "sheet", "row_no", "date_text", "rate_text",
        date.alias("date"), rate_pct.alias("rate_pct"),
    )


def rate_sheet_ingest(raw: DataFrame) -> DataFrame:
    """Parsed rate rows with the half-year cash return of the main job:
    ``rate = rate_pct / 100`` and ``rf_period = rate / 2``."""
    parsed = parse_rate_sheet(raw)
    rate = F.col("rate_pct") / 100
    return parsed.select(
        "sheet", "row_no", "date", "rate_pct", rate.alias("rate"), (rate / 2).alias("rf_period")
    )


def rate_quarantine(raw: DataFrame) -> DataFrame:
    """Data rows whose date or rate could not be parsed, with the reason."""
    parsed = parse_rate_sheet(raw)
    reason = (
        F.when(F.col("date").isNull() & F.col("rate_pct").isNull(), F.lit("bad date and rate"))
        .when(F.col("date").isNull(), F.lit("bad date"))
        .otherwise(F.lit("bad rate"))
    )
    return parsed.filter(F.col("date").isNull() | F.col("rate_pct").isNull()).withColumn("reason", reason)


def dated_rates(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Ingested rows with a date inside [start, end]."""
    return rates.filter(F.col("date").between(F.lit(start), F.lit(end)))


def cash_log_scaled(rates: DataFrame, start: dt.date = MAIN_RATE_START, end: dt.date = MAIN_RATE_END,
                    months: int = 6) -> DataFrame:
    """Half-year cash return as ``ln(1 + 6 * rate)``, the earlier chronological
    variant's cash leg (rates quoted annual, scaled as if monthly)."""
    rate = F.col("rate_pct") / 100
    return dated_rates(rates, start, end).select(
        "sheet", "row_no", "date", rate.alias("rate"), F.log1p(months * rate).alias("rf_period")
    )


def cash_rolling_log(rates: DataFrame, start: dt.date = RECENT_RATE_START, end: dt.date = MAIN_RATE_END,
                     window: int = 6) -> DataFrame:
    """Trailing sum of ``ln(1 + rate)`` over the row and the five kept rows
    before it, per sheet in row order; null unless all six rates exist."""
    kept = dated_rates(rates, start, end)
    w = Window.partitionBy("sheet").orderBy("row_no").rowsBetween(-(window - 1), 0)
    log_rate = F.log1p(F.col("rate_pct") / 100)
    rolled = F.when(F.count(log_rate).over(w) == window, F.sum(log_rate).over(w))
    return kept.select("sheet", "row_no", "date", rolled.alias("rf_period"))


def monthly_rate(rates: DataFrame) -> DataFrame:
    """One rate per sheet and calendar month: the non-null rate with the
    largest row number among the month's rows."""
    return (
        rates.filter(F.col("date").isNotNull() & F.col("rate_pct").isNotNull())
        .groupBy("sheet", F.trunc("date", "month").alias("month"))
        .agg(F.max_by("rate_pct", "row_no").alias("rate_pct"))
    )


PARSED_RATES_CTE = r"""
rate_headers AS (
  SELECT sheet, min(row_no) AS header_row FROM rate_sheet
  WHERE trim(rate_text) = 'Risk Free Asset' GROUP BY sheet
),
rates_parsed AS (
  SELECT r.sheet, r.row_no,
    CASE WHEN regexp_matches(trim(r.date_text), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
         THEN TRY_CAST(substr(trim(r.date_text), 1, 10) AS DATE) END AS date,
    CASE WHEN regexp_matches(trim(r.rate_text), '^[+-]?[0-9]+(\.[0-9]+)?$')
         THEN CAST(trim(r.rate_text) AS DOUBLE) END AS rate_pct
  FROM rate_sheet r JOIN rate_headers h ON r.sheet = h.sheet AND r.row_no > h.header_row
),
rates AS (
  SELECT sheet, row_no, date, rate_pct, rate_pct / 100 AS rate, rate_pct / 100 / 2 AS rf_period
  FROM rates_parsed
)"""

RATE_SHEET_INGEST_SQL = f"""WITH {PARSED_RATES_CTE}
SELECT * FROM rates"""

CASH_LOG_SCALED_SQL = f"""WITH {PARSED_RATES_CTE}
SELECT sheet, row_no, date, rate_pct / 100 AS rate, ln(1 + 6 * rate_pct / 100) AS rf_period
FROM rates WHERE date BETWEEN DATE '1995-12-31' AND DATE '2024-10-31'"""

CASH_ROLLING_LOG_SQL = f"""WITH {PARSED_RATES_CTE},
kept AS (SELECT * FROM rates WHERE date BETWEEN DATE '2014-06-30' AND DATE '2024-10-31')
SELECT sheet, row_no, date,
  CASE WHEN count(ln(1 + rate_pct / 100)) OVER w = 6 THEN sum(ln(1 + rate_pct / 100)) OVER w END AS rf_period
FROM kept
WINDOW w AS (PARTITION BY sheet ORDER BY row_no ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"""
