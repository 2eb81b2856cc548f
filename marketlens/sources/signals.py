"""Model decisions as emitted by scoring runs, resolved to the one that counts.

A (model, ticker, month) key may be scored again by a later run; the latest
emission wins (then the larger run id, then the larger prediction). Like the
bar resolution this is a ``groupBy`` with ``max`` over an ordered struct, so
repeats collapse map-side and the result is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null, norm_ticker

SIGNAL_KEYS = ["model", "ticker", "month"]
SIGNAL_COLUMNS = ["model", "ticker", "month", "prediction", "probability", "run_id", "emitted_at"]


def normalise_signals(signals: DataFrame) -> DataFrame:
    return signals.select(
        "run_id", "model", norm_ticker("ticker").alias("ticker"), "month", "prediction",
        nan_to_null("probability").alias("probability"), "emitted_at",
    ).filter(F.col("prediction").isNotNull())


def resolve_signals(normalised: DataFrame) -> DataFrame:
    winner = F.max(F.struct("emitted_at", "run_id", "prediction", "probability")).alias("w")
    return normalised.groupBy(*SIGNAL_KEYS).agg(winner).select(
        *SIGNAL_KEYS, "w.prediction", "w.probability", "w.run_id", "w.emitted_at"
    )


def signals_latest(signals: DataFrame) -> DataFrame:
    """One decision per model, ticker and month."""
    return resolve_signals(normalise_signals(signals))


def margins_latest(margins: DataFrame) -> DataFrame:
    """One finite support-vector margin per ticker and month (``date``)."""
    finite = margins.filter(F.abs("margin") < float("inf"))  # false for NaN, which sorts above infinity
    winner = F.max(F.struct("emitted_at", "run_id", "margin")).alias("w")
    return finite.groupBy(norm_ticker("ticker").alias("ticker"), F.col("month").alias("date")).agg(winner).select(
        "ticker", "date", F.col("w.margin").alias("margin"))


def monthly_decisions(latest: DataFrame) -> DataFrame:
    """Readable decisions: month as ``yyyy-MM`` and Invest / Don't Invest."""
    decision = F.when(F.col("prediction") == 1, F.lit("Invest")).otherwise(F.lit("Don't Invest"))
    return latest.select(
        "model", "ticker", F.date_format("month", "yyyy-MM").alias("month"), decision.alias("decision")
    )


SIGNALS_LATEST_CTE = """
signals_latest AS (
  SELECT model, ticker, month, prediction, probability, run_id, emitted_at FROM (
    SELECT run_id, model, upper(trim(ticker)) AS ticker, month, prediction,
           CASE WHEN isnan(probability) THEN NULL ELSE probability END AS probability, emitted_at,
           row_number() OVER (PARTITION BY model, upper(trim(ticker)), month
             ORDER BY emitted_at DESC, run_id DESC, prediction DESC,
                      CASE WHEN isnan(probability) THEN NULL ELSE probability END DESC NULLS LAST) AS rn
    FROM signals WHERE prediction IS NOT NULL
  ) WHERE rn = 1
)"""

SIGNALS_LATEST_SQL = f"""WITH {SIGNALS_LATEST_CTE}
SELECT * FROM signals_latest"""

MONTHLY_DECISIONS_SQL = f"""WITH {SIGNALS_LATEST_CTE}
SELECT model, ticker, strftime(month, '%Y-%m') AS month,
       CASE WHEN prediction = 1 THEN 'Invest' ELSE 'Don''t Invest' END AS decision
FROM signals_latest"""
