"""Backtests of market-or-cash decisions: strategy returns, curves, Sharpe
ratios, classification metrics, leaderboards and the six-monthly report.

Decisions are keyed by (model, ticker, month); they meet the labelled test rows
in one equi-join on (ticker, date). Every per-model figure is one conditional
aggregation over that joined table, so all models and assets are scored in a
single pass with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import log1p_defined
from marketlens.operators.features import LABELLED_SQL_BASE
from marketlens.sources.signals import SIGNALS_LATEST_CTE

TEST_START = dt.date(2014, 11, 1)

# Model names as the scoring runs write them, in declaration order; the last
# one is the stack built over three of the others.
MODELS = [
    "Random Forest", "Gradient Boosting", "Logistic Regression", "SVM", "k-NN", "Neural Network",
    "Stacking Ensemble",
]
BASE_MODELS = MODELS[:-1]


def model_column(model: str) -> str:
    """Column name for a model's predictions, e.g. ``k_nn_predictions``."""
    return "".join(ch if ch.isalnum() else "_" for ch in model.lower()).replace("__", "_") + "_predictions"


def test_rows(labelled: DataFrame, test_start: dt.date = TEST_START) -> DataFrame:
    return labelled.filter(F.col("date") >= F.lit(test_start))


def strategy_returns(decisions: DataFrame, labelled_test: DataFrame) -> DataFrame:
    """Return of following each decision: ``ret_sum`` when invested, else the
    cash ``rf_period``; ``strategy_log_ret = ln(1 + strategy_ret)``."""
    d = decisions.select("model", "ticker", F.col("month").alias("date"), "prediction")
    rows = labelled_test.select("ticker", "date", "target", "ret_sum", "rf_period")
    joined = d.join(rows, ["ticker", "date"])
    ret = F.when(F.col("prediction") == 1, F.col("ret_sum")).otherwise(F.col("rf_period"))
    return joined.select(
        "model", "ticker", "date", "prediction", "target", "ret_sum", "rf_period",
        ret.alias("strategy_ret"), log1p_defined(ret).alias("strategy_log_ret"),
    )


def running_sum(value: str, keys: list[str]) -> F.Column:
    """Running sum of ``value`` up to the row, null on rows whose own value is null."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return F.when(F.col(value).isNotNull(), F.sum(value).over(w))


def strategy_curves(strategy: DataFrame, value: str = "strategy_log_ret") -> DataFrame:
    """Cumulative strategy return per model and ticker. With the default the
    log returns are summed; ``value="strategy_ret"`` sums the plain returns,
    as the earlier variants did."""
    return strategy.select(
        "model", "ticker", "date", F.col(value).alias(value),
        running_sum(value, ["model", "ticker"]).alias("cum_log_return" if value == "strategy_log_ret" else "cum_return"),
    )


def benchmark_curves(labelled_test: DataFrame) -> DataFrame:
    """Always-market and always-cash cumulative log returns per ticker. Both
    legs come from one scan: each row is exploded into its two strategies."""
    legs = F.explode(F.array(
        F.struct(F.lit("market").alias("strategy"), log1p_defined("ret_sum").alias("log_return")),
        F.struct(F.lit("cash").alias("strategy"), log1p_defined("rf_period").alias("log_return")),
    )).alias("leg")
    rows = labelled_test.select("ticker", "date", legs).select("leg.strategy", "ticker", "date", "leg.log_return")
    return rows.withColumn("cum_log_return", running_sum("log_return", ["strategy", "ticker"]))


def interval_sample(labelled_test: DataFrame, interval: int = 6) -> DataFrame:
    """Test rows numbered 0, 1, ... per ticker, keeping multiples of ``interval``."""
    pos = (F.row_number().over(Window.partitionBy("ticker").orderBy("date")) - 1).cast("int")
    return labelled_test.select("ticker", "date", pos.alias("position")).filter(F.col("position") % interval == 0)


def _sharpe(excess: F.Column, n: F.Column):
    mean = F.avg(excess)
    sd = F.stddev_samp(excess)
    sharpe = F.when(n < 2, F.lit(None)).when(sd == 0, F.lit(0.0)).otherwise(mean / sd)
    return mean, sd, sharpe


def strategy_sharpe(strategy: DataFrame, by: tuple[str, ...] = ("model", "ticker")) -> DataFrame:
    """Unannualised Sharpe of strategy returns over cash; 0 when the deviation
    is 0 and null with fewer than two rows."""
    excess = F.col("strategy_ret") - F.col("rf_period")
    n = F.count(F.lit(1))
    mean, sd, sharpe = _sharpe(excess, n)
    return strategy.groupBy(*by).agg(
        n.alias("n"), mean.alias("mean_excess"), sd.alias("sd_excess"), sharpe.cast("double").alias("sharpe")
    )


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _confusion():
    pred, tgt = F.col("prediction"), F.col("target")
    tp = F.count_if((pred == 1) & (tgt == 1))
    fp = F.count_if((pred == 1) & (tgt != 1))
    fn = F.count_if((pred != 1) & (tgt == 1))
    correct = F.count_if(pred == tgt)
    return tp, fp, fn, correct


def classification_metrics(strategy: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1; 0 on an empty denominator."""
    tp, fp, fn, correct = _confusion()
    n = F.count(F.lit(1))
    return strategy.groupBy(*by).agg(
        n.alias("n"),
        _ratio(correct, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def model_leaderboard(strategy: DataFrame, by: tuple[str, ...] = ("model", "ticker")) -> DataFrame:
    """Hold-out metrics and strategy Sharpe per model and ticker, one aggregation."""
    tp, fp, fn, correct = _confusion()
    n = F.count(F.lit(1))
    _, _, sharpe = _sharpe(F.col("strategy_ret") - F.col("rf_period"), n)
    return strategy.groupBy(*by).agg(
        _ratio(correct, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        sharpe.cast("double").alias("sharpe_ratio"),
    )


def model_order() -> F.Column:
    """Declaration order of a model name (0 for unknown names)."""
    return F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model"))


def top_models(leaderboard: DataFrame, k: int = 3, by: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """The ``k`` base models with the highest Sharpe per ticker; null Sharpe
    last, ties in declaration order."""
    base = leaderboard.filter(F.col("model").isin(BASE_MODELS))
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc_nulls_last("sharpe_ratio"), model_order())
    ).cast("int")
    return base.select(*by, rank.alias("rank"), "model", "sharpe_ratio").filter(F.col("rank") <= k)


def prediction_pivot(sample: DataFrame, decisions: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """One row per sampled (ticker, date) with one prediction column per model.
    The pivot values are given, so Spark needs no extra pass to find them."""
    d = decisions.filter(F.col("model").isin(models)).select(
        "ticker", F.col("month").alias("date"), "model", "prediction"
    )
    d = d.join(sample.select("ticker", "date"), ["ticker", "date"], "left_semi")
    wide = d.groupBy("ticker", "date").pivot("model", models).agg(F.first("prediction"))
    out = sample.select("ticker", "date").join(wide, ["ticker", "date"], "left")
    return out.select("ticker", "date", *[F.col(f"`{m}`").cast("int").alias(model_column(m)) for m in models])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), built on the labelled-feature and decision SQL.


_STRATEGY = LABELLED_SQL_BASE + "," + SIGNALS_LATEST_CTE + """,
test AS (SELECT * FROM labelled WHERE date >= DATE '2014-11-01'),
strategy0 AS (
  SELECT s.model, s.ticker, t.date, s.prediction, t.target, t.ret_sum, t.rf_period,
         CASE WHEN s.prediction = 1 THEN t.ret_sum ELSE t.rf_period END AS strategy_ret
  FROM signals_latest s JOIN test t ON s.ticker = t.ticker AND s.month = t.date
),
strategy AS (
  SELECT *, CASE WHEN strategy_ret > -1 THEN ln(1 + strategy_ret) END AS strategy_log_ret FROM strategy0
),
leaderboard AS (
  SELECT model, ticker,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(prediction = target) / count(*) END AS accuracy,
    CASE WHEN count_if(prediction = 1) = 0 THEN 0.0
         ELSE count_if(prediction = 1 AND target = 1) / count_if(prediction = 1) END AS precision,
    CASE WHEN count_if(target = 1) = 0 THEN 0.0
         ELSE count_if(prediction = 1 AND target = 1) / count_if(target = 1) END AS recall,
    CASE WHEN count_if(prediction = 1) + count_if(target = 1) = 0 THEN 0.0
         ELSE 2 * count_if(prediction = 1 AND target = 1) / (count_if(prediction = 1) + count_if(target = 1))
    END AS f1_score,
    CASE WHEN count(*) < 2 THEN NULL WHEN stddev_samp(strategy_ret - rf_period) = 0 THEN 0.0
         ELSE avg(strategy_ret - rf_period) / stddev_samp(strategy_ret - rf_period) END AS sharpe_ratio
  FROM strategy GROUP BY model, ticker
),
sampled AS (
  SELECT ticker, date, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS INTEGER) AS position
  FROM test QUALIFY position % 6 = 0
),
pred_pivot AS (
  SELECT p.ticker, p.date,
    """ + ",\n    ".join(
    f"CAST(max(CASE WHEN s.model = '{m}' THEN s.prediction END) AS INTEGER) AS {model_column(m)}" for m in MODELS
) + """
  FROM sampled p LEFT JOIN signals_latest s ON s.ticker = p.ticker AND s.month = p.date
  GROUP BY p.ticker, p.date
)"""

STRATEGY_RETURNS_SQL = _STRATEGY + "\nSELECT * FROM strategy"

STRATEGY_CURVES_SQL = _STRATEGY + """
SELECT model, ticker, date, strategy_log_ret,
  CASE WHEN strategy_log_ret IS NOT NULL THEN
    sum(strategy_log_ret) OVER (PARTITION BY model, ticker ORDER BY date ROWS UNBOUNDED PRECEDING) END AS cum_log_return
FROM strategy"""

BENCHMARK_CURVES_SQL = _STRATEGY + """,
legs AS (
  SELECT 'market' AS strategy, ticker, date, CASE WHEN ret_sum > -1 THEN ln(1 + ret_sum) END AS log_return FROM test
  UNION ALL
  SELECT 'cash', ticker, date, CASE WHEN rf_period > -1 THEN ln(1 + rf_period) END FROM test
)
SELECT strategy, ticker, date, log_return,
  CASE WHEN log_return IS NOT NULL THEN
    sum(log_return) OVER (PARTITION BY strategy, ticker ORDER BY date ROWS UNBOUNDED PRECEDING) END AS cum_log_return
FROM legs"""

INTERVAL_SAMPLE_SQL = _STRATEGY + "\nSELECT * FROM sampled"

STRATEGY_SHARPE_SQL = _STRATEGY + """
SELECT model, ticker, count(*) AS n, avg(strategy_ret - rf_period) AS mean_excess,
  stddev_samp(strategy_ret - rf_period) AS sd_excess,
  CASE WHEN count(*) < 2 THEN NULL WHEN stddev_samp(strategy_ret - rf_period) = 0 THEN 0.0
       ELSE avg(strategy_ret - rf_period) / stddev_samp(strategy_ret - rf_period) END AS sharpe
FROM strategy GROUP BY model, ticker"""

CLASSIFICATION_METRICS_SQL = _STRATEGY + """
SELECT model, count(*) AS n,
  count_if(prediction = target) / count(*) AS accuracy,
  CASE WHEN count_if(prediction = 1) = 0 THEN 0.0
       ELSE count_if(prediction = 1 AND target = 1) / count_if(prediction = 1) END AS precision,
  CASE WHEN count_if(target = 1) = 0 THEN 0.0
       ELSE count_if(prediction = 1 AND target = 1) / count_if(target = 1) END AS recall,
  CASE WHEN count_if(prediction = 1) + count_if(target = 1) = 0 THEN 0.0
       ELSE 2 * count_if(prediction = 1 AND target = 1) / (count_if(prediction = 1) + count_if(target = 1)) END AS f1
FROM strategy GROUP BY model"""

MODEL_LEADERBOARD_SQL = _STRATEGY + "\nSELECT * FROM leaderboard"

TOP_MODELS_SQL = _STRATEGY + """
SELECT ticker, CAST(rank AS INTEGER) AS rank, model, sharpe_ratio FROM (
  SELECT ticker, model, sharpe_ratio, row_number() OVER (PARTITION BY ticker
    ORDER BY sharpe_ratio DESC NULLS LAST, list_position(""" + "[" + ", ".join(f"'{m}'" for m in MODELS) + """], model)) AS rank
  FROM leaderboard WHERE model IN (""" + ", ".join(f"'{m}'" for m in BASE_MODELS) + """)
) WHERE rank <= 3"""

PREDICTION_PIVOT_SQL = _STRATEGY + "\nSELECT * FROM pred_pivot"

PREDICTION_EXPORT_SQL = _STRATEGY + """
SELECT ticker, strftime(date, '%Y-%m-%d') AS date, """ + ", ".join(model_column(m) for m in MODELS) + """
FROM pred_pivot"""
