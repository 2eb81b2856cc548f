"""Two-stage stock screen: annualised Sharpe top ten, then the five with the
least correlation burden per unit of Sharpe.

The screen works on a long table ``(universe, asset, date, log_ret, rf_month)``
so one job screens every universe at once. Moments are one aggregation per
asset; ranking is a window per universe over one row per asset. The quadratic
step (pairwise correlation) runs only on each universe's top ten, which are
semi-joined back before the self-join on date, so its cost is bounded by
100 pairs per universe and date whatever the universe size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.panel import DATE_COLUMN, YIELD_COLUMN, stock_columns

PANEL_WINDOW = (dt.date(2014, 9, 1), dt.date(2024, 10, 31))
UNIVERSE_WINDOW = (dt.date(2014, 10, 1), dt.date(2024, 10, 1))
TOP = 10
KEEP = 5
PANEL_UNIVERSE = "panel"


def panel_returns(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Long (asset, date, log_ret, rf_month) over panel rows in [start, end]:
    log return against the previous window row (null when either price is
    missing or not positive) and the monthly yield ``gvt_yield_1m / 12``."""
    rows = panel.filter(F.col(DATE_COLUMN).between(F.lit(start), F.lit(end)))
    stocks = stock_columns(panel)
    long = rows.select(
        DATE_COLUMN, YIELD_COLUMN, *[F.col(c).cast("double").alias(c) for c in stocks]
    ).unpivot([DATE_COLUMN, YIELD_COLUMN], stocks, "asset", "price")
    price = F.when(~F.isnan("price") & (F.col("price") > 0), F.col("price"))
    long = long.withColumn("price", price)
    w = Window.partitionBy("asset").orderBy(DATE_COLUMN)
    prev = F.lag("price").over(w)
    log_ret = F.when(prev.isNotNull() & F.col("price").isNotNull(), F.log(F.col("price") / prev))
    yld = F.when(~F.isnan(YIELD_COLUMN), F.col(YIELD_COLUMN))
    return long.select("asset", F.col(DATE_COLUMN).alias("date"), log_ret.alias("log_ret"),
                       (yld / 12).alias("rf_month"))


def excess_returns(returns: DataFrame) -> DataFrame:
    return returns.withColumn("excess", F.col("log_ret") - F.col("rf_month"))


def asset_moments(excess: DataFrame, keys: tuple[str, ...] = ("asset",)) -> DataFrame:
    """Count, mean and sample deviation of non-null excess returns."""
    n = F.count("excess")
    return excess.groupBy(*keys).agg(
        n.alias("n"), F.avg("excess").alias("mean_excess"),
        F.when(n >= 2, F.stddev_samp("excess")).alias("sd_excess"),
    )


def annualised_sharpe(moments: DataFrame, keys: tuple[str, ...] = ("asset",), periods: int = 12) -> DataFrame:
    sd = F.col("sd_excess")
    sharpe = F.when(sd.isNotNull() & (sd != 0), (periods * F.col("mean_excess")) / (F.sqrt(F.lit(float(periods))) * sd))
    return moments.select(*keys, sharpe.alias("sharpe"))


def top_sharpe(sharpe: DataFrame, group: tuple[str, ...], name: str = "asset", k: int = TOP) -> DataFrame:
    """Ranks 1..k by Sharpe, nulls last, ties by name."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc_nulls_last("sharpe"), name)).cast("int")
    return sharpe.withColumn("rank", rank).filter(F.col("rank") <= k)


def correlations(returns: DataFrame, top: DataFrame, group: tuple[str, ...], name: str = "asset") -> DataFrame:
    """Pairwise-complete Pearson correlation of ``log_ret`` for every ordered
    pair of top assets, diagonal included; null when fewer than two common
    rows or either side is constant."""
    r = returns.join(top.select(*group, name), [*group, name], "left_semi").filter(F.col("log_ret").isNotNull())
    a = r.select(*group, "date", F.col(name).alias("asset_a"), F.col("log_ret").alias("x"))
    b = r.select(*group, "date", F.col(name).alias("asset_b"), F.col("log_ret").alias("y"))
    pairs = a.join(b, [*group, "date"])
    n = F.count(F.lit(1))
    var_x = F.var_samp("x")
    var_y = F.var_samp("y")
    corr = F.when((n >= 2) & (var_x > 0) & (var_y > 0), F.covar_samp("x", "y") / F.sqrt(var_x * var_y))
    out = pairs.groupBy(*group, "asset_a", "asset_b").agg(n.alias("n"), corr.alias("corr"))
    corr_col = F.when(F.col("asset_a") == F.col("asset_b"), F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(
        F.col("corr"))
    pairs_all = top.select(*group, F.col(name).alias("asset_a")).join(
        top.select(*group, F.col(name).alias("asset_b")), list(group))
    full = pairs_all.join(out, [*group, "asset_a", "asset_b"], "left")
    return full.select(*group, "asset_a", "asset_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                       corr_col.alias("corr"))


def diversification(corr: DataFrame, top: DataFrame, group: tuple[str, ...], name: str = "asset") -> DataFrame:
    """``(sum |corr| - 1) / sharpe`` per top asset, nulls skipped in the sum."""
    sums = corr.groupBy(*group, F.col("asset_a").alias(name)).agg(F.sum(F.abs("corr")).alias("abs_corr_sum"))
    j = top.join(sums, [*group, name], "left")
    s = F.col("sharpe")
    score = F.when(s.isNotNull() & (s != 0), (F.col("abs_corr_sum") - 1) / s)
    return j.select(*group, name, "rank", "abs_corr_sum", "sharpe", score.alias("score"))


def least_correlated(scores: DataFrame, group: tuple[str, ...], name: str = "asset", k: int = KEEP) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.asc_nulls_last("score"), name)).cast("int")
    return scores.withColumn("keep_rank", rank).filter(F.col("keep_rank") <= k)


def screen(returns: DataFrame, group: tuple[str, ...], name: str = "asset") -> dict[str, DataFrame]:
    """All stages of the screen over long returns with ``rf_month``."""
    excess = excess_returns(returns)
    moments = asset_moments(excess, (*group, name))
    sharpe = annualised_sharpe(moments, (*group, name))
    top = top_sharpe(sharpe, group, name)
    corr = correlations(returns, top, group, name)
    scores = diversification(corr, top, group, name)
    chosen = least_correlated(scores, group, name)
    table = scores.join(chosen.select(*group, name, "keep_rank"), [*group, name], "left").select(
        *group, name, F.col("rank").alias("sharpe_rank"), "sharpe", "abs_corr_sum", "score",
        F.col("keep_rank").isNotNull().alias("selected"),
    )
    return {"excess": excess, "moments": moments, "sharpe": sharpe, "top": top, "corr": corr,
            "scores": scores, "chosen": chosen, "screen": table}


def universe_returns(returns: DataFrame, assets: DataFrame, month_rates: DataFrame,
                     start: dt.date = UNIVERSE_WINDOW[0], end: dt.date = UNIVERSE_WINDOW[1]) -> DataFrame:
    """Members' monthly log returns in [start, end] with the monthly cash rate
    ``rate_pct / 1200`` of each asset's own cash sheet and month."""
    a = assets.select(F.upper(F.trim("ticker")).alias("ticker"), "universe", F.col("cash_series").alias("sheet"))
    r = returns.filter(F.col("date").between(F.lit(start), F.lit(end))).select("ticker", "date", "log_ret")
    j = r.join(a, "ticker")
    mr = month_rates.select("sheet", F.col("month").alias("date"), (F.col("rate_pct") / 1200).alias("rf_month"))
    return j.join(F.broadcast(mr), ["sheet", "date"], "left").select("universe", "ticker", "date", "log_ret", "rf_month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``_screen_ctes`` states the screen over a CTE
# ``rets(universe, asset, date, log_ret, rf_month)``.


def _screen_ctes() -> str:
    return """
excess AS (SELECT *, log_ret - rf_month AS excess FROM rets),
moments AS (
  SELECT universe, asset, count(excess) AS n, avg(excess) AS mean_excess,
         CASE WHEN count(excess) >= 2 THEN stddev_samp(excess) END AS sd_excess
  FROM excess GROUP BY universe, asset
),
sharpe AS (
  SELECT universe, asset, CASE WHEN sd_excess IS NOT NULL AND sd_excess <> 0
    THEN (12 * mean_excess) / (sqrt(12) * sd_excess) END AS sharpe FROM moments
),
top AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY universe
    ORDER BY sharpe DESC NULLS LAST, asset) AS INTEGER) AS rank FROM sharpe) WHERE rank <= 10
),
top_rets AS (
  SELECT r.universe, r.asset, r.date, r.log_ret FROM rets r
  JOIN top t ON r.universe = t.universe AND r.asset = t.asset WHERE r.log_ret IS NOT NULL
),
pair_stats AS (
  SELECT a.universe, a.asset AS asset_a, b.asset AS asset_b, count(*) AS n,
         covar_samp(a.log_ret, b.log_ret) AS cxy, var_samp(a.log_ret) AS vx, var_samp(b.log_ret) AS vy
  FROM top_rets a JOIN top_rets b ON a.universe = b.universe AND a.date = b.date
  GROUP BY a.universe, a.asset, b.asset
),
corr AS (
  SELECT t1.universe, t1.asset AS asset_a, t2.asset AS asset_b, coalesce(p.n, 0) AS n,
    CASE WHEN p.n >= 2 AND p.vx > 0 AND p.vy > 0 THEN
      CASE WHEN t1.asset = t2.asset THEN 1.0 ELSE p.cxy / sqrt(p.vx * p.vy) END END AS corr
  FROM top t1 JOIN top t2 ON t1.universe = t2.universe
  LEFT JOIN pair_stats p ON p.universe = t1.universe AND p.asset_a = t1.asset AND p.asset_b = t2.asset
),
scores AS (
  SELECT t.universe, t.asset, t.rank, s.abs_corr_sum, t.sharpe,
    CASE WHEN t.sharpe IS NOT NULL AND t.sharpe <> 0 THEN (s.abs_corr_sum - 1) / t.sharpe END AS score
  FROM top t LEFT JOIN (SELECT universe, asset_a, sum(abs(corr)) AS abs_corr_sum FROM corr GROUP BY 1, 2) s
    ON s.universe = t.universe AND s.asset_a = t.asset
),
chosen AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY universe
    ORDER BY score ASC NULLS LAST, asset) AS INTEGER) AS keep_rank FROM scores) WHERE keep_rank <= 5
),
screen AS (
  SELECT s.universe, s.asset, s.rank AS sharpe_rank, s.sharpe, s.abs_corr_sum, s.score,
         c.keep_rank IS NOT NULL AS selected
  FROM scores s LEFT JOIN chosen c ON s.universe = c.universe AND s.asset = c.asset
)"""


PANEL_RETS_CTE = """
panel_long AS (
  SELECT obs_date AS date, gvt_yield_1m, asset, CAST(price AS DOUBLE) AS price
  FROM (UNPIVOT (SELECT * EXCLUDE (all_share_index) FROM panel
                 WHERE obs_date BETWEEN DATE '2014-09-01' AND DATE '2024-10-31')
        ON COLUMNS(* EXCLUDE (obs_date, gvt_yield_1m)) INTO NAME asset VALUE price)
),
panel_clean AS (
  SELECT p.date, p.asset, CASE WHEN p.price > 0 AND NOT isnan(p.price) THEN p.price END AS price,
         CASE WHEN isnan(p.gvt_yield_1m) THEN NULL ELSE p.gvt_yield_1m END AS yld
  FROM (SELECT d.date, a.asset, l.price, d.gvt_yield_1m
        FROM (SELECT obs_date AS date, gvt_yield_1m FROM panel
              WHERE obs_date BETWEEN DATE '2014-09-01' AND DATE '2024-10-31') d
        CROSS JOIN (SELECT DISTINCT asset FROM panel_long) a
        LEFT JOIN panel_long l ON l.date = d.date AND l.asset = a.asset) p
),
rets AS (
  SELECT 'panel' AS universe, asset, date,
    CASE WHEN lag(price) OVER w IS NOT NULL AND price IS NOT NULL THEN ln(price / lag(price) OVER w) END AS log_ret,
    yld / 12 AS rf_month
  FROM panel_clean WINDOW w AS (PARTITION BY asset ORDER BY date)
)"""

_PANEL_SCREEN = "WITH " + PANEL_RETS_CTE + "," + _screen_ctes()

PANEL_EXCESS_RETURNS_SQL = _PANEL_SCREEN + "\nSELECT asset, date, log_ret, rf_month, excess FROM excess"
PANEL_ASSET_MOMENTS_SQL = _PANEL_SCREEN + "\nSELECT asset, n, mean_excess, sd_excess FROM moments"
PANEL_ANNUALISED_SHARPE_SQL = _PANEL_SCREEN + "\nSELECT asset, sharpe FROM sharpe"
TOP_SHARPE_ASSETS_SQL = _PANEL_SCREEN + "\nSELECT rank, asset, sharpe FROM top"
CORRELATION_MATRIX_SQL = _PANEL_SCREEN + "\nSELECT asset_a, asset_b, n, corr FROM corr"
DIVERSIFICATION_SCORE_SQL = _PANEL_SCREEN + "\nSELECT asset, abs_corr_sum, sharpe, score FROM scores"
LEAST_CORRELATED_SQL = _PANEL_SCREEN + "\nSELECT keep_rank AS rank, asset, score FROM chosen"
ASSET_SCREEN_SQL = _PANEL_SCREEN + "\nSELECT asset, sharpe_rank, sharpe, abs_corr_sum, score, selected FROM screen"


def _universe_screen_sql() -> str:
    from marketlens.operators.features import CLEAN_BARS_CTE, MONTHLY_BARS_CTE, _with
    from marketlens.sources.rates import PARSED_RATES_CTE

    rets = """
month_rate AS (
  SELECT sheet, date_trunc('month', date) :: DATE AS date, arg_max(rate_pct, row_no) AS rate_pct
  FROM rates WHERE date IS NOT NULL AND rate_pct IS NOT NULL GROUP BY 1, 2
),
rets AS (
  SELECT a.universe, r.ticker AS asset, r.date, r.log_ret, m.rate_pct / 1200 AS rf_month
  FROM monthly_returns r
  JOIN (SELECT upper(trim(ticker)) AS ticker, universe, cash_series FROM assets) a ON r.ticker = a.ticker
  LEFT JOIN month_rate m ON m.sheet = a.cash_series AND m.date = r.date
  WHERE r.date BETWEEN DATE '2014-10-01' AND DATE '2024-10-01'
)"""
    return _with(CLEAN_BARS_CTE, PARSED_RATES_CTE, MONTHLY_BARS_CTE, rets, _screen_ctes()) + """
SELECT universe, asset AS ticker, sharpe_rank, sharpe, abs_corr_sum, score, selected FROM screen"""


UNIVERSE_SCREEN_SQL = _universe_screen_sql()
