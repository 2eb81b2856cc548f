"""Monthly bars, returns, rolling features and labelled feature tables.

Everything here works per ticker on monthly rows. Bars are shuffled once, by ticker
and month, so even a ticker that holds a third of all bars is spread over its months.
After that, every ticker has at most a few hundred monthly rows, so windows
partitioned by ticker are small; all windows share one partitioning and order,
so Spark evaluates lag, the rolling frame, the row position and the forward
frame in one sorted pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import norm_ticker, ts_before, ts_on_or_after, utc_month
from marketlens.sources.bars import CLEAN_BARS_CTE, winning_prices
from marketlens.sources.rates import MAIN_RATE_END, MAIN_RATE_START, PARSED_RATES_CTE, dated_rates, monthly_rate

MONTHLY_START = dt.date(1995, 12, 31)
MONTHLY_END = dt.date(2024, 11, 30)  # exclusive
TRAIN_END = dt.date(2014, 10, 31)
TEST_START = dt.date(2014, 11, 1)
WINDOW = 6
FEATURES = ["volatility", "momentum", "moving_avg"]


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def _last_prices(rows: DataFrame) -> DataFrame:
    """``rows`` has one row per ticker and ``ts``, with its month as ``date``."""
    return rows.groupBy("ticker", "date").agg(
        F.max_by("adj_close", "ts").alias("price"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_bars"))


def monthly_price_bars(clean: DataFrame, start: dt.date = MONTHLY_START, end: dt.date = MONTHLY_END) -> DataFrame:
    """Last clean adjusted price per ticker and UTC calendar month; ``end`` is
    exclusive. ``n_bars`` counts the month's clean rows."""
    rows = clean.filter(ts_on_or_after("ts", start) & ts_before("ts", end))
    return _last_prices(rows.select("ticker", utc_month("ts").alias("date"), "ts", "adj_close"))


def monthly_bars_from_raw(raw: DataFrame, start: dt.date = MONTHLY_START, end: dt.date = MONTHLY_END) -> DataFrame:
    """``monthly_price_bars`` straight from raw bars: versions and months are resolved
    on the same partitioning."""
    return _last_prices(winning_prices(raw, ts_on_or_after("ts", start) & ts_before("ts", end)))


def with_returns(monthly: DataFrame) -> DataFrame:
    """Add simple ``ret`` and ``log_ret`` against the previous existing row."""
    prev = F.lag("price").over(by_ticker())
    ratio = F.try_divide(F.col("price"), prev)
    return monthly.withColumn("ret", ratio - 1).withColumn("log_ret", F.when(ratio > 0, F.log(ratio)))


def monthly_returns(monthly: DataFrame) -> DataFrame:
    return with_returns(monthly).select("ticker", "date", "price", "ret", "log_ret")


def with_rolling(df: DataFrame, ret: str = "ret", n: int = WINDOW) -> DataFrame:
    """Trailing ``n``-row sum, sample deviation, mean and momentum of ``ret``;
    null until the frame holds ``n`` non-null returns."""
    w = by_ticker().rowsBetween(-(n - 1), 0)
    full = F.count(ret).over(w) == n
    mean = F.avg(ret).over(w)
    return (
        df.withColumn("ret_sum", F.when(full, F.sum(ret).over(w)))
        .withColumn("volatility", F.when(full, F.stddev_samp(ret).over(w)))
        .withColumn("moving_avg", F.when(full, mean))
        .withColumn("momentum", F.when(full, F.col(ret) - mean))
    )


def with_forward_sum(df: DataFrame, ret: str = "ret", n: int = WINDOW) -> DataFrame:
    """Sum of ``ret`` over the next ``n`` rows, null unless all exist."""
    w = by_ticker().rowsBetween(1, n)
    return df.withColumn("fwd_ret_sum", F.when(F.count(ret).over(w) == n, F.sum(ret).over(w)))


def rolling_features(returns: DataFrame) -> DataFrame:
    return with_rolling(returns).select("ticker", "date", "ret", "ret_sum", "volatility", "moving_avg", "momentum")


def _asset_sheets(assets: DataFrame) -> DataFrame:
    return assets.select(norm_ticker("ticker").alias("ticker"), F.col("cash_series").alias("sheet"))


def numbered_rates(rates: DataFrame, start: dt.date = MAIN_RATE_START, end: dt.date = MAIN_RATE_END) -> DataFrame:
    """Rate rows dated in [start, end], numbered 1, 2, ... per sheet in row order."""
    pos = F.row_number().over(Window.partitionBy("sheet").orderBy("row_no"))
    return dated_rates(rates, start, end).withColumn("position", pos)


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumn("position", F.row_number().over(by_ticker()))


def _pair_by_position(monthly: DataFrame, numbered: DataFrame) -> DataFrame:
    """Inner join of positioned monthly rows (with ``sheet``) to numbered rate
    rows. The rate sheet does not grow with the data, so it is broadcast."""
    r = numbered.select(
        "sheet", "position", F.col("date").alias("rate_date"), "rate_pct", *(
            [c for c in numbered.columns if c == "rf_period"]
        )
    )
    return monthly.join(F.broadcast(r), ["sheet", "position"])


def positional_align(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Pair the i-th monthly row of each asset with the i-th rate row of its
    cash sheet (dated 1995-12-31 to 2024-10-31); surplus rows drop out."""
    m = _with_position(monthly.join(_asset_sheets(assets), "ticker"))
    out = _pair_by_position(m, numbered_rates(rates))
    return out.select("ticker", "date", F.col("position").cast("int").alias("position"), "rate_date", "rate_pct")


LABEL_COLUMNS = ["ticker", "date", "ret", "ret_sum", "volatility", "moving_avg", "momentum"]


def _label(df: DataFrame, against: str = "ret_sum") -> DataFrame:
    return df.withColumn("target", (F.col(against) > F.col("rf_period")).cast("int"))


def _feature_frame(monthly: DataFrame, assets: DataFrame, log: bool = False) -> DataFrame:
    """Monthly rows of known assets with returns, rolling features, the row
    position and the asset's cash sheet, computed in one windowed pass."""
    m = with_returns(monthly.join(_asset_sheets(assets), "ticker"))
    if log:
        m = m.withColumn("ret", F.col("log_ret"))
    return _with_position(with_rolling(m))


def labelled_features(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Main job's labelled table: simple-return features, rates paired by
    position, ``rf_period = rate / 2`` and ``target = ret_sum > rf_period``.

    The label uses the trailing window, exactly as the original job does, so it
    overlaps the features; ``labelled_features_forward`` is the leak-free form.
    """
    frame = _pair_by_position(_feature_frame(monthly, assets), numbered_rates(rates))
    out = frame.withColumn("rate", F.col("rate_pct") / 100).withColumn("rf_period", F.col("rate") / 2)
    out = out.na.drop(subset=["ret", "ret_sum", "volatility", "moving_avg", "momentum", "rate_pct"])
    return _label(out).select(*LABEL_COLUMNS, "rate_pct", "rate", "rf_period", "target")


def labelled_features_chrono(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Earlier chronological variant: log-return features and
    ``rf_period = ln(1 + 6 * rate)`` from the position-paired rate."""
    frame = _pair_by_position(_feature_frame(monthly, assets, log=True), numbered_rates(rates))
    out = frame.withColumn("rf_period", F.log1p(6 * F.col("rate_pct") / 100))
    out = out.na.drop(subset=["ret", "ret_sum", "volatility", "moving_avg", "momentum", "rate_pct"])
    return _label(out).select(*LABEL_COLUMNS, "rate_pct", "rf_period", "target")


RECENT_PRICE_START = dt.date(2014, 5, 1)
RECENT_KEEP_FROM = dt.date(2014, 12, 1)


def labelled_features_recent(monthly: DataFrame, assets: DataFrame, cash_rolling: DataFrame) -> DataFrame:
    """Short-history variant: log-return features from 2014-05, rows kept from
    2014-12, paired by position with the rolling log cash return."""
    recent = monthly.filter(F.col("date") >= F.lit(RECENT_PRICE_START))
    m = with_rolling(with_returns(recent.join(_asset_sheets(assets), "ticker")).withColumn("ret", F.col("log_ret")))
    m = _with_position(m.filter(F.col("date") >= F.lit(RECENT_KEEP_FROM)))
    cash = cash_rolling.withColumn("position", F.row_number().over(Window.partitionBy("sheet").orderBy("row_no")))
    out = m.join(F.broadcast(cash.select("sheet", "position", "rf_period")), ["sheet", "position"])
    out = out.na.drop(subset=["ret", "ret_sum", "volatility", "moving_avg", "momentum", "rf_period"])
    return _label(out).select(*LABEL_COLUMNS, "rf_period", "target")


def _by_month_frame(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    frame = with_forward_sum(_feature_frame(monthly, assets))
    month_rates = monthly_rate(rates).withColumnRenamed("month", "date")
    out = frame.join(F.broadcast(month_rates), ["sheet", "date"])
    out = out.withColumn("rate", F.col("rate_pct") / 100).withColumn("rf_period", F.col("rate") / 2)
    return out.na.drop(subset=["ret", "ret_sum", "volatility", "moving_avg", "momentum"])


def labelled_features_by_month(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Labelled table with each month's own rate (calendar match, not position)."""
    out = _by_month_frame(monthly, assets, rates)
    return _label(out).select(*LABEL_COLUMNS, "rate_pct", "rate", "rf_period", "target")


def labelled_features_forward(monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Leak-free labels: next six months' return sum against this month's
    half-year cash return; features stay trailing."""
    out = _by_month_frame(monthly, assets, rates).filter(F.col("fwd_ret_sum").isNotNull())
    return _label(out, "fwd_ret_sum").select(
        "ticker", "date", "volatility", "moving_avg", "momentum", "rf_period", "fwd_ret_sum", "target"
    )


# ---------------------------------------------------------------------------
# Splits and folds


def chronological_split(labelled: DataFrame, train_end: dt.date = TRAIN_END) -> DataFrame:
    split = F.when(F.col("date") <= F.lit(train_end), F.lit("train")).otherwise(F.lit("test"))
    return labelled.select("ticker", "date", split.alias("split"))


def random_split(labelled: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` test rows per ticker, chosen by a
    seeded hash of (ticker, date): the same seed gives the same split however
    the rows are partitioned or ordered."""
    key = F.xxhash64(F.lit(seed), "ticker", "date")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(key, "date"))
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    split = F.when(rank <= F.ceil(F.lit(test_fraction) * n), F.lit("test")).otherwise(F.lit("train"))
    return labelled.select("ticker", "date", split.alias("split"))


def _positions_in(start: F.Column, end: F.Column, residue: int, k: int) -> F.Column:
    """How many integers p in [start, end) have p % k == residue."""
    return F.floor((end - 1 - residue) / k) - F.floor((start - 1 - residue) / k)


def stratified_folds(train: DataFrame, k: int = 3, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Unshuffled stratified fold per row, per group of ``keys``.

    The first row's class is A. In the sequence of all A rows followed by all B
    rows, fold f receives as many rows of a class as that class has positions
    congruent to f modulo k; within a class, rows in date order fill fold 0,
    then 1, and so on.
    """
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("date")
    first_class = F.first("target").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = train.withColumn("_a", first_class)
    is_a = F.col("target") == F.col("_a")
    df = df.withColumn("_na", F.sum(is_a.cast("int")).over(group)).withColumn("_n", F.count(F.lit(1)).over(group))
    df = df.withColumn("_j", F.row_number().over(Window.partitionBy(*keys, "target").orderBy("date")) - 1)
    start = F.when(is_a, F.lit(0)).otherwise(F.col("_na"))
    end = F.when(is_a, F.col("_na")).otherwise(F.col("_n"))
    fold = None
    cumulative = F.lit(0)
    for f in range(k - 1):
        cumulative = cumulative + _positions_in(start, end, f, k)
        cond = F.col("_j") < cumulative
        fold = F.when(cond, F.lit(f)) if fold is None else fold.when(cond, F.lit(f))
    fold = (fold.otherwise(F.lit(k - 1)) if fold is not None else F.lit(0)).cast("int")
    return df.withColumn("fold", fold).drop("_a", "_na", "_n", "_j")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

MONTHLY_BARS_CTE = """
monthly_bars AS (
  SELECT ticker, date_trunc('month', CAST(ts AT TIME ZONE 'UTC' AS DATE)) :: DATE AS date,
         arg_max(adj_close, ts) AS price, max(ts) AS last_ts, count(*) AS n_bars
  FROM clean_bars
  WHERE ts >= TIMESTAMPTZ '1995-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2024-11-30 00:00:00+00'
  GROUP BY 1, 2
),
monthly_returns AS (
  SELECT ticker, date, price,
         price / lag(price) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret,
         ln(price / lag(price) OVER (PARTITION BY ticker ORDER BY date)) AS log_ret
  FROM monthly_bars
)"""

ROLLING_CTE = """
rolling AS (
  SELECT ticker, date, ret,
    CASE WHEN count(ret) OVER w = 6 THEN sum(ret) OVER w END AS ret_sum,
    CASE WHEN count(ret) OVER w = 6 THEN stddev_samp(ret) OVER w END AS volatility,
    CASE WHEN count(ret) OVER w = 6 THEN avg(ret) OVER w END AS moving_avg,
    CASE WHEN count(ret) OVER w = 6 THEN ret - avg(ret) OVER w END AS momentum
  FROM monthly_returns
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)"""

ALIGN_CTE = """
asset_sheets AS (SELECT upper(trim(ticker)) AS ticker, cash_series AS sheet FROM assets),
monthly_pos AS (
  SELECT m.ticker, m.date, a.sheet, row_number() OVER (PARTITION BY m.ticker ORDER BY m.date) AS position
  FROM monthly_bars m JOIN asset_sheets a ON m.ticker = a.ticker
),
rate_pos AS (
  SELECT sheet, date AS rate_date, rate_pct, row_number() OVER (PARTITION BY sheet ORDER BY row_no) AS position
  FROM rates WHERE date BETWEEN DATE '1995-12-31' AND DATE '2024-10-31'
),
aligned AS (
  SELECT m.ticker, m.date, CAST(m.position AS INTEGER) AS position, r.rate_date, r.rate_pct
  FROM monthly_pos m JOIN rate_pos r ON m.sheet = r.sheet AND m.position = r.position
)"""

LABELLED_CTE = """
labelled AS (
  SELECT f.ticker, f.date, f.ret, f.ret_sum, f.volatility, f.moving_avg, f.momentum, a.rate_pct,
         a.rate_pct / 100 AS rate, a.rate_pct / 100 / 2 AS rf_period,
         CAST(f.ret_sum > a.rate_pct / 100 / 2 AS INTEGER) AS target
  FROM rolling f JOIN aligned a ON f.ticker = a.ticker AND f.date = a.date
  WHERE f.ret IS NOT NULL AND f.ret_sum IS NOT NULL AND f.volatility IS NOT NULL
    AND f.moving_avg IS NOT NULL AND f.momentum IS NOT NULL AND a.rate_pct IS NOT NULL
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _rolling_cte(name: str, source: str, ret: str) -> str:
    return f"""
{name} AS (
  SELECT *, {ret} AS feat_ret,
    CASE WHEN count({ret}) OVER w = 6 THEN sum({ret}) OVER w END AS ret_sum,
    CASE WHEN count({ret}) OVER w = 6 THEN stddev_samp({ret}) OVER w END AS volatility,
    CASE WHEN count({ret}) OVER w = 6 THEN avg({ret}) OVER w END AS moving_avg,
    CASE WHEN count({ret}) OVER w = 6 THEN {ret} - avg({ret}) OVER w END AS momentum,
    CASE WHEN count({ret}) OVER wf = 6 THEN sum({ret}) OVER wf END AS fwd_ret_sum,
    row_number() OVER (PARTITION BY ticker ORDER BY date) AS position
  FROM {source}
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
)"""


_SOURCES = [CLEAN_BARS_CTE, PARSED_RATES_CTE, MONTHLY_BARS_CTE]
_KNOWN_RETURNS_CTE = """
asset_sheets AS (SELECT upper(trim(ticker)) AS ticker, cash_series AS sheet FROM assets),
known_returns AS (SELECT r.*, a.sheet FROM monthly_returns r JOIN asset_sheets a ON r.ticker = a.ticker)"""
_NOT_NULL = "ret_sum IS NOT NULL AND volatility IS NOT NULL AND moving_avg IS NOT NULL AND momentum IS NOT NULL"

MONTHLY_PRICE_BARS_SQL = _with(CLEAN_BARS_CTE, MONTHLY_BARS_CTE) + "\nSELECT * FROM monthly_bars"
MONTHLY_RETURNS_SQL = _with(CLEAN_BARS_CTE, MONTHLY_BARS_CTE) + "\nSELECT * FROM monthly_returns"
ROLLING_FEATURES_SQL = _with(CLEAN_BARS_CTE, MONTHLY_BARS_CTE, ROLLING_CTE) + "\nSELECT * FROM rolling"
POSITIONAL_ALIGN_SQL = _with(*_SOURCES, ALIGN_CTE) + "\nSELECT * FROM aligned"
LABELLED_FEATURES_SQL = _with(*_SOURCES, ROLLING_CTE, ALIGN_CTE, LABELLED_CTE) + "\nSELECT * FROM labelled"

_RATE_POS_CTE = """
rate_pos AS (
  SELECT sheet, rate_pct, row_number() OVER (PARTITION BY sheet ORDER BY row_no) AS position
  FROM rates WHERE date BETWEEN DATE '1995-12-31' AND DATE '2024-10-31'
)"""

LABELLED_FEATURES_CHRONO_SQL = _with(
    *_SOURCES, _KNOWN_RETURNS_CTE, _rolling_cte("feat", "known_returns", "log_ret"), _RATE_POS_CTE
) + f"""
SELECT f.ticker, f.date, f.log_ret AS ret, f.ret_sum, f.volatility, f.moving_avg, f.momentum, r.rate_pct,
       ln(1 + 6 * r.rate_pct / 100) AS rf_period,
       CAST(f.ret_sum > ln(1 + 6 * r.rate_pct / 100) AS INTEGER) AS target
FROM feat f JOIN rate_pos r ON f.sheet = r.sheet AND f.position = r.position
WHERE f.log_ret IS NOT NULL AND {_NOT_NULL} AND r.rate_pct IS NOT NULL"""

LABELLED_FEATURES_RECENT_SQL = _with(
    CLEAN_BARS_CTE, PARSED_RATES_CTE, MONTHLY_BARS_CTE.replace(
        "FROM monthly_bars\n)", "FROM monthly_bars WHERE date >= DATE '2014-05-01'\n)"),
    _KNOWN_RETURNS_CTE, _rolling_cte("feat0", "known_returns", "log_ret"),
) + """,
feat AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS kept_pos
         FROM feat0 WHERE date >= DATE '2014-12-01'),
cash AS (
  SELECT sheet, row_no,
    CASE WHEN count(ln(1 + rate_pct / 100)) OVER w = 6 THEN sum(ln(1 + rate_pct / 100)) OVER w END AS rf_period
  FROM rates WHERE date BETWEEN DATE '2014-06-30' AND DATE '2024-10-31'
  WINDOW w AS (PARTITION BY sheet ORDER BY row_no ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
),
cash_pos AS (SELECT sheet, rf_period, row_number() OVER (PARTITION BY sheet ORDER BY row_no) AS kept_pos FROM cash)
SELECT f.ticker, f.date, f.log_ret AS ret, f.ret_sum, f.volatility, f.moving_avg, f.momentum, c.rf_period,
       CAST(f.ret_sum > c.rf_period AS INTEGER) AS target
FROM feat f JOIN cash_pos c ON f.sheet = c.sheet AND f.kept_pos = c.kept_pos
WHERE f.log_ret IS NOT NULL AND """ + _NOT_NULL + " AND c.rf_period IS NOT NULL"

_BY_MONTH_CTE = """
month_rate AS (
  SELECT sheet, date_trunc('month', date) :: DATE AS date, arg_max(rate_pct, row_no) AS rate_pct
  FROM rates WHERE date IS NOT NULL AND rate_pct IS NOT NULL GROUP BY 1, 2
),
by_month AS (
  SELECT f.ticker, f.date, f.ret, f.ret_sum, f.volatility, f.moving_avg, f.momentum, m.rate_pct,
         m.rate_pct / 100 AS rate, m.rate_pct / 100 / 2 AS rf_period, f.fwd_ret_sum
  FROM feat f JOIN month_rate m ON f.sheet = m.sheet AND f.date = m.date
  WHERE f.ret IS NOT NULL AND """ + _NOT_NULL + """
)"""

LABELLED_FEATURES_BY_MONTH_SQL = _with(
    *_SOURCES, _KNOWN_RETURNS_CTE, _rolling_cte("feat", "known_returns", "ret"), _BY_MONTH_CTE
) + """
SELECT ticker, date, ret, ret_sum, volatility, moving_avg, momentum, rate_pct, rate, rf_period,
       CAST(ret_sum > rf_period AS INTEGER) AS target
FROM by_month"""

LABELLED_FEATURES_FORWARD_SQL = _with(
    *_SOURCES, _KNOWN_RETURNS_CTE, _rolling_cte("feat", "known_returns", "ret"), _BY_MONTH_CTE
) + """
SELECT ticker, date, volatility, moving_avg, momentum, rf_period, fwd_ret_sum,
       CAST(fwd_ret_sum > rf_period AS INTEGER) AS target
FROM by_month WHERE fwd_ret_sum IS NOT NULL"""

LABELLED_SQL_BASE = _with(*_SOURCES, ROLLING_CTE, ALIGN_CTE, LABELLED_CTE)

CHRONOLOGICAL_SPLIT_SQL = LABELLED_SQL_BASE + """
SELECT ticker, date, CASE WHEN date <= DATE '2014-10-31' THEN 'train' ELSE 'test' END AS split FROM labelled"""


def stratified_folds_cte(source: str, k: int = 3, name: str = "folds") -> str:
    """Reference SQL for ``stratified_folds`` over a CTE ``source`` of
    (ticker, date, target) rows."""
    cases = []
    cum = "0"
    for f in range(k - 1):
        cnt = f"(floor((e - 1 - {f}) / {k}.0) - floor((s - 1 - {f}) / {k}.0))"
        cum = f"{cum} + {cnt}"
        cases.append(f"WHEN j < {cum} THEN {f}")
    return f"""
{name}_a AS (
  SELECT ticker, date, target,
    first_value(target) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS a,
    count(*) OVER (PARTITION BY ticker) AS n,
    row_number() OVER (PARTITION BY ticker, target ORDER BY date) - 1 AS j
  FROM {source}
),
{name}_b AS (
  SELECT *, sum(CASE WHEN target = a THEN 1 ELSE 0 END) OVER (PARTITION BY ticker) AS na FROM {name}_a
),
{name}_c AS (
  SELECT *, CASE WHEN target = a THEN 0 ELSE na END AS s, CASE WHEN target = a THEN na ELSE n END AS e
  FROM {name}_b
),
{name} AS (
  SELECT ticker, date, target, CAST(CASE {' '.join(cases)} ELSE {k - 1} END AS INTEGER) AS fold
  FROM {name}_c
)"""


STRATIFIED_FOLDS_SQL = LABELLED_SQL_BASE + """,
train AS (SELECT ticker, date, target FROM labelled WHERE date <= DATE '2014-10-31'),""" + stratified_folds_cte(
    "train") + "\nSELECT * FROM folds"
