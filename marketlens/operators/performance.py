"""Realised performance of decisions and of allocations, month by month.

Both start from monthly prices. Decisions and positions meet prices in equi-joins on
(ticker, month), and only monthly sums per portfolio reach the running products, so
a universe of any size is aggregated in parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.features import CLEAN_BARS_CTE, MONTHLY_BARS_CTE, PARSED_RATES_CTE, by_ticker
from marketlens.operators.portfolio import BASKET_MOMENTS_SQL
from marketlens.sources.master import assets_normalised
from marketlens.sources.signals import SIGNALS_LATEST_CTE

LAST_MONTH = dt.date(2024, 11, 1)
SLICES = 1000


def growth(keys: list[str]) -> Column:
    """Running product of ``1 + ret`` in date order."""
    order = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return F.product(1 + F.col("ret")).over(order)


def next_month_returns(monthly: DataFrame) -> DataFrame:
    """``asset_ret`` from each month to the next calendar month; months that no
    price follows directly have no row."""
    after = F.add_months("date", 1)
    rows = monthly.select("ticker", "date", "price", F.lead("date").over(by_ticker()).alias("next_date"),
                          F.lead("price").over(by_ticker()).alias("next_price"))
    return rows.where(F.col("next_date") == after).select(
        "ticker", F.col("date").alias("month"), F.col("next_date").alias("date"),
        (F.col("next_price") / F.col("price") - 1).alias("asset_ret"))


def cash_by_month(rates: DataFrame) -> DataFrame:
    """One month's cash return per sheet and month, from the month's last usable row."""
    dated = rates.where("rate_pct is not null and date is not null")
    return dated.groupBy(F.col("sheet").alias("cash_series"), F.trunc("date", "month").alias("month")).agg(
        (F.max_by("rate_pct", "row_no") / 1200).alias("cash"))


def held_decisions(decisions: DataFrame, monthly: DataFrame, assets: DataFrame, rates: DataFrame, *about: str) -> DataFrame:
    """Each month's decision with what the asset (``asset_ret``) and ``cash`` earned in the
    next month, and the columns ``about`` of the asset. Assets count when they have a
    decision, both prices and a cash rate."""
    listed = assets_normalised(assets).select("ticker", "cash_series", *about).distinct()
    return (decisions.select("model", "ticker", "month", "prediction")
            .join(next_month_returns(monthly), ["ticker", "month"])
            .join(listed, "ticker").join(cash_by_month(rates), ["cash_series", "month"]))


def signal_portfolios(decisions: DataFrame, monthly: DataFrame, assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Equally weighted portfolio of a universe that follows one model: a month's
    decision puts the asset into the market or into cash for the next month."""
    invested = F.col("prediction") == 1
    held = held_decisions(decisions, monthly, assets, rates, "universe")
    return held.groupBy("model", "universe", "date").agg(
        F.count("*").alias("n_assets"), F.count_if(invested).alias("n_invested"),
        F.avg(F.when(invested, F.col("asset_ret")).otherwise(F.col("cash"))).alias("ret"),
        F.avg("asset_ret").alias("market_ret"), F.avg("cash").alias("cash_ret"),
    ).withColumn("value", growth(["model", "universe"]))


def chance_of_hits(n: str, marked: str, drawn: str, hits: str) -> Column:
    """Probability of at least ``hits`` marked items among ``drawn`` of ``n`` items, drawn
    at random without replacement. The terms follow from each other by their ratio, so
    the tail is divided by the sum of all and no factorial is needed."""
    n, marked, drawn, hits = map(F.col, (n, marked, drawn, hits))
    least = F.greatest(F.lit(0), marked + drawn - n)

    def add(state: Column, k: Column) -> Column:
        ratio = (marked - k) * (drawn - k) / ((k + 1) * (n - marked - drawn + k + 1))
        return F.struct((state["term"] * ratio).alias("term"),
                        (state["tail"] + F.when(k >= hits, state["term"]).otherwise(0.0)).alias("tail"),
                        (state["all"] + state["term"]).alias("all"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("tail"), F.lit(0.0).alias("all"))
    return F.aggregate(F.sequence(least, F.least(marked, drawn)), start, add, lambda s: s["tail"] / s["all"])


def timing_skill(held: DataFrame) -> DataFrame:
    """Per model and asset: in how many months the asset beat cash, how many of those the
    model was invested in, and how likely chance alone does as well."""
    up, invested = F.col("asset_ret") > F.col("cash"), F.col("prediction") == 1
    counts = held.groupBy("model", "ticker").agg(
        F.count("*").alias("n"), F.count_if(up).alias("n_up"), F.count_if(invested).alias("n_invested"),
        F.count_if(up & invested).alias("hits"))
    return counts.withColumn("p_value", chance_of_hits("n", "n_up", "n_invested", "hits"))


def with_false_discovery_rate(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the Benjamini-Hochberg adjusted ``p_value`` over all rows. Ranks
    and minima are taken within slices of the p-values and carried over from slice to
    slice, so that no task sorts all tests."""
    same = tests.groupBy("p_value").agg(F.count("*").alias("rows")).withColumn("slice", F.floor(F.col("p_value") * SLICES))
    in_order = Window.orderBy("slice")  # over one row per slice
    slices = same.groupBy("slice").agg(F.sum("rows").alias("own")).select(
        "slice", (F.sum("own").over(in_order) - F.col("own")).alias("below"), F.sum("own").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("slice").orderBy("p_value")
    ranked = same.join(F.broadcast(slices), "slice").withColumn("rank", F.col("below") + F.sum("rows").over(within))
    scaled = ranked.withColumn("scaled", F.col("p_value") * (F.col("total") / F.col("rank")))
    above = scaled.groupBy("slice").agg(F.min("scaled").alias("least")).select(
        "slice", F.min("least").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("above"))
    least = F.min("scaled").over(within.rowsBetween(0, Window.unboundedFollowing))
    adjusted = scaled.withColumn("least", least).join(F.broadcast(above), "slice").select(
        "p_value", F.least("least", "above").alias("q_value"))
    return tests.join(adjusted, "p_value").select(*tests.columns, "q_value")


def filled_prices(monthly: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """One price per ticker and month from its first month to ``last``; a month
    without bars repeats the latest earlier price."""
    until = F.coalesce(F.add_months(F.lead("date").over(by_ticker()), -1), F.lit(last))
    spans = monthly.where(F.col("date") <= F.lit(last)).select("ticker", "date", "price", until.alias("until"))
    months = F.explode(F.sequence("date", "until", F.expr("interval 1 month")))
    return spans.select("ticker", months.alias("date"), "price")


def purchase_weights(history: DataFrame, moments: DataFrame) -> DataFrame:
    """What is bought at each rebalance date: the chosen portfolios, their rounded
    weights scaled to sum to one, and equal weights in the same members."""
    whole = F.sum("weight").over(Window.partitionBy("basket_id", "as_of", "kind"))
    chosen = history.select("basket_id", "as_of", "kind", "ticker", (F.col("weight") / whole).alias("weight"))
    equal = moments.select("basket_id", "as_of", F.lit("equal_weight").alias("kind"), F.explode("assets").alias("ticker"),
                           (1 / F.size("assets")).alias("weight"))
    return chosen.where("weight is not null").unionByName(equal)


def held_portfolios(weights: DataFrame, monthly: DataFrame, calendar: DataFrame, last: dt.date = LAST_MONTH) -> DataFrame:
    """Monthly return of portfolios bought at each ``as_of`` and left untouched until
    the month of the next rebalance date (the last one until ``last``), and the value
    of one unit carried through all purchases."""
    bought = F.trunc("as_of", "month")
    following = F.coalesce(F.lead("as_of").over(Window.orderBy("as_of")), F.lit(last))  # a few calendar rows
    months = calendar.select("as_of", F.trunc(following, "month").alias("sold")).select("as_of", F.explode(F.sequence(
        bought, "sold", F.expr("interval 1 month"))).alias("date"))
    prices = filled_prices(monthly, last)
    cost = prices.select("ticker", F.col("date").alias("bought"), F.col("price").alias("cost"))
    rows = (weights.withColumn("bought", bought).join(cost, ["ticker", "bought"])
            .join(F.broadcast(months), "as_of").join(prices, ["ticker", "date"]))
    worth = rows.groupBy("basket_id", "kind", "as_of", "date").agg(
        F.sum(F.col("weight") * F.col("price") / F.col("cost")).alias("worth"))
    before = F.lag("worth").over(Window.partitionBy("basket_id", "kind", "as_of").orderBy("date"))
    return (worth.withColumn("ret", F.col("worth") / before - 1).where(F.col("date") > bought)
            .select("basket_id", "kind", "date", "as_of", "ret").withColumn("value", growth(["basket_id", "kind"])))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

HELD_DECISIONS_CTE = "WITH " + ",".join(
    [CLEAN_BARS_CTE, PARSED_RATES_CTE, MONTHLY_BARS_CTE, SIGNALS_LATEST_CTE]) + """,
cash AS (
  SELECT sheet, date_trunc('month', date) AS month, arg_max(rate_pct, row_no) / 1200 AS cash
  FROM rates WHERE rate_pct IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
),
held AS (
  SELECT s.model, s.ticker, a.universe, h.date, s.prediction, h.price / m.price - 1 AS asset_ret, c.cash
  FROM signals_latest s
  JOIN (SELECT DISTINCT upper(trim(ticker)) AS ticker, universe, cash_series FROM assets) a ON a.ticker = s.ticker
  JOIN monthly_bars m ON m.ticker = s.ticker AND m.date = s.month
  JOIN monthly_bars h ON h.ticker = s.ticker AND h.date = s.month + INTERVAL 1 MONTH
  JOIN cash c ON c.sheet = a.cash_series AND c.month = s.month
)"""

SIGNAL_PORTFOLIOS_SQL = HELD_DECISIONS_CTE + """,
portfolios AS (
  SELECT model, universe, date, count(*) AS n_assets, count_if(prediction = 1) AS n_invested,
         avg(CASE WHEN prediction = 1 THEN asset_ret ELSE cash END) AS ret, avg(asset_ret) AS market_ret,
         avg(cash) AS cash_ret
  FROM held GROUP BY 1, 2, 3
)
SELECT *, product(1 + ret) OVER (PARTITION BY model, universe ORDER BY date) AS value FROM portfolios"""

TIMING_SKILL_SQL = HELD_DECISIONS_CTE + """,
counts AS (
  SELECT model, ticker, count(*) AS n, count(*) FILTER (asset_ret > cash) AS n_up,
         count(*) FILTER (prediction = 1) AS n_invested, count(*) FILTER (asset_ret > cash AND prediction = 1) AS hits
  FROM held GROUP BY 1, 2
),
terms AS (SELECT *, unnest(range(hits, least(n_up, n_invested) + 1)) AS k FROM counts),
tests AS (
  SELECT model, ticker, n, n_up, n_invested, hits, least(1, sum(exp(
    lgamma(n_up + 1) - lgamma(k + 1) - lgamma(n_up - k + 1)
    + lgamma(n - n_up + 1) - lgamma(n_invested - k + 1) - lgamma(n - n_up - n_invested + k + 1)
    - lgamma(n + 1) + lgamma(n_invested + 1) + lgamma(n - n_invested + 1)))) AS p_value
  FROM terms GROUP BY ALL
),
ranked AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS scaled FROM tests)
SELECT model, ticker, n, n_up, n_invested, hits, p_value,
       min(scaled) OVER (ORDER BY p_value RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q_value
FROM ranked"""

# The equally weighted portfolios only: the others depend on solved weights.
EQUAL_WEIGHT_SQL = BASKET_MOMENTS_SQL.rsplit("\n", 1)[0] + """,
spans AS (
  SELECT as_of, date_trunc('month', as_of) AS bought,
         date_trunc('month', coalesce(lead(as_of) OVER (ORDER BY as_of), DATE '2024-11-01')) AS sold
  FROM calendar
),
members AS (
  SELECT m.basket_id, m.as_of, s.bought, s.sold, len(m.assets) AS n, unnest(m.assets) AS ticker
  FROM moments m JOIN spans s ON m.as_of = s.as_of
),
months AS (
  SELECT *, unnest(generate_series(bought :: TIMESTAMP, sold :: TIMESTAMP, INTERVAL 1 MONTH)) :: DATE AS date FROM members
),
priced AS (
  SELECT h.basket_id, h.as_of, h.date, h.bought, sum(p.price / c.price / h.n) AS worth
  FROM months h
  ASOF JOIN monthly_bars p ON p.ticker = h.ticker AND p.date <= h.date
  ASOF JOIN monthly_bars c ON c.ticker = h.ticker AND c.date <= h.bought
  GROUP BY 1, 2, 3, 4
),
returns AS (
  SELECT *, worth / lag(worth) OVER (PARTITION BY basket_id, as_of ORDER BY date) - 1 AS ret FROM priced
)
SELECT basket_id, 'equal_weight' AS kind, date, as_of, ret,
       product(1 + ret) OVER (PARTITION BY basket_id ORDER BY date) AS value
FROM returns WHERE date > bought"""
