"""Hand-sized cases for warm-up, missing values, ties and the documented
quirks of the timing and allocation rules. Every input here is built by the
test itself."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import backtest as bt
from marketlens.operators import features as feat
from marketlens.operators import portfolio as pf
from marketlens.operators import screening as sc


def month(i: int) -> dt.date:
    return dt.date(2000 + (i // 12), i % 12 + 1, 1)


def monthly(spark, prices, ticker="AAA"):
    rows = [(ticker, month(i), float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "ticker string, date date, price double")


def test_seven_prices_give_first_rolling_value_on_row_seven(spark):
    prices = [100, 101, 99, 102, 104, 103, 105]
    out = feat.rolling_features(feat.monthly_returns(monthly(spark, prices))).orderBy("date").toPandas()
    assert out["ret_sum"].isna().tolist() == [True] * 6 + [False]
    rets = pd.Series(prices).pct_change().iloc[1:7]
    assert math.isclose(out["ret_sum"].iloc[6], rets.sum(), rel_tol=1e-12)
    assert math.isclose(out["volatility"].iloc[6], rets.std(ddof=1), rel_tol=1e-12)
    assert math.isclose(out["momentum"].iloc[6], rets.iloc[-1] - rets.mean(), rel_tol=1e-12)


def test_missing_month_uses_previous_existing_row(spark):
    rows = [("AAA", month(0), 100.0), ("AAA", month(2), 110.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, price double")
    out = feat.monthly_returns(df).orderBy("date").toPandas()
    assert math.isclose(out["ret"].iloc[1], 0.1, rel_tol=1e-12)
    assert math.isclose(out["log_ret"].iloc[1], math.log(1.1), rel_tol=1e-12)


def test_return_equal_to_cash_is_label_zero(spark):
    df = spark.createDataFrame([(0.05, 0.05), (0.051, 0.05)], "ret_sum double, rf_period double")
    out = feat._label(df).orderBy("ret_sum").toPandas()
    assert out["target"].tolist() == [0, 1]


def strategy_rows(spark, rows):
    schema = ("model string, ticker string, date date, prediction int, target int, ret_sum double, "
              "rf_period double, strategy_ret double")
    return spark.createDataFrame(rows, schema)


def test_always_cash_has_zero_sharpe_precision_recall_f1(spark):
    rows = [("Cash", "AAA", month(i), 0, t, 0.1 * t, 0.01, 0.01) for i, t in enumerate([1, 0, 1, 1])]
    df = strategy_rows(spark, rows)
    board = bt.model_leaderboard(df).first()
    assert board.sharpe_ratio == 0.0
    assert (board.precision, board.recall, board.f1_score) == (0.0, 0.0, 0.0)
    assert board.accuracy == 0.25


def test_single_row_sharpe_is_null(spark):
    df = strategy_rows(spark, [("M", "AAA", month(0), 1, 1, 0.1, 0.01, 0.1)])
    assert bt.strategy_sharpe(df).first().sharpe is None


def test_positional_pairing_drops_surplus_rates(spark):
    prices = monthly(spark, [1.0, 2.0, 3.0])
    assets = spark.createDataFrame([(" aaa ", "S")], "ticker string, cash_series string")
    rates = spark.createDataFrame(
        [("S", 10 + i, dt.date(1996, 1 + i, 28), float(i)) for i in range(5)] + [("S", 99, None, 9.0)],
        "sheet string, row_no long, date date, rate_pct double",
    )
    out = feat.positional_align(prices, assets, rates).orderBy("position").toPandas()
    assert out["position"].tolist() == [1, 2, 3]
    assert out["rate_pct"].tolist() == [0.0, 1.0, 2.0]


def test_thirteen_test_rows_keep_positions_0_6_12(spark):
    rows = [("AAA", month(200 + i)) for i in range(13)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    out = bt.interval_sample(df).orderBy("date").toPandas()
    assert out["position"].tolist() == [0, 6, 12]


def test_running_sum_skips_null_rows(spark):
    rows = [("M", "AAA", month(i), v) for i, v in enumerate([0.1, None, 0.2])]
    df = spark.createDataFrame(rows, "model string, ticker string, date date, strategy_log_ret double")
    out = bt.strategy_curves(df).orderBy("date").toPandas()
    assert out["cum_log_return"].iloc[0] == pytest.approx(0.1)
    assert pd.isna(out["cum_log_return"].iloc[1])
    assert out["cum_log_return"].iloc[2] == pytest.approx(0.3)


def test_constant_series_has_null_correlation(spark):
    rows = [("u", a, month(i), v, 0.0) for i in range(6) for a, v in (("A", 0.01), ("B", 0.01 * (i % 3)))]
    df = spark.createDataFrame(rows, "universe string, asset string, date date, log_ret double, rf_month double")
    top = spark.createDataFrame([("u", "A", 1, 1.0), ("u", "B", 2, 0.5)], "universe string, asset string, rank int, sharpe double")
    corr = {(r.asset_a, r.asset_b): r.corr for r in sc.correlations(df, top, ("universe",)).collect()}
    assert corr[("A", "B")] is None and corr[("A", "A")] is None
    assert corr[("B", "B")] == 1.0


def test_negative_sharpe_ranks_ahead_of_positive_scores(spark):
    scores = spark.createDataFrame(
        [("u", "A", 1, 1.5, 1.0), ("u", "B", 2, 1.5, -1.0), ("u", "C", 3, 1.2, None)],
        "universe string, asset string, rank int, abs_corr_sum double, sharpe double",
    )
    scored = scores.withColumn("score", F.when(F.col("sharpe") != 0, (F.col("abs_corr_sum") - 1) / F.col("sharpe")))
    order = [r.asset for r in sc.least_correlated(scored, ("universe",)).orderBy("keep_rank").collect()]
    assert order == ["B", "A", "C"]


def test_calendar_offsets_from_anchor_not_previous_date(spark):
    cal = pf.rebalance_calendar(spark, dt.date(2014, 10, 31), dt.date(2016, 1, 1)).orderBy("as_of").toPandas()
    assert cal["as_of"].tolist() == [dt.date(2014, 10, 31), dt.date(2015, 4, 30), dt.date(2015, 10, 31)]
    assert cal["sample_start"].iloc[0] == dt.date(2009, 10, 1)
    assert len(pf.rebalance_calendar(spark).collect()) == 21


def test_two_uncorrelated_equal_variance_assets_split_evenly(spark):
    moments = spark.createDataFrame(
        [(1, dt.date(2020, 1, 31), ["A", "B"], 60, [0.01, 0.02], [[0.004, 0.0], [0.0, 0.004]])],
        "basket_id long, as_of date, assets array<string>, n_obs long, mu array<double>, cov array<array<double>>",
    )
    frontier = pf.efficient_frontier(moments, points=101)
    best = pf.min_variance_portfolio(frontier).first()
    assert best.weights == pytest.approx([0.5, 0.5], abs=1e-9)
    assert best.point == 50


def test_random_split_is_exact_and_independent_of_partitioning(spark):
    rows = [("T%d" % (i % 3), month(i)) for i in range(61)]
    df = spark.createDataFrame(rows, "ticker string, date date")
    a = feat.random_split(df).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    b = feat.random_split(df.repartition(7).orderBy(F.rand(3))).toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    assert a.equals(b)
    counts = a.groupby("ticker")["split"].apply(lambda s: (s == "test").sum())
    sizes = a.groupby("ticker").size()
    assert all(counts[t] == math.ceil(0.2 * sizes[t]) for t in sizes.index)


def test_stratified_folds_follow_position_counts(spark):
    targets = [1, 1, 0, 1, 0, 0, 1, 1, 1, 0, 1]
    rows = [("AAA", month(i), t) for i, t in enumerate(targets)]
    folds = feat.stratified_folds(spark.createDataFrame(rows, "ticker string, date date, target int"))
    out = folds.orderBy("date").toPandas()
    n_a, n_b = targets.count(1), targets.count(0)
    seq = np.array([1] * n_a + [0] * n_b)
    for f in range(3):
        for cls in (0, 1):
            expected = int(((np.arange(len(seq)) % 3 == f) & (seq == cls)).sum())
            assert int(((out["fold"] == f) & (out["target"] == cls)).sum()) == expected
    ones = out[out.target == 1]["fold"].tolist()
    assert ones == sorted(ones)
