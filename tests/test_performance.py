"""Realised returns worked out by hand on prices that the tests make up."""

import datetime as dt
from math import comb

import pytest

from marketlens.operators import performance as perf


def prices(spark, **by_ticker):
    rows = [(t, dt.date(2024, m, 1), float(p)) for t, months in by_ticker.items() for m, p in months.items()]
    return spark.createDataFrame(rows, "ticker string, date date, price double")


def test_decisions_are_held_through_the_next_month(spark):
    monthly = prices(spark, A={1: 100, 2: 110, 3: 99}, B={1: 50, 2: 60, 4: 70}, C={1: 10, 2: 20})
    assets = spark.createDataFrame([(" a", "x", "S"), ("B", "x", "S"), ("C", "x", "none")],
                                   "ticker string, universe string, cash_series string")
    rates = spark.createDataFrame(
        [("S", 1, dt.date(2024, 1, 31), 12.0), ("S", 2, dt.date(2024, 1, 5), 24.0), ("S", 3, dt.date(2024, 1, 9), None),
         ("S", 4, dt.date(2024, 2, 9), 12.0)], "sheet string, row_no long, date date, rate_pct double")
    decisions = spark.createDataFrame(
        [("m", t, dt.date(2024, m, 1), p) for t, m, p in [("A", 1, 1), ("B", 1, 0), ("C", 1, 1), ("A", 2, 1), ("B", 2, 1)]],
        "model string, ticker string, month date, prediction int")
    first, second = perf.signal_portfolios(decisions, monthly, assets, rates).orderBy("date").collect()
    assert (first.date, first.n_assets, first.n_invested) == (dt.date(2024, 2, 1), 2, 1)
    assert (first.ret, first.market_ret, first.cash_ret) == pytest.approx((0.06, 0.15, 0.02))
    assert (second.n_assets, second.ret, second.market_ret) == (1, pytest.approx(-0.1), second.ret)
    assert second.value == pytest.approx(1.06 * 0.9)


def test_portfolios_are_left_untouched_between_purchases(spark):
    monthly = prices(spark, A={1: 10, 2: 20, 4: 10}, B={1: 10, 2: 10, 3: 40, 4: 40})
    dates = [dt.date(2024, 1, 31), dt.date(2024, 3, 31)]
    calendar = spark.createDataFrame([(d,) for d in dates], "as_of date")
    weights = spark.createDataFrame(
        [(1, d, "k", t, 0.5) for d in dates for t in "AB"] + [(1, dates[1], "late", "B", 1.0)],
        "basket_id long, as_of date, kind string, ticker string, weight double")
    held = perf.held_portfolios(weights, monthly, calendar, last=dt.date(2024, 5, 1))
    got = {(r.kind, r.date.month): (r.as_of, r.ret, r.value) for r in held.collect()}
    assert sorted(got) == [("k", 2), ("k", 3), ("k", 4), ("k", 5), ("late", 4), ("late", 5)]
    assert got["k", 2] == (dates[0], pytest.approx(0.5), pytest.approx(1.5))
    assert got["k", 3] == (dates[0], pytest.approx(1.0), pytest.approx(3.0))  # A keeps its price of February
    assert got["k", 4] == (dates[1], pytest.approx(-0.25), pytest.approx(2.25))
    assert got["k", 5] == (dates[1], pytest.approx(0.0), pytest.approx(2.25))


def test_purchases_are_scaled_to_one(spark):
    day = dt.date(2024, 1, 31)
    history = spark.createDataFrame([(1, day, "max_sharpe", "A", 0.5), (1, day, "max_sharpe", "B", 0.3)],
                                    "basket_id long, as_of date, kind string, ticker string, weight double")
    moments = spark.createDataFrame([(1, day, ["A", "B"])], "basket_id long, as_of date, assets array<string>")
    got = {(r.kind, r.ticker): r.weight for r in perf.purchase_weights(history, moments).collect()}
    assert got == pytest.approx({("max_sharpe", "A"): 0.625, ("max_sharpe", "B"): 0.375,
                                 ("equal_weight", "A"): 0.5, ("equal_weight", "B"): 0.5})


def test_chance_of_hits_equals_counting(spark):
    cases = [(n, up, drawn, hits) for n in (1, 5, 12) for up in range(n + 1) for drawn in range(n + 1)
             for hits in range(max(0, up + drawn - n), min(up, drawn) + 1)] + [(340, 200, 150, 110)]
    rows = spark.createDataFrame(cases, "n long, up long, drawn long, hits long")
    for r in rows.withColumn("p", perf.chance_of_hits("n", "up", "drawn", "hits")).collect():
        ways = sum(comb(r.up, k) * comb(r.n - r.up, r.drawn - k) for k in range(r.hits, min(r.up, r.drawn) + 1))
        assert r.p == pytest.approx(ways / comb(r.n, r.drawn), rel=1e-10)


def test_false_discovery_rate_equals_its_definition(spark):
    ps = [0.0001, 0.0004, 0.0004, 0.02, 0.0201, 0.5, 0.5, 0.73, 1.0, 1.0]
    tests = spark.createDataFrame(list(enumerate(ps)), "test int, p_value double")
    rank = {p: sum(x <= p for x in ps) for p in ps}
    for r in perf.with_false_discovery_rate(tests).collect():
        assert r.q_value == pytest.approx(min(len(ps) * p / rank[p] for p in ps if p >= r.p_value))
        assert r.q_value >= r.p_value
    assert perf.with_false_discovery_rate(tests.limit(0)).collect() == []
