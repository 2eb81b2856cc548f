"""Plan checks: filters reach the scan, no window or join collapses a large
table into one partition, and only bounded tables are broadcast."""

import datetime as dt

import numpy as np
import pytest

from marketlens.operators import portfolio as pf
from marketlens.plans import backtest, features, ingest, models, screening


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_time_bounds_are_pushed_into_the_scan(spark, sf001):
    text = plan_text(ingest.monthly_bars_frame(spark, sf001))
    assert "GreaterThanOrEqual(ts," in text and "LessThan(ts," in text


def test_monthly_bars_read_five_columns_and_shuffle_once(spark, sf001):
    text = plan_text(ingest.monthly_bars_frame(spark, sf001)).split("Initial Plan")[-1]
    schema = text[text.index("ReadSchema: struct<"):].split(">")[0]
    assert sorted(c.split(":")[0] for c in schema.removeprefix("ReadSchema: struct<").split(",")) == [
        "adj_close", "batch_id", "received_at", "ticker", "ts"]
    assert text.count("Exchange") == 1 and text.count("Sort [") == 1 and "SortAggregate" not in text


@pytest.mark.parametrize("job", [
    features.labelled_frame, backtest.strategy_returns_frame, backtest.prediction_pivot,
    screening.universe_screen, models.knn_classify, features.stratified_folds,
])
def test_no_single_partition_exchange_or_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text


def test_rates_are_broadcast_into_the_labelled_join(spark, sf001):
    text = plan_text(features.labelled_frame(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_moments_shuffle_months_not_pairs(spark):
    """Partial sums of member pairs from many tasks would outweigh the months they come from."""
    rng = np.random.default_rng(5)
    rets = rng.normal(size=(24, 3))
    rows = [(b, dt.date(2020, 1, 31), dt.date(2018 + m // 12, m % 12 + 1, 1), ["A", "B", "C"], (rets[m] * b).tolist())
            for m in range(24) for b in (1, 2)]
    sample = spark.createDataFrame(
        rows, "basket_id long, as_of date, date date, tickers array<string>, log_rets array<double>").repartition(6)
    moments = pf.basket_moments(sample)
    text = plan_text(moments)
    above, _ = text.split("Generate explode", 1)
    assert "Exchange" not in above and "SortAggregate" not in text
    got = {r.basket_id: r for r in moments.collect()}
    assert sorted(got) == [1, 2]
    for b, r in got.items():
        assert (r.assets, r.n_obs) == (["A", "B", "C"], 24)
        assert np.allclose(r.mu, b * rets.mean(0)) and np.allclose(r.cov, b * b * np.cov(rets, rowvar=False))
