"""Every query with a SQL statement of its result is compared with DuckDB
running that SQL over the same tables."""

import os

import pytest

from marketlens.operators import backtest as bt
from marketlens.operators import features as feat
from marketlens.operators import knn
from marketlens.operators import portfolio as pf
from marketlens.operators import screening as sc
from marketlens.operators import performance as perf
from marketlens.plans import allocation, backtest, features, ingest, models, performance, screening
from marketlens.sources import bars, master, panel, rates, signals
from support import compare_with_sql

CASES = [
    (ingest.bars_ingest_validate, bars.CLEAN_BARS_SQL, ["ticker", "ts"]),
    (ingest.monthly_price_bars, feat.MONTHLY_PRICE_BARS_SQL, ["ticker", "date"]),
    (ingest.rate_sheet_ingest, rates.RATE_SHEET_INGEST_SQL, ["row_no"]),
    (ingest.cash_log_scaled, rates.CASH_LOG_SCALED_SQL, ["row_no"]),
    (ingest.cash_rolling_log, rates.CASH_ROLLING_LOG_SQL, ["row_no"]),
    (ingest.signals_latest, signals.SIGNALS_LATEST_SQL, ["model", "ticker", "month"]),
    (ingest.monthly_decisions, signals.MONTHLY_DECISIONS_SQL, ["model", "ticker", "month"]),
    (ingest.basket_members, master.BASKET_MEMBERS_SQL, ["basket_id", "ticker"]),
    (ingest.panel_unpivot, panel.PANEL_UNPIVOT_SQL, ["date", "asset"]),
    (features.monthly_returns, feat.MONTHLY_RETURNS_SQL, ["ticker", "date"]),
    (features.rolling_features, feat.ROLLING_FEATURES_SQL, ["ticker", "date"]),
    (features.positional_align, feat.POSITIONAL_ALIGN_SQL, ["ticker", "date"]),
    (features.labelled_features, feat.LABELLED_FEATURES_SQL, ["ticker", "date"]),
    (features.labelled_features_chrono, feat.LABELLED_FEATURES_CHRONO_SQL, ["ticker", "date"]),
    (features.labelled_features_recent, feat.LABELLED_FEATURES_RECENT_SQL, ["ticker", "date"]),
    (features.labelled_features_by_month, feat.LABELLED_FEATURES_BY_MONTH_SQL, ["ticker", "date"]),
    (features.labelled_features_forward, feat.LABELLED_FEATURES_FORWARD_SQL, ["ticker", "date"]),
    (features.chronological_split, feat.CHRONOLOGICAL_SPLIT_SQL, ["ticker", "date"]),
    (features.stratified_folds, feat.STRATIFIED_FOLDS_SQL, ["ticker", "date"]),
    (backtest.strategy_returns, bt.STRATEGY_RETURNS_SQL, ["model", "ticker", "date"]),
    (backtest.strategy_curves, bt.STRATEGY_CURVES_SQL, ["model", "ticker", "date"]),
    (backtest.benchmark_curves, bt.BENCHMARK_CURVES_SQL, ["strategy", "ticker", "date"]),
    (backtest.interval_sample, bt.INTERVAL_SAMPLE_SQL, ["ticker", "date"]),
    (backtest.strategy_sharpe, bt.STRATEGY_SHARPE_SQL, ["model", "ticker"]),
    (backtest.classification_metrics, bt.CLASSIFICATION_METRICS_SQL, ["model"]),
    (backtest.model_leaderboard, bt.MODEL_LEADERBOARD_SQL, ["model", "ticker"]),
    (backtest.top_models, bt.TOP_MODELS_SQL, ["ticker", "rank"]),
    (backtest.prediction_pivot, bt.PREDICTION_PIVOT_SQL, ["ticker", "date"]),
    (backtest.prediction_export, bt.PREDICTION_EXPORT_SQL, ["ticker", "date"]),
    (backtest.timing_backtest_from_signals, bt.MODEL_LEADERBOARD_SQL, ["model", "ticker"]),
    (allocation.rebalance_calendar, pf.REBALANCE_CALENDAR_SQL, ["as_of"]),
    (allocation.rate_asof, pf.RATE_ASOF_SQL, ["as_of"]),
    (screening.panel_excess_returns, sc.PANEL_EXCESS_RETURNS_SQL, ["asset", "date"]),
    (screening.panel_asset_moments, sc.PANEL_ASSET_MOMENTS_SQL, ["asset"]),
    (screening.panel_annualised_sharpe, sc.PANEL_ANNUALISED_SHARPE_SQL, ["asset"]),
    (screening.top_sharpe_assets, sc.TOP_SHARPE_ASSETS_SQL, ["rank"]),
    (screening.correlation_matrix, sc.CORRELATION_MATRIX_SQL, ["asset_a", "asset_b"]),
    (screening.diversification_score, sc.DIVERSIFICATION_SCORE_SQL, ["asset"]),
    (screening.least_correlated, sc.LEAST_CORRELATED_SQL, ["rank"]),
    (screening.asset_screen, sc.ASSET_SCREEN_SQL, ["asset"]),
    (screening.universe_screen, sc.UNIVERSE_SCREEN_SQL, ["universe", "ticker"]),
    (performance.signal_portfolio_backtest, perf.SIGNAL_PORTFOLIOS_SQL, ["model", "universe", "date"]),
    (performance.timing_skill_test, perf.TIMING_SKILL_SQL, ["model", "ticker"]),
    (models.knn_classify, knn.KNN_CLASSIFY_SQL, ["ticker", "date"]),
]

# Basket windows need assets with long common histories, which the larger
# scale has; their reference SQL is checked there.
BASKET_CASES = [
    (allocation.complete_dates, pf.COMPLETE_DATES_SQL, ["basket_id", "date"]),
    (allocation.lookback_sample, pf.LOOKBACK_SAMPLE_SQL, ["basket_id", "as_of", "date"]),
    (allocation.basket_moments, pf.BASKET_MOMENTS_SQL, ["basket_id", "as_of"]),
    (allocation.covariance_matrix, pf.COVARIANCE_MATRIX_SQL, ["basket_id", "as_of", "asset_a", "asset_b"]),
    (allocation.target_returns, pf.TARGET_RETURNS_SQL, ["basket_id", "as_of", "point"]),
    (allocation.corner_portfolios, pf.CORNER_PORTFOLIOS_SQL, ["basket_id", "as_of", "portfolio_id"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql, keys):
    assert compare_with_sql(query(spark, sf001), sql, sf001, keys) == []


ODD = [CASES[i] for i in (0, 1, 2, 5, 7, 12, 19, 25, 41)]


@pytest.mark.parametrize("query,sql,keys", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql, keys):
    assert compare_with_sql(query(spark, odd), sql, odd, keys) == []


@pytest.mark.parametrize("query,sql,keys", BASKET_CASES, ids=[c[0].__name__ for c in BASKET_CASES])
def test_basket_windows_match_reference_sql(spark, query, sql, keys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert compare_with_sql(query(spark, root), sql, root, keys) == []


def test_equal_weight_portfolios_match_reference_sql(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held = performance.allocation_backtest(spark, root)
    assert {r.kind for r in held.select("kind").distinct().collect()} == {"equal_weight", "min_variance", "max_sharpe"}
    equal = held.where("kind = 'equal_weight'")
    assert compare_with_sql(equal, perf.EQUAL_WEIGHT_SQL, root, ["basket_id", "date"]) == []
