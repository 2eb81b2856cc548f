"""Model jobs: nearest neighbours per asset, and the tuned models that learn from the
pooled training rows of every asset."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import backtest as bt
from marketlens.operators import features as feat
from marketlens.operators import knn
from marketlens.operators import models as mdl
from marketlens.operators import tuning
from marketlens.plans.backtest import run_backtest
from marketlens.plans.features import labelled_features, labelled_features_chrono, labelled_features_recent, labelled_frame
from marketlens.session import run_folder
from marketlens.sources import signals as sig
from marketlens.sources import store
from marketlens.sources.tables import Tables

MARKET_INDEX = "^ALLX"
CHRONO_TRAIN_END = dt.date(2014, 11, 30)
CHRONO_TEST_START = dt.date(2014, 12, 1)


def knn_classify(spark: SparkSession, root: str) -> DataFrame:
    return knn.knn_classify(labelled_frame(spark, root), feat.TRAIN_END)


def knn_grid_search(spark: SparkSession, root: str) -> DataFrame:
    train = labelled_frame(spark, root).filter(F.col("date") <= F.lit(feat.TRAIN_END))
    return knn.knn_grid_search(feat.stratified_folds(train))


def _training(labelled: DataFrame, train_end: dt.date = feat.TRAIN_END, **options) -> tuning.Training:
    return tuning.training_rows(labelled.filter(F.col("date") <= F.lit(train_end)), **options)


def _model_signals(spark: SparkSession, root: str, model: str, grid: list[dict] | None = None) -> DataFrame:
    """Decisions of the best candidate of ``model`` on every test row."""
    labelled = labelled_features(spark, root)
    return tuning.signals(bt.test_rows(labelled), model, [tuning.tuned_model(spark, _training(labelled), model, grid)])


def random_forest_signals(spark: SparkSession, root: str) -> DataFrame:
    return _model_signals(spark, root, "Random Forest").drop("margin")


def gradient_boosting_signals(spark: SparkSession, root: str) -> DataFrame:
    return _model_signals(spark, root, "Gradient Boosting").drop("margin")


def logistic_regression_signals(spark: SparkSession, root: str) -> DataFrame:
    return _model_signals(spark, root, "Logistic Regression").drop("margin")


def neural_network_signals(spark: SparkSession, root: str) -> DataFrame:
    return _model_signals(spark, root, "Neural Network").drop("margin")


def linear_svm_signals(spark: SparkSession, root: str) -> DataFrame:
    """Decisions of the best support-vector candidate with a linear kernel."""
    linear = [params for params in mdl.GRIDS["SVM"] if params["kernel"] == "linear"]
    return _model_signals(spark, root, "SVM", linear).drop("probability")


def kernel_svm_signals(spark: SparkSession, root: str) -> DataFrame:
    """Decisions of the best support-vector candidate of all kernels."""
    return _model_signals(spark, root, "SVM").drop("probability")


def svm_probability(spark: SparkSession, root: str) -> DataFrame:
    """Margins of the best support-vector candidate, with probabilities calibrated on
    margins of training rows that the model had not seen."""
    return _model_signals(spark, root, "SVM").select("model", "ticker", "date", "margin", "probability")


def grid_search_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fold accuracies of all candidates of the six base models."""
    training = _training(labelled_features(spark, root))
    return reduce(DataFrame.union, [tuning.cross_validate(spark, training, model) for model in bt.BASE_MODELS])


def _stack(spark: SparkSession, training: tuning.Training, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions of the six tuned base models on ``test``, and of the stack of the three
    that earn the best Sharpe ratio there over all assets."""
    base = tuning.tuned_models(spark, training, bt.BASE_MODELS)
    decided = reduce(DataFrame.union, [tuning.signals(test, model, [base[model]]) for model in bt.BASE_MODELS])
    decided = store.write_and_read(decided, "base_model_signals")
    returns = bt.strategy_returns(decided.withColumnRenamed("date", "month"), test)
    sharpe = F.desc_nulls_last("sharpe")
    best = bt.strategy_sharpe(returns, by=("model",)).orderBy(sharpe, bt.model_order()).limit(3).collect()
    members = [base[r.model] for r in best]
    stack = bt.MODELS[-1]
    return decided, tuning.signals(test, stack, members, tuning.stacked_model(spark, training, members))


def stacking_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Decisions of the stacked model on every test row."""
    labelled = labelled_features(spark, root)
    return _stack(spark, _training(labelled), bt.test_rows(labelled))[1].drop("margin")


def _decisions(spark: SparkSession, training: tuning.Training, test: DataFrame) -> DataFrame:
    """Decisions of all seven models in the shape of the stored signals, as a table version."""
    base, stack = _stack(spark, training, test)
    columns = ["model", "ticker", F.col("date").alias("month"), "prediction", "probability"]
    return store.write_and_read(base.union(stack).select(*columns), "timing_predictions")


def tuned_model_signals(spark: SparkSession, root: str) -> DataFrame:
    """Decisions of all seven tuned models on every test row."""
    labelled = labelled_features(spark, root)
    return _decisions(spark, _training(labelled), bt.test_rows(labelled))


def market_timing_all_assets(spark: SparkSession, root: str) -> DataFrame:
    """Tune, stack and backtest the models of all assets; returns the leaderboard. Finished
    models are stored, so a job that was stopped goes on with the next one."""
    labelled = labelled_features(spark, root)
    decisions = _decisions(spark, _training(labelled), bt.test_rows(labelled))
    return run_backtest(decisions, bt.test_rows(labelled), run_folder(spark, "market_timing"))


def market_timing_main(spark: SparkSession, root: str) -> DataFrame:
    """As ``market_timing_all_assets``, for the market index alone."""
    index = store.write_and_read(labelled_frame(spark, root).where(F.col("ticker") == MARKET_INDEX), "labelled_index")
    decisions = _decisions(spark, _training(index), bt.test_rows(index))
    return run_backtest(decisions, bt.test_rows(index), run_folder(spark, "index_timing")).drop("ticker")


def market_timing_chrono(spark: SparkSession, root: str) -> DataFrame:
    """The variant with log returns, log-scaled cash, a later cut-off, shorter network
    training and a stack of three folds. Writes the leaderboard and the cumulative plain
    returns, and returns the readable monthly decisions."""
    labelled = store.write_and_read(labelled_features_chrono(spark, root), "labelled_features_chrono", sort_by=["ticker", "date"])
    test = bt.test_rows(labelled, CHRONO_TEST_START)
    decisions = _decisions(spark, _training(labelled, CHRONO_TRAIN_END, stack_folds=3, network_passes=1000), test)
    out = run_folder(spark, "chrono_timing")
    run_backtest(decisions, test, out)
    returns = spark.read.parquet(os.path.join(out, "strategy_returns"))
    bt.strategy_curves(returns, "strategy_ret").write.parquet(os.path.join(out, "plain_curves"))
    return spark.read.parquet(os.path.join(out, "monthly_decisions"))


def market_timing_random_split(spark: SparkSession, root: str) -> DataFrame:
    """The variant on the short history with rolling cash returns and a shuffled split.
    Accuracy, precision, recall and F1 come from the held-out rows; the Sharpe ratio and
    the written curves, as in the original job, from all rows, training rows included."""
    labelled = store.write_and_read(labelled_features_recent(spark, root), "labelled_features_recent", sort_by=["ticker", "date"])
    split = feat.random_split(labelled)
    train, held = (labelled.join(split.where(F.col("split") == part), ["ticker", "date"], "left_semi") for part in ("train", "test"))
    decisions = _decisions(spark, tuning.training_rows(train, stack_folds=3, network_passes=1000), labelled)
    everywhere = run_backtest(decisions, labelled, run_folder(spark, "random_split_timing"))
    board = bt.model_leaderboard(bt.strategy_returns(decisions, held)).drop("sharpe_ratio")
    return board.join(everywhere.select("model", "ticker", "sharpe_ratio"), ["model", "ticker"])


def svm_probability_from_signals(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probabilities of stored out-of-fold SVM margins, calibrated on the
    training months that have a label."""
    latest = store.write_and_read(sig.margins_latest(Tables(spark, root).svm_margins), "svm_margins_latest")
    train = latest.filter(F.col("date") <= F.lit(feat.TRAIN_END)).join(
        labelled_frame(spark, root).select("ticker", "date", "target"), ["ticker", "date"])
    sigmoid = mdl.platt_scaling(store.write_and_read(train.select("margin", "target"), "svm_calibration"))
    return mdl.with_platt_probability(latest.select(F.lit("SVM").alias("model"), "ticker", "date", "margin"), sigmoid)
