"""Queries for signal generation from logged scores, backtesting and factor analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import backtest, factor_analysis, signals
from factorloom.plans.monthly import refresh_serving_table
from factorloom.queries.sandbox import Sandbox
from factorloom.schemas import SERVED_SIGNALS
from factorloom.sources.feeds import read_feed


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score history rows that have all three model scores, with their mean added."""
    return signals.with_ensemble_mean(read_feed(spark, data_dir, "score_history"))


def ensemble_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by mean score within each month of the score history and assign signal labels."""
    return signals.rank_signals(ensemble_mean(spark, data_dir))


def top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten signals for each month of the score history."""
    return signals.get_top_signals(ensemble_mean(spark, data_dir))


def signal_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the serving table: each tracked symbol's latest signal and whether it is still current."""
    serving_table = Sandbox(spark, data_dir).table(
        "served_signals", SERVED_SIGNALS, None
    )
    refresh_serving_table(
        ensemble_ranking(spark, data_dir),
        read_feed(spark, data_dir, "tracked_symbols"),
        serving_table,
    )
    return serving_table.read().selectExpr(
        "symbol", "ticker", "* EXCEPT (symbol, ticker)"
    )


def momentum_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 12-month momentum signals, the baseline for evaluating the models."""
    return signals.compute_momentum_signals(
        read_feed(spark, data_dir, "raw_market_data")
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's BUY portfolio and report its return, cumulative wealth and drawdown."""
    return backtest.backtest(
        ensemble_mean(spark, data_dir), read_feed(spark, data_dir, "raw_market_data")
    )


def signal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that enter, stay in or leave the BUY portfolio at each rebalance."""
    return backtest.signal_turnover(ensemble_mean(spark, data_dir))


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forward returns of BUY and HOLD signals at horizons of 1 to 12 periods."""
    return backtest.signal_decay(
        ensemble_mean(spark, data_dir), read_feed(spark, data_dir, "raw_market_data")
    )


def model_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly rank information coefficient (IC) against forward returns."""
    return backtest.model_rank_ic(
        ensemble_mean(spark, data_dir), read_feed(spark, data_dir, "raw_market_data")
    )


def factor_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and t-statistic of each feature's rank IC against next month's returns."""
    return factor_analysis.factor_rank_ic(read_feed(spark, data_dir, "stored_features"))


def factor_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-month return for each date, feature and decile."""
    return factor_analysis.factor_decile_returns(
        read_feed(spark, data_dir, "stored_features")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled pairwise correlations among the features and the label."""
    return factor_analysis.feature_correlations(
        read_feed(spark, data_dir, "stored_features")
    )
