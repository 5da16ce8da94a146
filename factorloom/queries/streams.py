"""Queries that replay a stored feed through a streaming job in arrival order and return the final table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom import schemas
from factorloom.functions.scalars import day
from factorloom.models.linear import compute_moments, fit_ridge
from factorloom.models.splits import split_at_date
from factorloom.operators.quotes import BAR_COLUMNS
from factorloom.operators.winsorize import compute_return_bounds
from factorloom.plans.model_store import save_model
from factorloom.queries.sandbox import HOLDOUT_START, Sandbox
from factorloom.sources.feeds import read_feed, read_raw_feed
from factorloom.streaming.deliveries import (
    ingest_deliveries,
    refresh_signals,
    upsert_deliveries,
)
from factorloom.streaming.features import maintain_newest_factors, score_features
from factorloom.streaming.inbox import replay_archive
from factorloom.streaming.prices import maintain_latest_returns, maintain_monthly_bars


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deliveries into the history and return the appended rows with their delivery dates."""
    sandbox = Sandbox(spark, data_dir)
    raw_table = sandbox.raw_copy(schemas.RAW_BY_RUN)
    quarantine = sandbox.quarantine()
    start_version = raw_table.version()
    deliveries = read_raw_feed(spark, data_dir, "raw_deliveries")
    replay_archive(
        deliveries,
        "run_date",
        sandbox.folder,
        lambda inbox: ingest_deliveries(inbox, raw_table, quarantine),
    )
    return raw_table.written_since(start_version)


def stream_raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed new and corrected rows into the history and return it with each row's source record ID."""
    sandbox = Sandbox(spark, data_dir)
    raw_table = sandbox.raw_copy(schemas.RAW_BY_RECORD)
    quarantine = sandbox.quarantine()
    deliveries = read_raw_feed(spark, data_dir, "raw_deliveries")
    replay_archive(
        deliveries,
        "run_date",
        sandbox.folder,
        lambda inbox: upsert_deliveries(inbox, raw_table, quarantine),
    )
    return raw_table.read().drop("run_date")


def stream_signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ridge signals as deliveries arrive, tagging each signal with the delivery that triggered it."""
    sandbox = Sandbox(spark, data_dir)
    signals_table = sandbox.table("investment_signals", schemas.SIGNALS_BY_RUN)
    features_table = sandbox.table("engineered_features", schemas.FEATURE_TABLE)
    tables = (sandbox.raw_copy(), features_table, signals_table, sandbox.quarantine())
    deliveries = read_raw_feed(spark, data_dir, "raw_deliveries")
    replay_archive(
        deliveries,
        "run_date",
        sandbox.folder,
        lambda inbox: refresh_signals(inbox, *tables),
    )
    return signals_table.read()


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly bars as trades are published."""
    sandbox = Sandbox(spark, data_dir)
    bars = sandbox.table("monthly_bars", schemas.MERGEABLE_BARS)
    seen_quotes = sandbox.table("seen_quotes", schemas.SEEN_QUOTES)
    quotes = read_raw_feed(spark, data_dir, "quotes")
    replay_archive(
        quotes,
        "CAST(published_at AS DATE)",
        sandbox.folder,
        lambda inbox: maintain_monthly_bars(inbox, bars, seen_quotes),
    )
    return bars.read().selectExpr(*BAR_COLUMNS)


def stream_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each tracked symbol's latest return as downloads arrive."""
    sandbox = Sandbox(spark, data_dir)
    recent_bars = sandbox.table("recent_bars", schemas.RECENT_BARS, None)
    latest_returns = sandbox.table("latest_returns", schemas.LATEST_RETURNS, None)
    downloads = read_raw_feed(spark, data_dir, "bar_downloads")
    universe = read_feed(spark, data_dir, "tracked_symbols")
    replay_archive(
        downloads,
        "run_date",
        sandbox.folder,
        lambda inbox: maintain_latest_returns(
            inbox, universe, recent_bars, latest_returns
        ),
    )
    return latest_returns.read()


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's latest unscaled factors as raw rows arrive."""
    sandbox = Sandbox(spark, data_dir)
    recent_rows = sandbox.table("recent_rows", schemas.RAW, None)
    factors = sandbox.table("newest_factors", schemas.LATEST_FACTORS, None)
    bounds = compute_return_bounds(read_feed(spark, data_dir, "raw_market_data"))
    history = read_raw_feed(spark, data_dir, "raw_market_data")
    replay_archive(
        history,
        "trade_date",
        sandbox.folder,
        lambda inbox: maintain_newest_factors(inbox, bounds, recent_rows, factors),
    )
    return factors.read()


def stream_scoring(
    spark: SparkSession, data_dir: str, stream_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit a ridge model on feature rows before ``stream_start``, then score the remaining rows as a stream."""
    sandbox = Sandbox(spark, data_dir)
    signals_table = sandbox.table("scores", schemas.SIGNALS)
    model_table = sandbox.table("ridge_model", schemas.COEFFICIENTS, None)
    train_df, _ = split_at_date(
        read_feed(spark, data_dir, "stored_features"), stream_start
    )
    model = fit_ridge(compute_moments(train_df))
    if model is not None:
        save_model(spark, model, model_table)
        scoring_df = read_raw_feed(spark, data_dir, "stored_features").filter(
            f"trade_date >= {day(stream_start)}"
        )
        replay_archive(
            scoring_df,
            "trade_date",
            sandbox.folder,
            lambda inbox: score_features(inbox, model_table, signals_table),
        )
    return signals_table.read()
