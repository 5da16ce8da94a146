"""Builders for small test datasets. All symbols, identifiers and prices are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from factorloom import schemas
from factorloom.models.settings import ModelSettings
from factorloom.operators.lookups import create_local_df

NAN, INF = float("nan"), float("inf")

# For integration tests, where model quality doesn't matter.
SMALL_ENSEMBLE_SETTINGS = ModelSettings(forest_trees=3, boosted_trees=3)


def month(month_number: int, day: int = 1) -> date:
    """Return a date in the given month, where month 1 is January 2020."""
    return date(2020 + (month_number - 1) // 12, (month_number - 1) % 12 + 1, day)


def make_raw_row(
    trade_date: date | None,
    ticker: str | None,
    value: float | None = 0.0,
    price=10.0,
    volume=100,
) -> tuple:
    return trade_date, ticker, "Ordinary Shares", price, volume, value, value


def make_raw_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, schemas.RAW)


def make_delivery_record(record_id: int, run_date: date, *args, **kwargs) -> tuple:
    return record_id, run_date, *make_raw_row(*args, **kwargs)


def make_delivery_df(spark: SparkSession, records) -> DataFrame:
    return create_local_df(spark, records, schemas.DELIVERIES)


def make_bar(symbol: str | None, close: float | None, **overrides) -> dict:
    prices = {
        "open_price": 1.0,
        "high_price": 1.0,
        "low_price": 1.0,
        "close_price": close,
        "adj_close": close,
    }
    return {"symbol": symbol, **prices, "volume": 100, **overrides}


def make_quote(
    quote_id: int,
    symbol,
    quoted_at: str | None,
    price,
    volume=1,
    published_at: str | None = None,
) -> tuple:
    quoted_ts = quoted_at and datetime.fromisoformat(quoted_at)
    return (
        quote_id,
        symbol,
        quoted_ts,
        price,
        price,
        volume,
        datetime.fromisoformat(published_at or quoted_at),
    )


def make_random_history(
    tickers: int = 12, months: int = 24, seed: int = 1, *, flawed: bool = True
) -> list[tuple]:
    """Generate raw rows. ``flawed`` injects gaps, irregular dates, and missing, infinite, zero and outlier values."""
    rng = np.random.default_rng(seed)

    def maybe_corrupt(value, *anomalies):
        return (
            anomalies[rng.integers(len(anomalies))]
            if flawed and rng.random() < 0.03
            else value
        )

    return [
        make_raw_row(
            month(month_number, maybe_corrupt(1, 3)),
            f"T{ticker}",
            maybe_corrupt(rng.normal(0.01, 0.05), None, NAN, INF, 40.0),
            maybe_corrupt(rng.uniform(5, 500), None, 0.0, -3.0),
            maybe_corrupt(int(rng.integers(1, 10_000)), None, 0, -5),
        )
        for ticker in range(tickers)
        for month_number in range(1, months + 1)
        if maybe_corrupt(True, False)
    ]


def make_random_features(
    tickers: int = 40, months: int = 6, seed: int = 2, noise: float = 1.0
) -> list[tuple]:
    """Generate feature rows whose label is linear in the fifth feature plus a step function of the third."""
    rng = np.random.default_rng(seed)
    rows = []
    for month_number in range(1, months + 1):
        for ticker in range(tickers):
            x = rng.normal(size=len(schemas.FEATURES))
            label = 0.6 * x[4] - 0.4 * np.sign(x[2]) + noise * rng.normal()
            rows.append(
                (
                    month(month_number),
                    f"T{ticker}",
                    float(label / 10),
                    *x.tolist(),
                    float(label),
                )
            )
    return rows


def make_feature_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, schemas.FEATURE_TABLE)
