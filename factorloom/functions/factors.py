"""Definitions of the seven factors, covering size, liquidity, reversal, momentum and volatility."""

from __future__ import annotations

from factorloom.functions.scalars import finite_or_null, row_stddev, row_sum

# Longest lookback window of any factor, in periods.
LOOKBACK_PERIODS = 12

TRADED_VALUE = f"nullif({finite_or_null('generic * volume')}, 0D)"

# Spark's ln returns null for non-positive values.
SIZE_FACTORS = (f"ln({TRADED_VALUE}) AS log_size", "volume AS turnover")


def lagged_return_column(lag: int) -> str:
    """Return the name of the column that holds the clipped return from ``lag`` periods ago."""
    return f"return_{lag}_ago"


def _lagged_return_columns(max_lag: int, min_lag: int) -> list[str]:
    return [lagged_return_column(lag) for lag in range(max_lag, min_lag - 1, -1)]


# Momentum skips the latest period, which reversal covers. A null return propagates to every factor that uses it.
RETURN_FACTORS = (
    f"{lagged_return_column(1)} AS rev_1m",
    f"{row_sum(_lagged_return_columns(6, 2))} AS mom_6m",
    f"{row_sum(_lagged_return_columns(12, 2))} AS mom_12m",
    f"{row_stddev(_lagged_return_columns(3, 1))} AS vol_3m",
    f"{row_stddev(_lagged_return_columns(6, 1))} AS vol_6m",
)
