"""Brute-force reference implementations of the core computations, used to verify the Spark code."""

from __future__ import annotations

import math
import statistics

import numpy as np


def _finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def features(raw_rows: list[tuple], bounds=None) -> list[tuple]:
    """Compute the feature table from raw rows."""
    rows = sorted(
        (ticker, trade_date, _finite_or_none(price), volume, _finite_or_none(r))
        for trade_date, ticker, _, price, volume, _, r in raw_rows
    )
    low, high = (
        bounds
        or np.quantile(
            [row[4] for row in rows if row[4] is not None], [0.01, 0.99]
        ).tolist()
    )

    def get_window_returns(index: int, start: int, end: int) -> list[float] | None:
        window = [
            rows[i] for i in range(index + start, index + end + 1) if 0 <= i < len(rows)
        ]
        values = [
            row[4] for row in window if row[0] == rows[index][0] and row[4] is not None
        ]
        return values if len(values) == end - start + 1 else None

    def aggregate_winsorized(agg_func, values):
        return (
            None
            if values is None
            else agg_func([min(max(value, low), high) for value in values])
        )

    unscaled_rows = []
    for i, (ticker, trade_date, price, volume, _) in enumerate(rows):
        traded_value = None if price is None or volume is None else price * volume
        forward_returns = get_window_returns(i, 1, 1)
        unscaled_values = [
            math.log(traded_value) if traded_value and traded_value > 0 else None,
            volume,
            *(
                aggregate_winsorized(sum, get_window_returns(i, start, end))
                for start, end in ((-1, -1), (-6, -2), (-12, -2))
            ),
            *(
                aggregate_winsorized(statistics.stdev, get_window_returns(i, start, -1))
                for start in (-3, -6)
            ),
            aggregate_winsorized(sum, forward_returns),
        ]
        unscaled_rows.append(
            (
                trade_date,
                ticker,
                forward_returns and forward_returns[0],
                unscaled_values,
            )
        )

    def zscore(trade_date, position, value):
        cross_section = [
            row[3][position]
            for row in unscaled_rows
            if row[0] == trade_date and row[3][position] is not None
        ]
        if value is None or len(set(cross_section)) < 2:
            return None
        return (value - statistics.fmean(cross_section)) / statistics.stdev(
            cross_section
        )

    scaled_rows = [
        (*row[:3], *(zscore(row[0], *item) for item in enumerate(row[3])))
        for row in unscaled_rows
    ]
    return [row for row in scaled_rows if row[7] is not None and row[10] is not None]


def build_design_matrix(
    feature_rows: list[tuple], label_position: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with an intercept column, and the label vector for feature rows without nulls."""
    return np.array([[1.0, *row[3:10]] for row in feature_rows]), np.array(
        [row[label_position] for row in feature_rows]
    )


def fit_reference_ridge(feature_rows: list[tuple], penalty: float = 1.0) -> np.ndarray:
    """Fit ridge coefficients by least squares, augmenting the data with one row per penalized weight."""
    x, y = build_design_matrix(feature_rows)
    penalty_rows = math.sqrt(penalty) * np.eye(8)[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.append(y, np.zeros(7)), rcond=None
    )[0]


def rank_scored_rows(scored_rows: list[tuple]) -> list[tuple]:
    """Append the per-date rank and the BUY/HOLD signal to (date, ticker, score) rows."""
    ranks = [
        1 + sum(other[0] == row[0] and other[2] > row[2] for other in scored_rows)
        for row in scored_rows
    ]
    return [
        (*row, rank, "BUY" if rank <= 10 else "HOLD")
        for row, rank in zip(scored_rows, ranks)
    ]


def ridge_signals(feature_rows: list[tuple]) -> list[tuple]:
    """Compute the ridge signals for the latest date in the feature rows."""
    latest_date = max((row[0] for row in feature_rows), default=None)
    training_rows = [
        row for row in feature_rows if row[0] < latest_date and None not in row[3:]
    ]
    scoring_rows = [
        row for row in feature_rows if row[0] == latest_date and None not in row[3:10]
    ]
    if not training_rows:
        return []
    coefficients = fit_reference_ridge(training_rows)
    return rank_scored_rows(
        [(*row[:2], float(coefficients @ [1.0, *row[3:10]])) for row in scoring_rows]
    )
