"""Build the feature table from the raw panel. Raw rows must be unique by date and ticker."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.factors import (
    LOOKBACK_PERIODS,
    RETURN_FACTORS,
    SIZE_FACTORS,
    lagged_return_column,
)
from factorloom.functions.scalars import all_not_null, day, month_index, in_dates
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.grouping import (
    TICKER_WINDOW_SPEC,
    aggregate,
    collect_distinct_dates,
    newest_rows,
)
from factorloom.operators.lookups import DATE_SPAN_DAYS_EXPR, materialize_lookup
from factorloom.operators.quantiles import exact_quantiles_with_agg
from factorloom.operators.standardize import with_zscores
from factorloom.operators.winsorize import (
    RETURN_COL,
    TAIL_PROBABILITIES,
    Bounds,
    compute_return_bounds,
)
from factorloom.schemas import FACTORS, FEATURE_TABLE, KEY, LABEL, LATEST_FACTORS

MEASURES = (*FACTORS, "target")
_LAG_PERIODS = range(1, LOOKBACK_PERIODS + 1)
_BUFFER_MONTHS = 2


def unscaled_features(raw: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Compute the targets and the seven unstandardized factors for every raw row.

    Windows are row-based per ticker, so a missing month lengthens the time span. ``target_raw`` is the
    next row's return and ``target`` is its clipped value. The windows share one shuffle and one sort.
    """
    bounds = bounds or compute_return_bounds(raw)
    lagged = raw.selectExpr(
        *KEY, *SIZE_FACTORS, RETURN_COL, f"{bounds.clip(RETURN_COL)} AS clipped"
    ).selectExpr(
        "*",
        f"lead({RETURN_COL}) OVER ({TICKER_WINDOW_SPEC}) AS target_raw",
        *(
            f"lag(clipped, {periods}) OVER ({TICKER_WINDOW_SPEC}) AS {lagged_return_column(periods)}"
            for periods in _LAG_PERIODS
        ),
    )
    return lagged.selectExpr(
        *KEY,
        "target_raw",
        f"{bounds.clip('target_raw')} AS target",
        "log_size",
        "turnover",
        *RETURN_FACTORS,
    )


def calendar_features(raw: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Compute the target and return factors for each ticker's last row per month, using calendar-month windows."""
    bounds = bounds or compute_return_bounds(raw)

    def clipped_return_expr(offset: str) -> str:
        return f"max(clipped) OVER (PARTITION BY ticker ORDER BY month_no RANGE BETWEEN {offset} AND {offset})"

    return (
        raw.selectExpr(
            *KEY,
            f"{month_index('trade_date')} AS month_no",
            f"{bounds.clip(RETURN_COL)} AS clipped",
        )
        .selectExpr(
            "*",
            "lead(month_no) OVER (PARTITION BY ticker ORDER BY month_no, trade_date) AS next_month_no",
        )
        .filter("next_month_no IS DISTINCT FROM month_no")
        .selectExpr(
            *KEY,
            f"{clipped_return_expr('1 FOLLOWING')} AS target",
            *(
                f"{clipped_return_expr(f'{periods} PRECEDING')} AS {lagged_return_column(periods)}"
                for periods in _LAG_PERIODS
            ),
        )
        .selectExpr(*KEY, "target", *RETURN_FACTORS)
    )


def compute_latest_factors(raw: DataFrame, bounds: Bounds) -> DataFrame:
    """Compute the seven factors for each ticker's latest row."""
    return newest_rows(unscaled_features(raw, bounds), "ticker", 1).selectExpr(
        *LATEST_FACTORS.names
    )


def select_model_ready(
    standardized: DataFrame, *, keep_unlabeled: bool = False
) -> DataFrame:
    """Select the feature table columns for rows that have a year of history and, by default, a label."""
    required_columns = ["mom_12m_z"] if keep_unlabeled else ["mom_12m_z", LABEL]
    return standardized.filter(all_not_null(required_columns)).selectExpr(
        *FEATURE_TABLE.names
    )


def engineer_features(
    raw: DataFrame, bounds: Bounds | None = None, *, keep_unlabeled: bool = False
) -> DataFrame:
    """Build the feature table from a raw panel.

    Rows are standardized before filtering, so tickers with a short history contribute to each date's mean.
    The latest date has no label yet and is excluded unless ``keep_unlabeled`` is set. Pass fixed
    ``bounds`` to keep historical features stable as new data arrives.
    """
    raw = nullify_non_finite(raw)
    max_date_count = None
    if bounds is None:
        tail_quantiles, max_date_count = exact_quantiles_with_agg(
            raw, RETURN_COL, TAIL_PROBABILITIES, DATE_SPAN_DAYS_EXPR
        )
        bounds = Bounds(*tail_quantiles)
    standardized = with_zscores(
        unscaled_features(raw, bounds), MEASURES, max_date_count
    )
    return select_model_ready(standardized, keep_unlabeled=keep_unlabeled)


def engineer_features_for_dates(
    raw: DataFrame, bounds: Bounds, dates: Sequence[date]
) -> DataFrame:
    """Compute the ``engineer_features`` rows for the given dates only. ``dates`` must not be empty."""
    unscaled = unscaled_features(
        _history_with_lookback(raw, min(dates), LOOKBACK_PERIODS), bounds
    )
    return select_model_ready(
        with_zscores(
            unscaled.filter(in_dates("trade_date", dates)), MEASURES, len(dates)
        )
    )


def find_affected_dates(raw: DataFrame, changed_keys: DataFrame) -> list[date]:
    """Return the dates whose features depend on the ``changed_keys`` of ``raw``.

    A row provides the target for its ticker's previous row and a lagged return for the next twelve.
    Standardization then propagates the change to every ticker on those dates.
    """
    first_changed_date = changed_keys.selectExpr("min(trade_date)").first()[0]
    if first_changed_date is None:
        return []
    dependency_window = f"OVER ({TICKER_WINDOW_SPEC} ROWS BETWEEN {LOOKBACK_PERIODS} PRECEDING AND 1 FOLLOWING)"
    return collect_distinct_dates(
        _history_with_lookback(raw, first_changed_date, 1)
        .join(changed_keys.selectExpr(*KEY, "true AS is_changed"), list(KEY), "left")
        .selectExpr(
            "trade_date", f"bool_or(is_changed) {dependency_window} AS is_reached"
        )
        .filter("is_reached")
    )


def _history_with_lookback(
    raw: DataFrame, start: date, lookback_rows: int
) -> DataFrame:
    """Return rows from ``start`` onward, plus at least ``lookback_rows`` prior rows per ticker where available.

    For most tickers the lookback falls within the preceding months. Older rows are included only for
    the few with long gaps or a short history, so most of the history is never shuffled.
    """
    is_recent = (
        f"trade_date >= add_months({day(start)}, -{lookback_rows + _BUFFER_MONTHS})"
    )
    recent = raw.filter(is_recent)
    ticker_counts = aggregate(
        recent,
        ["ticker"],
        f"count_if(trade_date < {day(start)}) AS earlier",
        "count(*) AS total",
    )
    short_lookback_tickers = materialize_lookup(
        ticker_counts.filter(f"earlier < {lookback_rows} AND earlier < total").select(
            "ticker"
        )
    )
    return recent.unionByName(
        raw.filter(f"NOT {is_recent}").join(
            short_lookback_tickers, "ticker", "left_semi"
        )
    )
