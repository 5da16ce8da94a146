"""Walk-forward model fitting. Each period is scored by a model trained only on earlier periods."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame

from factorloom.functions.scalars import day
from factorloom.models.ensemble import ENSEMBLE_SCORES, fit_ensemble
from factorloom.models.linear import (
    EMPTY_MOMENTS,
    TERMS,
    Moments,
    linear_score,
    compute_moments_by_period,
    fit_ridge,
)
from factorloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from factorloom.models.splits import filter_labelled, filter_scorable, split_at_date
from factorloom.models.trees import run_concurrently
from factorloom.operators.grouping import collect_distinct_dates
from factorloom.operators.lookups import broadcast_if_small, create_local_df
from factorloom.operators.signals import PREDICTION_COL, TOP_N, rank_signals
from factorloom.schemas import DATE, DOUBLE, KEY, LONG, SIGNALS, schema_of

Period = TypeVar("Period")

PENALTIES = (1, 10, 100, 1000, 10000)


def _expanding_moments(
    moments_by_period: Mapping[Period, Moments], periods: Iterable[Period]
) -> dict[Period, Moments]:
    """Return the cumulative moments of all earlier periods for each of ``periods``, omitting any with no history."""
    target_periods = set(periods)
    cumulative = EMPTY_MOMENTS
    prior_moments = {}
    for period in sorted(target_periods | set(moments_by_period)):
        if cumulative.row_count and period in target_periods:
            prior_moments[period] = cumulative
        cumulative += moments_by_period.get(period, EMPTY_MOMENTS)
    return prior_moments


def ridge_walk_forward(
    features: DataFrame,
    penalty: float = DEFAULT_SETTINGS.ridge_penalty,
    top_n: int = TOP_N,
) -> DataFrame:
    """Return signals for each date from a ridge model trained on all earlier dates, with its ``training_rows``."""
    scorable_df = filter_scorable(features)
    history = _expanding_moments(
        compute_moments_by_period(filter_labelled(features), "trade_date"),
        collect_distinct_dates(scorable_df),
    )
    weight_cols = [f"{term}_weight" for term in TERMS]
    coefficients_df = create_local_df(
        features.sparkSession,
        [
            (trade_date, moments.row_count, *fit_ridge(moments, penalty).coefficients)
            for trade_date, moments in history.items()
        ],
        schema_of(
            trade_date=DATE, training_rows=LONG, **dict.fromkeys(weight_cols, DOUBLE)
        ),
    )
    models_df = broadcast_if_small(coefficients_df, len(history))
    scored_df = scorable_df.join(models_df, "trade_date").selectExpr(
        *KEY, f"{linear_score(weight_cols)} AS {PREDICTION_COL}"
    )
    signals_df = rank_signals(scored_df, top_n=top_n, sized_by=features)
    return signals_df.join(models_df, "trade_date").selectExpr(
        *SIGNALS.names, "training_rows"
    )


def monthly_regressions(
    features: DataFrame, penalty: float = DEFAULT_SETTINGS.ridge_penalty
) -> DataFrame:
    """Fit a cross-sectional ridge model for each date and return its coefficients."""
    coefficient_rows = [
        (trade_date, term, coefficient, moments.row_count)
        for trade_date, moments in compute_moments_by_period(
            filter_labelled(features), "trade_date"
        ).items()
        for term, coefficient in fit_ridge(moments, penalty).terms()
    ]
    return create_local_df(
        features.sparkSession,
        coefficient_rows,
        "trade_date DATE, term STRING, coefficient DOUBLE, row_count BIGINT",
    )


def ridge_penalty_search(
    features: DataFrame, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Return the pooled validation MSE for each penalty, predicting each year from all earlier years."""
    by_year = compute_moments_by_period(filter_labelled(features), "year(trade_date)")
    history = _expanding_moments(by_year, by_year)
    row_count = sum(by_year[year].row_count for year in history)

    def compute_pooled_mse(penalty: int) -> float:
        yearly_sse = (
            by_year[year].squared_error(fit_ridge(moments, penalty).coefficients)
            for year, moments in history.items()
        )
        return sum(yearly_sse) / row_count

    errors = {
        penalty: compute_pooled_mse(penalty)
        for penalty in sorted(penalties)
        if row_count
    }
    return create_local_df(
        features.sparkSession,
        [
            (penalty, row_count, error, penalty == min(errors, key=errors.get))
            for penalty, error in errors.items()
        ],
        "penalty INT, validation_rows BIGINT, validation_mse DOUBLE, is_best BOOLEAN",
    )


def ensemble_walk_forward(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each year with an ensemble trained on all earlier years, returning the three scores and their mean."""
    spark = features.sparkSession
    scorable_df = filter_scorable(features)

    def score_year(year_start: date) -> DataFrame | None:
        training_df, _ = split_at_date(features, year_start)
        ensemble = fit_ensemble(training_df, settings)
        if ensemble is None:
            return None
        year_df = scorable_df.filter(
            f"trade_date BETWEEN {day(year_start)} AND {day(year_start.replace(month=12, day=31))}"
        )
        return ensemble.score(year_df).selectExpr(*ENSEMBLE_SCORES.names)

    year_starts = collect_distinct_dates(scorable_df, "trunc(trade_date, 'year')")
    # Halve the thread count because each year fits two tree models concurrently.
    scored_dfs = run_concurrently(
        spark, score_year, year_starts, threads=max(1, settings.parallel_fits // 2)
    )
    empty_df = create_local_df(spark, [], ENSEMBLE_SCORES)
    return reduce(
        DataFrame.unionByName, (df for df in scored_dfs if df is not None), empty_df
    )
