"""Backtest metrics that evaluate past predictions against realized returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.grouping import TICKER_WINDOW_SPEC, aggregate
from factorloom.operators.lookups import broadcast_if_small, get_date_span_days
from factorloom.operators.ranking import rank_correlation, with_average_ranks
from factorloom.operators.signals import (
    PREDICTION_COL,
    TOP_N,
    compute_buy_cutoffs,
    with_label,
)
from factorloom.operators.winsorize import RETURN_COL
from factorloom.schemas import KEY, MODEL_SCORES
from factorloom.session import materialize


def with_outcomes(
    predictions: DataFrame, raw: DataFrame, horizons: Sequence[int] = (1,)
) -> DataFrame:
    """Add ``outcome_<h>``, the forward return from the ticker's h-th raw row after the prediction date.

    Unions the predictions with the raw rows and applies ``lead`` per ticker, which takes one shuffle and
    avoids a range join against all later rows. NaN is a temporary sentinel for a raw row with a null return,
    because that row must still count as a period while other prediction rows are skipped.
    """
    returns_df = raw.selectExpr(
        *KEY, f"coalesce({RETURN_COL}, CAST('NaN' AS DOUBLE)) AS realized"
    )
    lead_window = (
        "IGNORE NULLS OVER (PARTITION BY ticker ORDER BY trade_date, realized IS NULL)"
    )
    return (
        predictions.unionByName(returns_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            *(
                f"nanvl(lead(realized, {h}) {lead_window}, NULL) AS outcome_{h}"
                for h in horizons
            ),
        )
        .filter("realized IS NULL")
        .drop("realized")
    )


def backtest(predictions: DataFrame, raw: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute the mean BUY and HOLD forward returns per date, plus the BUY portfolio's wealth index and drawdown."""
    labelled_df = with_label(predictions, top_n).selectExpr(
        *KEY, "signal_label = 'BUY' AS bought"
    )
    by_date_df = aggregate(
        with_outcomes(labelled_df, raw),
        ["trade_date"],
        "count_if(bought) AS buy_count",
        "avg(outcome_1) FILTER (WHERE bought) AS buy_return",
        "avg(outcome_1) FILTER (WHERE NOT bought) AS hold_return",
    )
    wealth = F.product(F.expr("1 + coalesce(buy_return, 0)")).over(
        Window.orderBy("trade_date")
    )
    return by_date_df.withColumn("wealth", wealth).selectExpr(
        "*",
        "wealth / greatest(1D, max(wealth) OVER (ORDER BY trade_date)) - 1 AS drawdown",
    )


def signal_turnover(predictions: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the tickers that enter, stay on or leave the BUY list on each date, with their streak length."""
    cutoffs_df = compute_buy_cutoffs(predictions, top_n).selectExpr(
        "*",
        "row_number() OVER (ORDER BY trade_date) AS date_no",
        "lead(trade_date) OVER (ORDER BY trade_date) AS next_date",
    )
    buys_df = (
        predictions.join(
            broadcast_if_small(cutoffs_df, get_date_span_days(predictions)),
            "trade_date",
        )
        .filter(f"{PREDICTION_COL} >= cutoff")
        .selectExpr(
            *KEY,
            "next_date",
            f"date_no - row_number() OVER ({TICKER_WINDOW_SPEC}) AS spell",
            f"lead(trade_date) OVER ({TICKER_WINDOW_SPEC}) AS next_bought",
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY ticker, spell ORDER BY trade_date) AS streak",
        )
    )
    movements_expr = """stack(2, trade_date, IF(streak = 1, 'enter', 'stay'),
                            IF(next_bought <=> next_date, NULL, next_date), 'leave') AS (moved_on, movement)"""
    return (
        buys_df.selectExpr(movements_expr, "ticker", "streak")
        .filter("moved_on IS NOT NULL")
        .selectExpr("moved_on AS trade_date", "ticker", "movement", "streak")
    )


def signal_decay(
    predictions: DataFrame, raw: DataFrame, periods: int = 12, top_n: int = TOP_N
) -> DataFrame:
    """Compute the mean forward return and share of positive returns per label, for horizons 1 to ``periods``."""
    horizons = range(1, periods + 1)
    outcomes_df = with_outcomes(
        with_label(predictions, top_n).selectExpr(*KEY, "signal_label"), raw, horizons
    )
    stack_args = ", ".join(f"{h}, outcome_{h}" for h in horizons)
    by_horizon_df = outcomes_df.selectExpr(
        "signal_label", f"stack({periods}, {stack_args}) AS (horizon, outcome)"
    )
    return aggregate(
        by_horizon_df.filter("outcome IS NOT NULL"),
        ["horizon", "signal_label"],
        "count(*) AS outcome_count",
        "avg(outcome) AS mean_return",
        "count_if(outcome > 0) / count(*) AS gain_share",
    )


def model_rank_ic(predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the rank IC (rank correlation with the forward return) per date for each model and the ensemble."""
    score_cols = {
        **{score_col.removesuffix("_score"): score_col for score_col in MODEL_SCORES},
        "ensemble": PREDICTION_COL,
    }
    stack_args = ", ".join(
        f"'{name}', {score_col}" for name, score_col in score_cols.items()
    )
    outcomes_df = materialize(
        with_outcomes(predictions, raw).filter("outcome_1 IS NOT NULL").drop("ticker")
    )
    # All four scores are evaluated on the same rows, so rank the outcomes only once.
    ranked_df = materialize(
        with_average_ranks(outcomes_df, ["trade_date"], ["outcome_1"])
    )
    unpivoted_df = ranked_df.selectExpr(
        "trade_date",
        f"stack({len(score_cols)}, {stack_args}) AS (model_name, score)",
        "outcome_1_rank",
    )
    return rank_correlation(
        unpivoted_df, ["trade_date", "model_name"], "score", "outcome_1"
    )
