"""Convert scores into ranked BUY and HOLD signals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, day, mean
from factorloom.operators.features import unscaled_features
from factorloom.operators.grouping import aggregate, keep_last, latest_date
from factorloom.operators.lookups import broadcast_if_small, get_date_span_days
from factorloom.operators.ranking import with_rank_counts
from factorloom.operators.standardize import with_zscores
from factorloom.schemas import KEY, MODEL_SCORES
from factorloom.session import materialize

PREDICTION_COL = "predicted_return_z"

# Number of top ranks per date that are labeled BUY.
TOP_N = 10


def with_ensemble_mean(scores: DataFrame) -> DataFrame:
    """Keep rows that have all three model scores and add their unweighted mean as the prediction."""
    return scores.filter(all_not_null(MODEL_SCORES)).selectExpr(
        "*", f"{mean(MODEL_SCORES)} AS {PREDICTION_COL}"
    )


def with_rank(
    scored: DataFrame,
    score_col: str = PREDICTION_COL,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``rank_order``: one plus the number of higher scores on that date, so ties share a rank."""
    with_sort_key = scored.filter(f"{score_col} IS NOT NULL").selectExpr(
        "*", f"0D - {score_col} AS descent"
    )
    # Count the unfiltered rows to avoid evaluating the scores, which may be expensive.
    ranked = with_rank_counts(
        with_sort_key,
        ["trade_date"],
        ["descent"],
        sized_by=scored if sized_by is None else sized_by,
    )
    return ranked.selectExpr(*scored.columns, "descent_below + 1 AS rank_order")


def rank_signals(
    scored: DataFrame,
    score_col: str = PREDICTION_COL,
    top_n: int = TOP_N,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return the key, score, rank and signal label. Ties at the cutoff can yield more than ``top_n`` BUY rows."""
    ranked = with_rank(scored.selectExpr(*KEY, score_col), score_col, sized_by=sized_by)
    return ranked.selectExpr("*", _signal_label_expr(f"rank_order <= {top_n}"))


def sort_by_rank(signals: DataFrame) -> DataFrame:
    """Sort signals by date and rank for display, breaking ties by ticker."""
    return signals.orderBy("trade_date", "rank_order", "ticker")


def get_latest_signal_by_symbol(signals: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each tracked symbol with its ticker's latest signal, if any.

    ``is_current`` is true if the signal is from the latest date across all tickers.
    """
    latest_signals = materialize(keep_last(signals, ["ticker"], ["trade_date"]))
    symbol_signals = universe.selectExpr(
        "symbol", "coalesce(isin, symbol) AS ticker"
    ).join(latest_signals, "ticker", "left")
    return symbol_signals.selectExpr(
        "*",
        f"coalesce(trade_date = {day(latest_date(latest_signals))}, false) AS is_current",
    )


def get_top_signals(
    scored: DataFrame, top_n: int = TOP_N, score_col: str = PREDICTION_COL
) -> DataFrame:
    """Return the ``top_n`` highest-scoring rows per date, breaking ties by ticker.

    Spark pushes the ``row_number`` limit below the shuffle, so each task shuffles only its local top rows.
    """
    window_spec = f"PARTITION BY trade_date ORDER BY {score_col} DESC"
    return (
        scored.selectExpr(
            "trade_date",
            f"row_number() OVER ({window_spec}, ticker) AS list_position",
            "ticker",
            score_col,
        )
        .filter(f"list_position <= {top_n}")
        .selectExpr("*", f"CAST(rank() OVER ({window_spec}) AS BIGINT) AS rank_order")
    )


def compute_buy_cutoffs(scored: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute the lowest prediction that qualifies as BUY on each date."""
    return aggregate(
        get_top_signals(scored, top_n),
        ["trade_date"],
        f"min({PREDICTION_COL}) AS cutoff",
    )


def with_label(scored: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Add the same ``signal_label`` as ``rank_signals``, using per-date cutoffs to avoid a full rank and shuffle."""
    cutoffs = broadcast_if_small(
        compute_buy_cutoffs(scored, top_n), get_date_span_days(scored)
    )
    return scored.join(cutoffs, "trade_date").selectExpr(
        *scored.columns, _signal_label_expr(f"{PREDICTION_COL} >= cutoff")
    )


def _signal_label_expr(buy_condition: str) -> str:
    return f"IF({buy_condition}, 'BUY', 'HOLD') AS signal_label"


def compute_momentum_signals(raw: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute signals for every date using only standardized twelve-month momentum."""
    momentum = unscaled_features(raw).selectExpr(*KEY, "mom_12m")
    return rank_signals(
        with_zscores(momentum, ["mom_12m"]), "mom_12m_z", top_n, sized_by=raw
    )
