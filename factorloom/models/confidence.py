"""Signal confidence scores based on agreement between the three models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.functions.scalars import row_stddev
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import materialize_small_lookup
from factorloom.operators.signals import PREDICTION_COL, TOP_N, with_label, with_rank
from factorloom.schemas import MODEL_SCORES, SIGNALS
from factorloom.session import materialize


def signals_with_confidence(scores: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return signals with ``model_spread`` and a ``confidence_score`` from 0.5 (chance level) to 1.

    The three model scores are treated as samples of the same expected return. Confidence is the
    probability, under Student's t with two degrees of freedom, that the expected return is on the same
    side of the BUY/HOLD threshold as their mean. It increases with distance from the threshold and
    decreases as the models disagree. It measures confidence in the label, not the probability of a
    gain, and is 1 on dates where every row is a BUY.
    """
    materialized = materialize(scores)
    labelled = with_label(materialized, top_n)
    lowest_buy = f"min({PREDICTION_COL}) FILTER (WHERE signal_label = 'BUY')"
    highest_hold = f"max({PREDICTION_COL}) FILTER (WHERE signal_label = 'HOLD')"
    thresholds = materialize_small_lookup(
        aggregate(
            labelled, ["trade_date"], f"({lowest_buy} + {highest_hold}) / 2 AS line"
        )
    )
    with_margins = (
        with_rank(labelled, sized_by=materialized)
        .join(thresholds, "trade_date")
        .selectExpr(
            "*",
            f"abs({PREDICTION_COL} - line) AS margin",
            f"{row_stddev(MODEL_SCORES)} AS model_spread",
        )
    )
    # With t = margin / (spread / sqrt(3)), the CDF is 1/2 + t / (2 * sqrt(2 + t^2)).
    probability = "0.5D + try_divide(margin, 2 * sqrt(margin * margin + 2 * model_spread * model_spread / 3))"
    return with_margins.selectExpr(
        *SIGNALS.names,
        "model_spread",
        f"coalesce({probability}, 1D) AS confidence_score",
    )
