"""Streaming jobs over raw and feature rows, which are unique by date and ticker but may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.factors import LOOKBACK_PERIODS
from factorloom.models.splits import filter_scorable
from factorloom.operators.features import compute_latest_factors
from factorloom.operators.grouping import collect_distinct_dates, newest_rows
from factorloom.operators.signals import PREDICTION_COL, TOP_N, rank_signals
from factorloom.operators.winsorize import Bounds
from factorloom.plans.model_store import load_model
from factorloom.plans.writes import refresh_keys
from factorloom.schemas import FEATURE_TABLE, KEY, RAW
from factorloom.sources.tables import ParquetTable
from factorloom.streaming.inbox import Inbox, consume


def maintain_newest_factors(
    inbox: Inbox, bounds: Bounds, recent: ParquetTable, factors: ParquetTable
) -> StreamingQuery:
    """Incrementally update the unscaled factors for each ticker's latest row.

    ``recent`` is the state table, holding that row and the twelve before it. Late rows are merged in
    by date, and rows evicted from this lookback window can no longer affect the result.
    """

    def reduce_state(df: DataFrame) -> DataFrame:
        return newest_rows(df.distinct(), "ticker", LOOKBACK_PERIODS + 1)

    def process_batch(batch_df: DataFrame) -> None:
        refresh_keys(
            recent,
            factors,
            batch_df,
            "ticker",
            reduce_state,
            lambda df: compute_latest_factors(df, bounds),
        )

    return consume(factors.spark, inbox, RAW, process_batch)


def score_features(
    inbox: Inbox, model: ParquetTable, signals: ParquetTable, top_n: int = TOP_N
) -> StreamingQuery:
    """Score each micro-batch with the currently stored ridge model and re-rank the affected dates."""

    def process_batch(batch_df: DataFrame) -> None:
        scored_df = (
            filter_scorable(batch_df)
            .selectExpr(*KEY, f"{load_model(model).score()} AS {PREDICTION_COL}")
            .distinct()
        )
        dates = collect_distinct_dates(filter_scorable(batch_df))
        if dates:
            retained_df = (
                signals.read(dates)
                .selectExpr(*KEY, PREDICTION_COL)
                .join(scored_df, list(KEY), "left_anti")
            )
            signals.replace_dates(
                rank_signals(retained_df.unionByName(scored_df), top_n=top_n), dates
            )

    return consume(signals.spark, inbox, FEATURE_TABLE, process_batch)
