"""Row counts for the monthly run: expected counts per stage and actual counts per stored table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from factorloom.models.splits import split_at_latest
from factorloom.operators.deliveries import filter_after_watermark
from factorloom.operators.features import engineer_features
from factorloom.operators.grouping import aggregate, latest_date
from factorloom.operators.returns import compute_monthly_delta
from factorloom.plans.monthly import Warehouse
from factorloom.schemas import KEY
from factorloom.session import materialize

_COUNT_EXPRS = ("count(*) AS row_count", "count(DISTINCT ticker) AS ticker_count")


def compute_stage_counts(
    downloads: DataFrame, universe: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Compute each stage's expected row count, ticker count and latest date without writing tables or fitting models."""
    delta_df = materialize(compute_monthly_delta(downloads, universe, as_of))
    appended_df = filter_after_watermark(delta_df, latest_date(history))
    raw_df = history.unionByName(appended_df)
    features_df = materialize(engineer_features(raw_df))
    training_df, scoring_df = split_at_latest(features_df)
    stages = {
        "delta": delta_df,
        "appended": appended_df,
        "raw": raw_df,
        "features": features_df,
        "training": training_df,
        "scored": scoring_df,
    }
    return reduce(
        DataFrame.unionByName,
        (
            df.selectExpr(
                f"'{name}' AS stage", *_COUNT_EXPRS, "max(trade_date) AS latest_date"
            )
            for name, df in stages.items()
        ),
    )


def compute_stored_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct tickers per table and date. A mismatch indicates duplicate keys."""
    key_dfs = (
        table.read().selectExpr(f"'{name}' AS table_name", *KEY)
        for name, table in vars(warehouse).items()
    )
    return aggregate(
        reduce(DataFrame.unionByName, key_dfs),
        ["table_name", "trade_date"],
        *_COUNT_EXPRS,
    )
