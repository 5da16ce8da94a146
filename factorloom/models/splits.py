"""Training, holdout and scoring splits of the feature table. Splits are always chronological, never random."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, day, double
from factorloom.operators.grouping import latest_date
from factorloom.schemas import FEATURES, KEY, LABEL


def filter_scorable(features: DataFrame) -> DataFrame:
    """Return rows where all seven features are non-null."""
    return features.filter(all_not_null(FEATURES))


def filter_labelled(features: DataFrame, label: str = LABEL) -> DataFrame:
    """Return rows where all seven features and the label are non-null."""
    return features.filter(all_not_null([*FEATURES, label]))


def split_at_latest(
    features: DataFrame, label: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows before the table's latest date and scorable rows on that date.

    Labels on the latest date are set to null to prevent label leakage.
    """
    latest_date_expr = day(latest_date(features))
    training_df = (
        filter_labelled(features, label)
        .filter(f"trade_date < {latest_date_expr}")
        .selectExpr(*KEY, *FEATURES, label)
    )
    scoring_df = filter_scorable(features).filter(f"trade_date = {latest_date_expr}")
    return training_df, scoring_df.selectExpr(
        *KEY, *FEATURES, f"{double(None)} AS {label}"
    )


def split_at_date(
    features: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into a training set before ``holdout_start`` and a holdout set on or after it."""
    df = filter_labelled(features).selectExpr(*KEY, *FEATURES, LABEL)
    return df.filter(f"trade_date < {day(holdout_start)}"), df.filter(
        f"trade_date >= {day(holdout_start)}"
    )


def union_splits(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union the training and scoring sets, with ``split_name`` set to 'train' or 'score'."""
    tagged_training_df = training_df.selectExpr("*", "'train' AS split_name")
    return tagged_training_df.unionByName(
        scoring_df.selectExpr("*", "'score' AS split_name")
    )
