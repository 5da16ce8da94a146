"""Queries for returns and factors at each stage from the raw history to the feature table, plus variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.factors import SIZE_FACTORS
from factorloom.functions.scalars import day
from factorloom.operators import features, standardize, winsorize
from factorloom.plans.incremental import build_features, update_features
from factorloom.queries.sandbox import Sandbox
from factorloom.schemas import CLIP_BOUNDS, FEATURE_TABLE, KEY, RAW
from factorloom.sources.feeds import read_feed

NEW_MONTH = date(2024, 12, 1)

_WINSORIZED_COLUMNS = (*KEY, "lower_bound", "upper_bound", "clipped_return")


def winsorized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip returns to the exact pooled 1st and 99th percentiles."""
    return winsorize.winsorize(
        read_feed(spark, data_dir, "raw_market_data")
    ).selectExpr(*_WINSORIZED_COLUMNS)


def point_in_time_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each return to the percentiles known as of its date."""
    return winsorize.winsorize_point_in_time(
        read_feed(spark, data_dir, "raw_market_data")
    ).selectExpr(*_WINSORIZED_COLUMNS)


def unscaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the targets and factors for every raw row, before standardization."""
    return features.unscaled_features(read_feed(spark, data_dir, "raw_market_data"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target and return factors using calendar-month windows."""
    return features.calendar_features(read_feed(spark, data_dir, "raw_market_data"))


def cross_section_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation used for each date's z-scores."""
    return standardize.compute_cross_section_stats(
        unscaled_features(spark, data_dir), features.MEASURES
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table from the raw history without persisting it."""
    return features.engineer_features(read_feed(spark, data_dir, "raw_market_data"))


def iterated_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and liquidity z-scores, with ten passes of clipping and standardizing to limit outliers."""
    size_factors_df = read_feed(spark, data_dir, "raw_market_data").selectExpr(
        *KEY, *SIZE_FACTORS
    )
    return standardize.with_iterated_zscores(
        size_factors_df, ["log_size", "turnover"]
    ).drop("log_size", "turnover")


def feature_incremental_upsert(
    spark: SparkSession, data_dir: str, new_from: date = NEW_MONTH
) -> DataFrame:
    """Build the feature table from rows before ``new_from``, then incrementally update it with the rest.

    ``is_new`` flags the keys inserted by the update.
    """
    sandbox = Sandbox(spark, data_dir)
    history_df = read_feed(spark, data_dir, "raw_market_data")
    raw_table = sandbox.table("raw_market_data", RAW)
    feature_table = sandbox.table("engineered_features", FEATURE_TABLE)
    bounds_table = sandbox.table("clip_bounds", CLIP_BOUNDS, None)

    raw_table.append(history_df.filter(f"trade_date < {day(new_from)}"))
    build_features(raw_table, feature_table, bounds_table)
    initial_keys_df = feature_table.read().selectExpr(*KEY, "true AS was_built")
    raw_table.append(history_df.filter(f"trade_date >= {day(new_from)}"))
    updated_dates = update_features(raw_table, feature_table, bounds_table)

    unchanged_df = feature_table.read(
        feature_table.dates() - set(updated_dates)
    ).selectExpr("*", "false AS is_new")
    updated_df = feature_table.read(updated_dates).join(
        initial_keys_df, list(KEY), "left"
    )
    return unchanged_df.unionByName(
        updated_df.selectExpr(*FEATURE_TABLE.names, "was_built IS NULL AS is_new")
    )
