"""Queries for the individual steps of the monthly run, in execution order.

Use these to inspect intermediate results when debugging a signal. Each query calls the same
operators as the monthly run and stops at the step of interest.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.factors import SIZE_FACTORS, TRADED_VALUE
from factorloom.functions.scalars import day, month_start
from factorloom.models.splits import split_at_latest
from factorloom.models.trees import with_feature_vector
from factorloom.operators import downloads, features, returns, signals, winsorize
from factorloom.operators.deliveries import filter_after_watermark
from factorloom.operators.grouping import latest_date
from factorloom.operators.lookups import create_local_df
from factorloom.operators.standardize import with_zscores
from factorloom.plans import monthly
from factorloom.queries.sandbox import AS_OF, Sandbox, read_downloads_and_universe
from factorloom.queries.signals import ensemble_mean
from factorloom.schemas import BAR_FIELDS, CLIP_BOUNDS, FEATURES, KEY, LABEL
from factorloom.sources.feeds import read_feed

_BAR_KEY = ("symbol", "trade_date")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "raw_market_data")


def quote_scan(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return all entries downloaded for the run's trailing two months, including retries and duplicates."""
    return downloads.explode_entries(
        downloads.filter_trailing_window(
            read_feed(spark, data_dir, "bar_downloads"), as_of
        )
    )


def quote_unpivot(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the run's bars, deduplicated by symbol and date."""
    return downloads.get_latest_bars_per_run(
        read_feed(spark, data_dir, "bar_downloads"), as_of
    ).drop("run_date")


def trade_date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's date and the date of the monthly bar it belongs to."""
    return read_feed(spark, data_dir, "quotes").selectExpr(
        "quote_id",
        "CAST(quoted_at AS DATE) AS quoted_on",
        f"{month_start('quoted_at')} AS trade_date",
    )


def symbol_to_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each of the run's bars to the ticker it would be stored under."""
    universe = read_feed(spark, data_dir, "tracked_symbols")
    bars_with_ticker = returns.with_ticker(
        quote_unpivot(spark, data_dir), universe, keep_untracked=True
    )
    return bars_with_ticker.selectExpr(*_BAR_KEY, "ticker")


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the run's bars to tracked symbols."""
    return returns.filter_tracked_symbols(
        quote_unpivot(spark, data_dir), read_feed(spark, data_dir, "tracked_symbols")
    )


def complete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked bars with no missing fields."""
    return returns.filter_complete_bars(universe_filter(spark, data_dir))


def _load_bars_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.with_returns(complete_bars(spark, data_dir))


def min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete bars of symbols that have at least two complete bars."""
    return (
        _load_bars_with_returns(spark, data_dir)
        .filter("bar_count >= 2")
        .selectExpr(*_BAR_KEY, *BAR_FIELDS, "bar_count")
    )


def price_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close-to-close return for each complete bar."""
    return _load_bars_with_returns(spark, data_dir).selectExpr(
        *_BAR_KEY, "previous_date", "close_price", "return_generic"
    )


def adjusted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted-close return for each complete bar."""
    return _load_bars_with_returns(spark, data_dir).selectExpr(
        *_BAR_KEY, "previous_date", "adj_close", "return_adj_generic"
    )


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete bar for each symbol that also has an earlier one."""
    latest_df = _load_bars_with_returns(spark, data_dir).filter(
        "is_latest AND previous_date IS NOT NULL"
    )
    return latest_df.selectExpr(*_BAR_KEY, "previous_date", *BAR_FIELDS)


def raw_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all returns in the run's window, not just the latest, using the raw table's schema."""
    return returns.compute_return_history(
        quote_unpivot(spark, data_dir), read_feed(spark, data_dir, "tracked_symbols")
    )


def _load_monthly_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.compute_monthly_delta(
        *read_downloads_and_universe(spark, data_dir), AS_OF
    )


def delta_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preview rows shown by a dry run."""
    return monthly.get_delta_preview(_load_monthly_delta(spark, data_dir))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history as the jobs do, with declared types and NaN and infinity replaced by null."""
    return _read_history(spark, data_dir)


def max_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark: the history's latest date. Appends reject rows on or before it."""
    return _read_history(spark, data_dir).selectExpr("max(trade_date) AS latest_date")


def newer_than_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delta rows dated after the history's watermark."""
    return filter_after_watermark(
        _load_monthly_delta(spark, data_dir),
        latest_date(_read_history(spark, data_dir)),
    )


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage and read the appended rows back from the raw table."""
    raw_table = Sandbox(spark, data_dir).raw_copy()
    start_version = raw_table.version()
    monthly.ingest(*read_downloads_and_universe(spark, data_dir), raw_table, AS_OF)
    return raw_table.written_since(start_version)


def empty_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stage twice and report each outcome. The rerun has nothing to write."""
    raw_table = Sandbox(spark, data_dir).raw_copy()
    outcomes = []
    for attempt in (1, 2):
        start_version = raw_table.version()
        appended_count = monthly.ingest(
            *read_downloads_and_universe(spark, data_dir), raw_table, AS_OF
        )
        outcomes.append(
            (
                attempt,
                appended_count,
                raw_table.version() > start_version,
                raw_table.read().count(),
            )
        )
    return create_local_df(
        spark,
        outcomes,
        "attempt INT, appended_rows BIGINT, was_written BOOLEAN, stored_rows BIGINT",
    )


def history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history with the new rows to build the feature stage's input, without writing it."""
    return _read_history(spark, data_dir).unionByName(newer_than_mark(spark, data_dir))


def panel_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the history by ticker and date, the row order used to compute the factors."""
    return _read_history(spark, data_dir).orderBy("ticker", "trade_date")


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact winsorization bounds."""
    return create_local_df(
        spark,
        [winsorize.compute_return_bounds(_read_history(spark, data_dir))],
        CLIP_BOUNDS,
    )


def scalar_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw row with the run's table-level aggregates: both winsorization bounds and the latest date."""
    history = _read_history(spark, data_dir)
    return winsorize.winsorize(history).selectExpr(
        *KEY,
        "return_adj_generic < lower_bound AS is_below",
        "return_adj_generic > upper_bound AS is_above",
        f"trade_date = {day(latest_date(history))} AS is_latest",
    )


def clipped_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjusted return before and after winsorization."""
    return winsorize.winsorize(_read_history(spark, data_dir)).selectExpr(
        *KEY, "return_adj_generic", "clipped_return"
    )


def traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price times volume, or null if nothing was traded."""
    return _read_history(spark, data_dir).selectExpr(
        *KEY, f"{TRADED_VALUE} AS traded_value"
    )


def log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size factor: the log of traded value."""
    return (
        _read_history(spark, data_dir).selectExpr(*KEY, *SIZE_FACTORS).drop("turnover")
    )


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the liquidity factor: trading volume."""
    return (
        _read_history(spark, data_dir).selectExpr(*KEY, *SIZE_FACTORS).drop("log_size")
    )


def _select_unscaled_feature(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return features.unscaled_features(_read_history(spark, data_dir)).selectExpr(
        *KEY, column
    )


def target_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw target: the next row's return."""
    return _select_unscaled_feature(spark, data_dir, "target_raw")


def target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction target: the next row's winsorized return."""
    return _select_unscaled_feature(spark, data_dir, "target")


def rev_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reversal factor: the previous row's winsorized return."""
    return _select_unscaled_feature(spark, data_dir, "rev_1m")


def mom_6m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-month momentum: the sum of winsorized returns at lags 2 through 6."""
    return _select_unscaled_feature(spark, data_dir, "mom_6m")


def mom_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve-month momentum: the sum of winsorized returns at lags 2 through 12."""
    return _select_unscaled_feature(spark, data_dir, "mom_12m")


def vol_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the previous three winsorized returns."""
    return _select_unscaled_feature(spark, data_dir, "vol_3m")


def vol_6m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the previous six winsorized returns."""
    return _select_unscaled_feature(spark, data_dir, "vol_6m")


def cross_section_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-sectional z-scores for all raw rows, before any filtering."""
    unscaled_df = features.unscaled_features(_read_history(spark, data_dir))
    return with_zscores(unscaled_df, features.MEASURES).drop(*features.MEASURES)


def feature_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized rows that have a label and a year of history."""
    return features.select_model_ready(cross_section_zscore(spark, data_dir))


def features_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build last month's feature table, ingest new rows, then overwrite and return the table."""
    warehouse = Sandbox(spark, data_dir).warehouse()
    monthly.rebuild_features(warehouse.raw.read(), warehouse.features)
    monthly.ingest(*read_downloads_and_universe(spark, data_dir), warehouse.raw, AS_OF)
    monthly.rebuild_features(warehouse.raw.read(), warehouse.features)
    return warehouse.features.read()


def train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the stored features."""
    train_df, _ = split_at_latest(read_feed(spark, data_dir, "stored_features"))
    return train_df


def score_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring split of the stored features, without the label."""
    _, scoring_df = split_at_latest(read_feed(spark, data_dir, "stored_features"))
    return scoring_df.drop(LABEL)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree models' training input, with one column per feature vector element."""
    vectors_df = with_feature_vector(train_split(spark, data_dir)).withColumn(
        "features", vector_to_array("features")
    )
    return vectors_df.selectExpr(
        *KEY, *(f"features[{i}] AS x{i}" for i in range(len(FEATURES))), LABEL
    )


def prediction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged predictions within each date."""
    return signals.with_rank(
        ensemble_mean(spark, data_dir).selectExpr(*KEY, signals.PREDICTION_COL)
    )


def signal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a signal label to each logged prediction."""
    return signals.with_label(
        ensemble_mean(spark, data_dir).selectExpr(*KEY, signals.PREDICTION_COL)
    )


def signals_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged signals sorted by date, rank and ticker."""
    return signals.sort_by_rank(signals.rank_signals(ensemble_mean(spark, data_dir)))
