"""Data quality checks for the feeds and the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom import schemas
from factorloom.operators import audits, deliveries, downloads, sketches
from factorloom.plans import bar_loads, delivery_loads
from factorloom.queries.sandbox import Sandbox, read_downloads_and_universe
from factorloom.sources.feeds import get_feed_path, read_feed, read_raw_feed


def symbol_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the tracked symbols that produced no return in each run, with the rejection reason."""
    rejects_table = Sandbox(spark, data_dir).table(
        "symbol_rejects", schemas.SYMBOL_REJECTS, "run_date"
    )
    bar_loads.record_rejects(
        *read_downloads_and_universe(spark, data_dir), rejects_table
    )
    return rejects_table.read()


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered records that would violate a not-null, length or primary key constraint of the raw table."""
    existing_df = read_feed(spark, data_dir, "raw_market_data")
    return deliveries.find_constraint_violations(
        read_feed(spark, data_dir, "raw_deliveries"), existing_df
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered records and return each result as stored in the passed and quarantine tables."""
    sandbox = Sandbox(spark, data_dir)
    passed_table = sandbox.table("passed_records", schemas.DELIVERIES, "run_date")
    quarantine_table = sandbox.table(
        "failed_records", schemas.FAILED_RECORDS, "run_date"
    )
    # Read without an explicit schema so that the quality gate validates the files' actual columns.
    delivery_loads.quality_gate(
        spark.read.parquet(get_feed_path(data_dir, "raw_deliveries")),
        passed_table,
        quarantine_table,
    )
    results_df = (
        passed_table.read()
        .selectExpr("*", "'' AS failed_rules")
        .unionByName(quarantine_table.read())
    )
    return results_df.selectExpr(
        "record_id", "run_date", "failed_rules = '' AS passed", "failed_rules"
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each revised bar's close price between its first and last download."""
    return downloads.find_bar_revisions(read_feed(spark, data_dir, "bar_downloads"))


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and value ranges per date for each numeric column of the raw history."""
    return audits.profile_values(read_raw_feed(spark, data_dir, "raw_market_data"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each ticker's history."""
    return audits.find_history_gaps(read_feed(spark, data_dir, "raw_market_data"))


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, new, exiting and seasoned (12 or more prior rows) tickers in each month."""
    return audits.panel_coverage(read_feed(spark, data_dir, "raw_market_data"))


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored returns that don't match the returns implied by the stored prices."""
    return audits.find_return_mismatches(read_feed(spark, data_dir, "raw_market_data"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices, which could be mistaken for low volatility."""
    return audits.find_stale_price_runs(read_feed(spark, data_dir, "raw_market_data"))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the winsorization bounds in a single scan."""
    return sketches.approx_return_bounds(read_feed(spark, data_dir, "raw_market_data"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of each feature per date."""
    return sketches.approx_feature_quantiles(
        read_feed(spark, data_dir, "stored_features")
    )


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct symbol counts in the trade feed."""
    return sketches.approx_symbol_coverage(read_feed(spark, data_dir, "quotes"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for roughly 1% or more of the trade feed."""
    return sketches.approx_frequent_symbols(read_feed(spark, data_dir, "quotes"))
