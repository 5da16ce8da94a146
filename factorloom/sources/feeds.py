"""Readers for the read-only input feeds. Every read uses an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom import schemas
from factorloom.operators.cleaning import nullify_non_finite

# Schemas of the feeds in a market data directory, each stored as ``<name>.parquet``.
FEED_SCHEMAS = {
    "tracked_symbols": schemas.UNIVERSE,
    "quotes": schemas.QUOTES,
    "bar_downloads": schemas.DOWNLOADS,
    "price_bars": schemas.BAR_HISTORY,
    "bar_lines": schemas.BAR_LINES,
    "raw_market_data": schemas.RAW,
    "raw_deliveries": schemas.DELIVERIES,
    "stored_features": schemas.FEATURE_TABLE,
    "score_history": schemas.SCORES,
    "history_export": schemas.HISTORY_EXPORT,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, replacing NaN and infinity with null.

    Missing columns raise an error: Spark would fill them with nulls, making a wrong path look like an empty feed.
    """
    stored_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing := [name for name in schema.names if name not in stored_columns]:
        raise schemas.SchemaMismatchError(f"{path} lacks the columns {missing}.")
    return nullify_non_finite(spark.read.schema(schema).parquet(path))


def get_feed_path(data_dir: str, name: str) -> str:
    """Return the path of the named feed in a market data directory."""
    return f"{data_dir}/{name}.parquet"


def read_raw_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named feed from a market data directory without any cleaning."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(get_feed_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named feed from a market data directory, replacing NaN and infinity with null."""
    return nullify_non_finite(read_raw_feed(spark, data_dir, name))
