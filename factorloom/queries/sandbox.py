"""Scratch tables for a single query run, and the default dates used by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.plans.monthly import Warehouse
from factorloom.schemas import DELIVERIES, RAW
from factorloom.session import make_scratch_path
from factorloom.sources.feeds import read_feed
from factorloom.sources.tables import ParquetTable

AS_OF = date(2025, 1, 3)
HOLDOUT_START = date(2024, 1, 1)


def read_downloads_and_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs of the monthly load: bar downloads and tracked symbols."""
    return read_feed(spark, data_dir, "bar_downloads"), read_feed(
        spark, data_dir, "tracked_symbols"
    )


class Sandbox:
    """A new directory in the session's shared scratch space. It outlives the query, whose result is read from it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = make_scratch_path(spark, "tables")

    def table(
        self, name: str, schema: StructType, date_column: str | None = "trade_date"
    ) -> ParquetTable:
        """Return the named table, initially empty and partitioned by ``date_column`` unless it is None."""
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema, date_column)

    def raw_copy(self, schema: StructType = RAW) -> ParquetTable:
        """Copy the raw history from ``data_dir``. Any extra columns in ``schema`` are null in the copied rows."""
        self.table("raw_market_data", RAW).append(
            read_feed(self.spark, self.data_dir, "raw_market_data")
        )
        return self.table("raw_market_data", schema)

    def warehouse(self) -> Warehouse:
        """Create a warehouse with a copy of the raw history and empty feature and signal tables."""
        self.raw_copy()
        return Warehouse.in_folder(self.spark, self.folder)

    def quarantine(self) -> ParquetTable:
        """Return the quarantine table for delivered records that can't be loaded."""
        return self.table("unloadable_records", DELIVERIES, "run_date")
