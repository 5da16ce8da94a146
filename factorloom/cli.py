"""Command-line interface. Run with ``python -m factorloom <command> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from factorloom import schemas
from factorloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from factorloom.operators.signals import TOP_N
from factorloom.plans import bar_loads, imports, monthly
from factorloom.queries import (
    features,
    loading,
    models,
    quality,
    signals,
    steps,
    streams,
)
from factorloom.queries import monthly as monthly_queries
from factorloom.session import build_session
from factorloom.sources.bar_files import read_lines
from factorloom.sources.database import DEFAULT_NUM_CONNECTIONS
from factorloom.sources.feeds import read_parquet
from factorloom.sources.tables import ParquetTable

Arguments = argparse.Namespace


def _open_warehouse(spark: SparkSession, args: Arguments) -> monthly.Warehouse:
    if getattr(args, "database", None):
        return monthly.Warehouse.in_database(
            spark, json.loads(Path(args.database).read_text()), args.connections
        )
    return monthly.Warehouse.in_folder(
        spark, args.warehouse, partitioned=not args.unpartitioned
    )


def _read_feeds(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    return read_parquet(spark, args.downloads, schemas.DOWNLOADS), read_parquet(
        spark, args.symbols, schemas.UNIVERSE
    )


def run(spark: SparkSession, args: Arguments) -> dict:
    """Load the month, rebuild the features and publish signals."""
    warehouse = _open_warehouse(spark, args)
    report = monthly.run_month(
        *_read_feeds(spark, args),
        warehouse,
        args.as_of,
        args.models,
        top_n=args.top_n,
        score_newest=args.score_newest,
    )
    return report._asdict()


def preview(spark: SparkSession, args: Arguments) -> dict:
    """Show the month's returns without writing anything."""
    return {"offered": monthly.dry_run(*_read_feeds(spark, args), args.as_of).count()}


def ingest(spark: SparkSession, args: Arguments) -> dict:
    """Append the month's returns to the raw table."""
    return {
        "appended": monthly.ingest(
            *_read_feeds(spark, args), _open_warehouse(spark, args).raw, args.as_of
        )
    }


def rebuild_features(spark: SparkSession, args: Arguments) -> dict:
    """Recompute the features from the stored history and overwrite the feature table."""
    warehouse = _open_warehouse(spark, args)
    return {
        "engineered": monthly.rebuild_features(
            warehouse.raw.read(), warehouse.features, keep_unlabeled=args.score_newest
        )
    }


def publish_signals(spark: SparkSession, args: Arguments) -> dict:
    """Fit the models on the stored features and store the latest month's signals."""
    warehouse = _open_warehouse(spark, args)
    return monthly.publish_signals(
        warehouse.features.read(), warehouse.signals, args.models, args.top_n
    )._asdict()


def import_history(spark: SparkSession, args: Arguments) -> dict:
    """Insert historical rows whose keys are missing from the raw table. Source column names may be spelt differently."""
    source_df = spark.read.format(args.format).option("header", True).load(args.source)
    rejected_table = (
        ParquetTable(spark, args.refused, schemas.REJECTED_ROWS, None)
        if args.refused
        else None
    )
    return imports.import_history(
        source_df, _open_warehouse(spark, args).raw, rejected_table
    )._asdict()


def catch_up(spark: SparkSession, args: Arguments) -> dict:
    """Append the returns of all missed runs."""
    appended_counts = bar_loads.catch_up(
        *_read_feeds(spark, args), _open_warehouse(spark, args).raw
    )
    return {run_date.isoformat(): count for run_date, count in appended_counts.items()}


def backfill(spark: SparkSession, args: Arguments) -> dict:
    """Backfill the raw table's missing keys from historical monthly bars."""
    bars_df = read_parquet(spark, args.source, schemas.BAR_HISTORY)
    universe_df = read_parquet(spark, args.symbols, schemas.UNIVERSE)
    return {
        "inserted": bar_loads.backfill(
            bars_df, universe_df, _open_warehouse(spark, args).raw
        )
    }


def load_bar_files(spark: SparkSession, args: Arguments) -> dict:
    """Load new lines from a folder of CSV bar files and quarantine the malformed ones."""
    bars = ParquetTable(
        spark,
        f"{args.warehouse}/bars",
        schemas.BARS_BY_FILE,
        partitioned=not args.unpartitioned,
    )
    quarantine = ParquetTable(
        spark, f"{args.warehouse}/bad_lines", schemas.BAD_LINES, None
    )
    num_stored, num_quarantined = bar_loads.load_bar_lines(
        read_lines(spark, args.source), bars, quarantine
    )
    return {"stored": num_stored, "quarantined": num_quarantined}


def query(spark: SparkSession, args: Arguments) -> dict:
    """Run a query from factorloom.queries on a market data folder, and show or save its result."""
    result_df = _discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
    return {"query": args.name, "output": args.output}


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            monthly_queries,
            loading,
            quality,
            features,
            models,
            signals,
            streams,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _model_settings(text: str) -> ModelSettings:
    try:
        return ModelSettings(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "--downloads": {
        "required": True,
        "help": "Parquet path of the provider's downloads",
    },
    "--symbols": {
        "required": True,
        "help": "Parquet path of the tracked symbols and their ISINs",
    },
    "--source": {"required": True, "help": "path of the data to load"},
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "csv", "orc", "json"],
        "help": "format of the source",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day of the run, as YYYY-MM-DD",
    },
    "--warehouse": {"help": "folder of the stored tables"},
    "--database": {
        "help": "JSON file of JDBC options (url, driver, user, ...), to keep the tables in a database"
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_NUM_CONNECTIONS,
        "help": "how many connections the database gets at once",
    },
    "--refused": {
        "help": "table for rows with missing or repeated keys; without one they stop the import"
    },
    "--unpartitioned": {
        "action": "store_true",
        "help": "write no folder per date; faster for small tables",
    },
    "--score-newest": {
        "action": "store_true",
        "help": "keep the newest month, whose outcome is unknown, for scoring",
    },
    "--top-n": {
        "type": int,
        "default": TOP_N,
        "help": "the last rank that is labelled BUY",
    },
    "--models": {
        "type": _model_settings,
        "default": DEFAULT_SETTINGS,
        "help": 'settings as JSON, e.g. {"forest_depth": 5}',
    },
    "--data-dir": {"required": True, "help": "market data folder"},
    "--output": {"help": "new folder for the result as Parquet"},
    "name": {
        "choices": sorted(_discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_STORAGE_OPTIONS = "--warehouse --database --connections --unpartitioned"
_COMMANDS = {
    run: f"--downloads --symbols --as-of {_STORAGE_OPTIONS} --score-newest --top-n --models",
    preview: "--downloads --symbols --as-of",
    ingest: f"--downloads --symbols --as-of {_STORAGE_OPTIONS}",
    rebuild_features: f"{_STORAGE_OPTIONS} --score-newest",
    publish_signals: f"{_STORAGE_OPTIONS} --top-n --models",
    import_history: f"--source --format --refused {_STORAGE_OPTIONS}",
    catch_up: "--downloads --symbols --warehouse --unpartitioned",
    backfill: "--source --symbols --warehouse --unpartitioned",
    load_bar_files: "--source --warehouse --unpartitioned",
    query: "name --data-dir --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorloom", description="Monthly equity signals on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        storage_group = (
            subparser.add_mutually_exclusive_group(required=True)
            if "--warehouse" in options
            else subparser
        )
        for option in options.split():
            (
                storage_group if option in ("--warehouse", "--database") else subparser
            ).add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its row counts as a line of JSON. Exit with a non-zero status on any failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    print(json.dumps(args.action(build_session(), args)))
