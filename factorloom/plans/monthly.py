"""The monthly pipeline and its three stages, each of which can also run independently.

::

    downloads --ingest--> raw --rebuild_features--> features --publish_signals--> signals
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from factorloom.models.ensemble import score_latest
from factorloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from factorloom.operators.deliveries import filter_after_watermark
from factorloom.operators.downloads import filter_trailing_window
from factorloom.operators.features import engineer_features
from factorloom.operators.returns import compute_monthly_delta
from factorloom.operators.signals import (
    TOP_N,
    sort_by_rank,
    get_latest_signal_by_symbol,
    rank_signals,
)
from factorloom.plans.writes import append_newer
from factorloom.schemas import FEATURE_TABLE, KEY, RAW, SIGNALS
from factorloom.session import cached, materialize
from factorloom.sources.database import DEFAULT_NUM_CONNECTIONS, DatabaseTable
from factorloom.sources.tables import ParquetTable, Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_TABLE_SCHEMAS = {
    "raw_market_data": RAW,
    "engineered_features": FEATURE_TABLE,
    "investment_signals": SIGNALS,
}


@dataclass(frozen=True)
class Warehouse:
    """The three tables of the monthly run."""

    raw: Table
    features: Table
    signals: Table

    @classmethod
    def in_folder(
        cls, spark: SparkSession, base_dir: str, *, partitioned: bool = True
    ) -> Warehouse:
        """Create a warehouse of Parquet tables under ``base_dir``, partitioned by date by default."""
        return cls(
            *(
                ParquetTable(
                    spark, f"{base_dir}/{name}", schema, partitioned=partitioned
                )
                for name, schema in _TABLE_SCHEMAS.items()
            )
        )

    @classmethod
    def in_database(
        cls,
        spark: SparkSession,
        options: Mapping[str, str],
        num_connections: int = DEFAULT_NUM_CONNECTIONS,
    ) -> Warehouse:
        """Create a database-backed warehouse from JDBC ``options``. Existing tables keep their column names."""
        return cls(
            *(
                DatabaseTable(spark, options, name, schema, num_connections)
                for name, schema in _TABLE_SCHEMAS.items()
            )
        )

    def panel(self) -> DataFrame:
        """Return the raw rows left-joined to their features and signals."""
        joined_df = self.raw.read().join(self.features.read(), list(KEY), "left")
        return joined_df.join(self.signals.read(), list(KEY), "left")


class SignalCounts(NamedTuple):
    """Counts of training rows and saved signals."""

    trained_on: int
    saved: int


class RunReport(NamedTuple):
    """Row counts of one monthly run."""

    appended: int
    engineered: int
    trained_on: int
    saved: int


class StageFailed(RuntimeError):
    """Raised when a stage of the monthly run fails. Earlier stages remain committed, and the run is safe to retry."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"The monthly run failed in its {stage} stage: {cause}")
        self.stage = stage


def get_delta_preview(delta_df: DataFrame) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of a delta, ordered by ticker."""
    return delta_df.orderBy("ticker").limit(PREVIEW_ROWS)


def dry_run(downloads: DataFrame, universe: DataFrame, as_of: date) -> DataFrame:
    """Preview the delta that ``ingest`` would process and return it in full, without writing any table."""
    delta_df = materialize(compute_monthly_delta(downloads, universe, as_of))
    get_delta_preview(delta_df).show(truncate=False)
    return delta_df


def ingest(downloads: DataFrame, universe: DataFrame, raw: Table, as_of: date) -> int:
    """Append the ``as_of`` run's returns that are newer than the stored history, and return the row count."""
    appended_count = append_newer(
        raw, compute_monthly_delta(downloads, universe, as_of)
    )
    log.info("Appended %d raw rows as of %s", appended_count, as_of)
    if not appended_count and filter_trailing_window(downloads, as_of).isEmpty():
        log.warning("No bars were downloaded on %s", as_of)
    return appended_count


def rebuild_features(
    history: DataFrame, features: Table, *, keep_unlabeled: bool = False
) -> int:
    """Rebuild the feature table from ``history`` and return the rows written. No-op if ``history`` is empty."""
    if history.isEmpty():
        log.info("There is no raw history; the feature table stays as it is")
        return 0
    feature_count = features.replace(
        engineer_features(history, keep_unlabeled=keep_unlabeled)
    )
    log.info("Wrote %d feature rows", feature_count)
    return feature_count


def save_signals(incoming_df: DataFrame, signals: Table) -> int:
    """Append signals newer than the latest stored date and return the row count. Published months are immutable."""
    saved_count = append_newer(signals, incoming_df)
    log.info("Saved %d signals", saved_count)
    return saved_count


def publish_signals(
    features: DataFrame,
    signals: Table,
    settings: ModelSettings = DEFAULT_SETTINGS,
    top_n: int = TOP_N,
) -> SignalCounts:
    """Fit the ensemble, then show and save the latest month's signals. No-op if that month is already published."""
    if filter_after_watermark(features, signals.latest_date()).isEmpty():
        log.info("No feature date is newer than the stored signals")
        return SignalCounts(0, 0)
    scores_df, training_count = score_latest(features, settings)
    log.info("Trained on %d rows", training_count)
    with cached(rank_signals(scores_df, top_n=top_n)) as ranked_df:
        sort_by_rank(ranked_df).show(top_n, truncate=False)
        return SignalCounts(training_count, save_signals(ranked_df, signals))


def refresh_serving_table(
    signals: DataFrame, universe: DataFrame, serving_table: Table
) -> int:
    """Overwrite the serving table with each tracked symbol's latest signal, and return the row count."""
    row_count = serving_table.replace(get_latest_signal_by_symbol(signals, universe))
    log.info("Published the signals of %d symbols", row_count)
    return row_count


def run_month(
    downloads: DataFrame,
    universe: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    settings: ModelSettings = DEFAULT_SETTINGS,
    *,
    top_n: int = TOP_N,
    score_newest: bool = False,
) -> RunReport:
    """Run the three stages in order, each reading the table written by the previous one.

    The newest month has no target yet and therefore no feature rows, so signals are generated for the
    previous month unless ``score_newest`` is set. Reruns and retries are idempotent.
    """
    with _stage_context("ingest"):
        appended_count = ingest(downloads, universe, warehouse.raw, as_of)
    with _stage_context("features"):
        feature_count = rebuild_features(
            warehouse.raw.read(), warehouse.features, keep_unlabeled=score_newest
        )
    with _stage_context("signals"):
        signal_counts = publish_signals(
            warehouse.features.read(), warehouse.signals, settings, top_n
        )
    report = RunReport(appended_count, feature_count, *signal_counts)
    log.info("The run as of %s succeeded: %s", as_of, report)
    return report


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as cause:
        error = StageFailed(name, cause)
        log.error("%s", error)
        raise error from cause
