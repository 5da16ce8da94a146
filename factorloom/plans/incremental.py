"""Incremental updates to the feature table.

Recomputing the clipping bounds each month would change every historical feature, so they are frozen
at the initial build. Each write is labelled with the raw table version it was computed from, which
the next update uses as a checkpoint to detect new data.
"""

from __future__ import annotations

import logging
from datetime import date

from factorloom.operators.features import (
    find_affected_dates,
    engineer_features,
    engineer_features_for_dates,
)
from factorloom.operators.lookups import create_local_df
from factorloom.operators.winsorize import Bounds, compute_return_bounds
from factorloom.schemas import CLIP_BOUNDS
from factorloom.sources.tables import ParquetTable

log = logging.getLogger(__name__)

_VERSION_LABEL_PREFIX = "raw-version-"


def get_version_label(raw: ParquetTable) -> str:
    """Return the commit label for features computed from the current version of ``raw``."""
    return f"{_VERSION_LABEL_PREFIX}{raw.version()}"


def build_features(
    raw: ParquetTable, features: ParquetTable, bounds_table: ParquetTable
) -> int:
    """Build the full feature table, save its clipping bounds for later updates, and return the row count."""
    history_df = raw.read()
    bounds = compute_return_bounds(history_df)
    bounds_table.replace(create_local_df(raw.spark, [bounds], CLIP_BOUNDS))
    return features.replace(
        engineer_features(history_df, bounds), get_version_label(raw)
    )


def update_features(
    raw: ParquetTable, features: ParquetTable, bounds_table: ParquetTable
) -> list[date]:
    """Recompute features for the dates affected by newly written raw rows, and return those dates.

    A single new row changes its date's mean and standard deviation, so affected dates are overwritten in full.
    """
    if not bounds_table.version():
        raise ValueError(
            f"There are no bounds in {bounds_table.path}; build the feature table before updating it."
        )
    processed_versions = [
        int(label.removeprefix(_VERSION_LABEL_PREFIX))
        for label in features.labels()
        if label.startswith(_VERSION_LABEL_PREFIX)
    ]
    last_version = max(processed_versions, default=0)
    dates = (
        find_affected_dates(raw.read(), raw.written_since(last_version))
        if last_version < raw.version()
        else []
    )
    if dates:
        bounds = Bounds(*bounds_table.read().first())
        features.replace_dates(
            engineer_features_for_dates(raw.read(), bounds, dates),
            dates,
            get_version_label(raw),
        )
    log.info("Recomputed the features of %d dates", len(dates))
    return dates
