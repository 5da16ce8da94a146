"""Streaming jobs that ingest raw data deliveries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.scalars import day
from factorloom.models.ensemble import ridge_signals
from factorloom.operators.deliveries import (
    deduplicate_within_delivery,
    filter_loadable,
    filter_after_watermark,
)
from factorloom.operators.features import engineer_features
from factorloom.operators.grouping import aggregate, collect_distinct_dates
from factorloom.plans.delivery_loads import (
    append_deliveries,
    merge_deliveries,
    set_aside,
)
from factorloom.plans.incremental import get_version_label
from factorloom.plans.monthly import save_signals
from factorloom.schemas import DELIVERIES
from factorloom.sources.tables import ParquetTable
from factorloom.streaming.inbox import Inbox, consume

_DELIVERY_LABEL_PREFIX = "delivery-"


def _without_batch_limit(inbox: Inbox) -> Inbox:
    """Remove the file limit, as the first batch of a split delivery would advance the watermark and drop the rest."""
    return replace(inbox, max_files=None)


def ingest_deliveries(
    inbox: Inbox, raw: ParquetTable, quarantine: ParquetTable
) -> StreamingQuery:
    """Append each delivery's rows that are newer than the stored history.

    A delivery must arrive atomically, for example as a directory that is moved into the inbox.
    """

    def process_batch(batch_df: DataFrame) -> None:
        set_aside(batch_df, quarantine)
        append_deliveries(batch_df, raw)

    return consume(raw.spark, _without_batch_limit(inbox), DELIVERIES, process_batch)


def upsert_deliveries(
    inbox: Inbox, raw: ParquetTable, quarantine: ParquetTable
) -> StreamingQuery:
    """Upsert new and corrected rows, which may arrive out of order; an older version never overwrites a newer one."""

    def process_batch(batch_df: DataFrame) -> None:
        set_aside(batch_df, quarantine)
        merge_deliveries(batch_df, raw)

    return consume(raw.spark, inbox, DELIVERIES, process_batch)


def refresh_signals(
    inbox: Inbox,
    raw: ParquetTable,
    features: ParquetTable,
    signals: ParquetTable,
    quarantine: ParquetTable,
) -> StreamingQuery:
    """For each delivery, append to the history, rebuild the features, refit ridge and publish any new month's signals.

    Each step checks the stored state before running, so a replay resumes an interrupted run without
    repeating completed steps. Deliveries must arrive atomically, as for ``ingest_deliveries``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        set_aside(batch_df, quarantine)
        max_date_by_run = dict(
            aggregate(
                filter_loadable(batch_df), ["run_date"], "max(trade_date)"
            ).collect()
        )
        for run_date in collect_distinct_dates(batch_df, "run_date"):
            watermark = raw.latest_date()
            if _is_after_watermark(max_date_by_run.get(run_date), watermark):
                delivery_df = filter_after_watermark(
                    batch_df.filter(f"run_date = {day(run_date)}"), watermark
                )
                raw.append(
                    deduplicate_within_delivery(delivery_df),
                    f"{_DELIVERY_LABEL_PREFIX}{run_date}",
                )
            if get_version_label(raw) not in features.labels():
                # The next delivery overwrites these files, so compacting them isn't worth shuffling all features.
                features.replace(
                    engineer_features(raw.read()),
                    get_version_label(raw),
                    gather_dates=False,
                )
            if _is_after_watermark(features.latest_date(), signals.latest_date()):
                run_date_sql = day(_get_last_appended_delivery_date(raw) or run_date)
                save_signals(
                    ridge_signals(features.read()).selectExpr(
                        "*", f"{run_date_sql} AS run_date"
                    ),
                    signals,
                )

    return consume(raw.spark, _without_batch_limit(inbox), DELIVERIES, process_batch)


def _is_after_watermark(max_date: date | None, watermark: date | None) -> bool:
    return max_date is not None and (watermark is None or max_date > watermark)


def _get_last_appended_delivery_date(raw: ParquetTable) -> date | None:
    """Return the run date of the last appended delivery. During a replay, that delivery may be later in the batch."""
    run_dates = [
        label.removeprefix(_DELIVERY_LABEL_PREFIX)
        for label in raw.labels()
        if label.startswith(_DELIVERY_LABEL_PREFIX)
    ]
    return date.fromisoformat(run_dates[-1]) if run_dates else None
