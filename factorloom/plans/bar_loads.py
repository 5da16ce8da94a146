"""Load jobs for quote provider data outside the regular monthly run."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import in_dates
from factorloom.operators.deliveries import with_late_flag
from factorloom.operators.downloads import find_rejected_symbols
from factorloom.operators.grouping import aggregate, collect_distinct_dates
from factorloom.operators.quotes import (
    BAR_KEY,
    build_partial_bars_by_published_month,
    filter_closed_months,
    merge_bars,
    build_partial_bars,
    build_monthly_bars,
)
from factorloom.operators.returns import (
    get_latest_bar_versions,
    compute_return_history,
    compute_run_deltas,
)
from factorloom.plans.writes import append_newer, insert_missing, upsert
from factorloom.session import cached, materialize, scratch_scope
from factorloom.sources.bar_files import parse_lines
from factorloom.sources.tables import ParquetTable, Table

log = logging.getLogger(__name__)


def catch_up(
    downloads: DataFrame, universe: DataFrame, raw: ParquetTable
) -> dict[date, int]:
    """Replay each run in ``downloads`` as of its run date and return the appended row count per run.

    All runs are appended in one atomic write, so an interruption commits either all of them or none.
    """
    with cached(compute_run_deltas(downloads, universe)) as deltas_df:
        flagged_df = with_late_flag(deltas_df, deltas_df, raw.latest_date())
        raw.append(flagged_df.filter("NOT was_late"))
        on_time_counts = dict(
            aggregate(flagged_df, ["run_date"], "count_if(NOT was_late)").collect()
        )
    appended_counts = {
        run_date: on_time_counts.get(run_date, 0)
        for run_date in collect_distinct_dates(downloads, "run_date")
    }
    for run_date, count in appended_counts.items():
        log.info("Appended %d raw rows for the run of %s", count, run_date)
    return appended_counts


def backfill(bar_history: DataFrame, universe: DataFrame, raw: ParquetTable) -> int:
    """Compute returns from a full bar history, insert those missing from ``raw``, and return the inserted count."""
    inserted_count = insert_missing(
        raw, compute_return_history(get_latest_bar_versions(bar_history), universe)
    )
    log.info("Backfilled %d raw rows", inserted_count)
    return inserted_count


def ingest_quotes(
    quotes: DataFrame, universe: DataFrame, raw: Table, as_of: date
) -> int:
    """Append returns computed from individual trades for months closed by ``as_of``, and return the row count."""
    appended_count = append_newer(
        raw,
        compute_return_history(
            build_monthly_bars(filter_closed_months(quotes, as_of)), universe
        ),
    )
    log.info("Appended %d raw rows from quotes as of %s", appended_count, as_of)
    return appended_count


def record_rejects(
    downloads: DataFrame, universe: DataFrame, rejects: ParquetTable
) -> None:
    """Write the rejected symbols for each run in ``downloads``, overwriting any existing rows for that run."""
    rejects.replace_dates(
        find_rejected_symbols(downloads, universe),
        collect_distinct_dates(downloads, "run_date"),
    )


def load_bar_lines(
    lines: DataFrame, bars: ParquetTable, quarantine: ParquetTable
) -> tuple[int, int]:
    """Append new valid lines to ``bars`` and new invalid lines to ``quarantine``, and return both counts.

    Lines have no key, so new lines are the multiset difference between a file and the rows already
    loaded from it. Reruns are idempotent, while new or extended files are still picked up.
    """
    with cached(parse_lines(lines)) as parsed_df:
        valid_df = parsed_df.filter("status = 'ok'")
        invalid_df = parsed_df.filter("status != 'ok'")
        loaded_count = bars.append(
            valid_df.select(*bars.schema.names).exceptAll(
                bars.read(collect_distinct_dates(valid_df))
            )
        )
        quarantined_count = quarantine.append(
            invalid_df.select(*quarantine.schema.names).exceptAll(quarantine.read())
        )
    log.info("Stored %d bars and quarantined %d lines", loaded_count, quarantined_count)
    return loaded_count, quarantined_count


def merge_quote_load(
    valid_quotes: DataFrame, bars: ParquetTable, load_id: str
) -> list[date]:
    """Upsert valid quotes into ``bars`` and return the affected months.

    The quotes must not overlap an earlier load. A ``load_id`` that is already committed is skipped to
    avoid double-counting volume.
    """
    return (
        []
        if load_id in bars.labels()
        else upsert(
            bars, build_partial_bars(valid_quotes), merge_bars, load_id, BAR_KEY
        )
    )


def merge_published_months(
    quotes: DataFrame, bars: ParquetTable, staging_table: ParquetTable
) -> None:
    """Merge quotes into ``bars`` as one load per publication month, oldest first.

    The feed is scanned once and written to ``staging_table`` as partial bars by ``published_month``.
    For each month it contains, the feed must include every quote published so far. If a merged month
    has gained quotes, the affected bars are rebuilt; if it has lost quotes, ``ValueError`` is raised.
    """
    quote_counts = _stage_partial_bars(quotes, staging_table)
    for month, quote_count in sorted(quote_counts.items()):
        label, committed_labels = f"{month} with {quote_count} quotes", bars.labels()
        if label in committed_labels:
            continue
        load_df = staging_table.read([month]).drop("published_month")
        merged_months = {
            m
            for m in staging_table.dates()
            if any(committed.startswith(str(m)) for committed in committed_labels)
        }
        if month in merged_months:
            affected_dates = collect_distinct_dates(load_df)
            partial_bars_df = staging_table.read(merged_months).filter(
                in_dates("trade_date", affected_dates)
            )
            bars.replace_dates(merge_bars(partial_bars_df), affected_dates, label)
        else:
            affected_dates = upsert(bars, load_df, merge_bars, label, BAR_KEY)
        log.info(
            "Quotes published in %s touched the bars of %d months",
            f"{month:%Y-%m}",
            len(affected_dates),
        )


def _stage_partial_bars(
    quotes: DataFrame, staging_table: ParquetTable
) -> dict[date, int]:
    """Stage partial bars for publication months with new quotes, and return the quote count per input month."""
    with scratch_scope():
        incoming_df = materialize(build_partial_bars_by_published_month(quotes))
        quote_counts = dict(
            aggregate(incoming_df, ["published_month"], "sum(quote_count)").collect()
        )
        negated_staged_df = staging_table.read(quote_counts).selectExpr(
            "* EXCEPT (quote_count)", "-quote_count AS quote_count"
        )
        count_diff_df = aggregate(
            incoming_df.unionByName(negated_staged_df),
            ["published_month", *BAR_KEY],
            "sum(quote_count) AS added",
        )
        min_diff_by_month = dict(
            aggregate(
                count_diff_df.filter("added != 0"), ["published_month"], "min(added)"
            ).collect()
        )
        if incomplete_months := [
            f"{month:%Y-%m}"
            for month, min_diff in sorted(min_diff_by_month.items())
            if min_diff < 0
        ]:
            raise ValueError(
                f"Nothing was merged, because the feed lacks quotes that were merged for {incomplete_months}."
            )
        if min_diff_by_month:
            staging_table.replace_dates(
                incoming_df.filter(in_dates("published_month", min_diff_by_month)),
                min_diff_by_month,
            )
    return quote_counts
