"""Streaming jobs that ingest data from the quote provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from factorloom.functions.scalars import day
from factorloom.operators.downloads import explode_entries
from factorloom.operators.grouping import aggregate, keep_last, newest_rows
from factorloom.operators.quotes import clean_quotes
from factorloom.operators.returns import filter_complete_bars, with_returns, with_ticker
from factorloom.plans.bar_loads import merge_quote_load
from factorloom.plans.writes import refresh_keys
from factorloom.schemas import DOWNLOADS, QUOTES
from factorloom.session import cached
from factorloom.sources.tables import ParquetTable
from factorloom.streaming.inbox import Inbox, consume


def maintain_monthly_bars(
    inbox: Inbox, bars: ParquetTable, seen: ParquetTable
) -> StreamingQuery:
    """Merge incoming trades into monthly bars, deduplicating quotes however late a duplicate arrives.

    ``seen`` stores the processed quote IDs by month. It is appended to after the merge, and the merge is
    labeled with its version, so a replay either skips the committed merge or filters out the quotes as seen.
    """

    def process_batch(batch_df: DataFrame) -> None:
        with cached(clean_quotes(batch_df)) as quotes_df, cached(
            _filter_unseen_quotes(quotes_df, seen)
        ) as unseen_df:
            merge_quote_load(unseen_df, bars, f"after-seen-version-{seen.version()}")
            seen.append(unseen_df)

    return consume(bars.spark, inbox, QUOTES, process_batch)


def _filter_unseen_quotes(quotes_df: DataFrame, seen: ParquetTable) -> DataFrame:
    """Anti-join the quotes against ``seen``, scanning only the months and ID ranges in ``quotes_df``."""
    id_ranges = aggregate(
        quotes_df, ["trade_date"], "min(quote_id)", "max(quote_id)"
    ).collect()
    predicates = [
        f"(trade_date = {day(month)} AND quote_id BETWEEN {min_id} AND {max_id})"
        for month, min_id, max_id in id_ranges
    ]
    seen_df = seen.read([month for month, _, _ in id_ranges]).filter(
        " OR ".join(predicates) or "false"
    )
    return quotes_df.join(seen_df, "quote_id", "left_anti")


def maintain_latest_returns(
    inbox: Inbox, universe: DataFrame, recent: ParquetTable, returns: ParquetTable
) -> StreamingQuery:
    """Incrementally update each tracked symbol's latest return from downloads that may arrive out of order.

    ``recent`` holds the latest version of each symbol's last two complete bars; older bars can't affect the result.
    A change to the universe takes effect for a symbol when its next bar arrives.
    """

    def reduce_state(bars_df: DataFrame) -> DataFrame:
        return newest_rows(
            keep_last(bars_df, ["symbol", "trade_date"], ["download_id", "entry_no"]),
            "symbol",
            2,
        )

    def compute_latest_returns(bars_df: DataFrame) -> DataFrame:
        returns_df = with_returns(with_ticker(bars_df, universe))
        return returns_df.filter("previous_date IS NOT NULL").withColumnRenamed(
            "close_price", "generic"
        )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df = (
            filter_complete_bars(explode_entries(batch_df))
            .filter("symbol IS NOT NULL")
            .selectExpr(*recent.schema.names)
        )
        refresh_keys(
            recent, returns, incoming_df, "symbol", reduce_state, compute_latest_returns
        )

    return consume(returns.spark, inbox, DOWNLOADS, process_batch)
