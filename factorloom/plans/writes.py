"""Table write strategies: append, insert-if-absent and upsert. Each changes only the affected dates or keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.operators.deliveries import filter_after_watermark
from factorloom.operators.grouping import aggregate, collect_distinct_dates
from factorloom.operators.lookups import (
    materialize_lookup,
    broadcast_if_small,
    split_by_keys,
)
from factorloom.schemas import KEY
from factorloom.session import cached, materialize, scratch_scope
from factorloom.sources.tables import ParquetTable, Table


def append_newer(table: Table, df: DataFrame) -> int:
    """Append rows newer than the table's latest date, and return the appended count.

    The watermark is table-wide, not per ticker, so late rows for an already loaded date are dropped.
    """
    return table.append(filter_after_watermark(df, table.latest_date()))


def insert_missing(table: Table, df: DataFrame, key_cols: Sequence[str] = KEY) -> int:
    """Insert rows whose key is not yet in the table, regardless of date, and return the inserted count."""
    with cached(df):
        dates = collect_distinct_dates(df, table.date_column)
        return (
            table.append(df.join(table.read(dates), list(key_cols), "left_anti"))
            if dates
            else 0
        )


def upsert(
    table: ParquetTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    label: str | None = None,
    key_cols: Sequence[str] = KEY,
) -> list[date]:
    """Merge ``updates_df`` into the table and return the affected dates.

    ``merge_fn`` reduces its input to one row per key. It is applied first to the updates, then to the
    union of that result and the existing rows for the same keys. Other rows on the affected dates are
    copied unchanged.
    """
    with scratch_scope():
        merged_updates_df = materialize(merge_fn(updates_df))
        counts_by_date = dict(
            aggregate(merged_updates_df, [table.date_column], "count(*)").collect()
        )
        if counts_by_date:
            keys_df = broadcast_if_small(
                merged_updates_df.select(*key_cols), sum(counts_by_date.values())
            )
            matched_df, unmatched_df = split_by_keys(
                table.read(counts_by_date), keys_df
            )
            table.replace_dates(
                merge_fn(matched_df.unionByName(merged_updates_df)),
                counts_by_date,
                label,
                keeping=unmatched_df,
            )
    return sorted(counts_by_date)


def refresh_keys(
    state_table: ParquetTable,
    result_table: ParquetTable,
    batch_df: DataFrame,
    key_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    result_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Update the state and result tables for the keys in ``batch_df``, copying other rows unchanged.

    ``merge_fn`` computes the new state for those keys from their existing state and the batch, and
    ``result_fn`` computes their results from the new state. A batch may be replayed, so ``merge_fn``
    must be idempotent.
    """
    with scratch_scope():
        keys_df = materialize_lookup(batch_df.select(key_col).distinct())
        matched_df, unmatched_df = split_by_keys(state_table.read(), keys_df)
        new_state_df = materialize(merge_fn(matched_df.unionByName(batch_df)))
        state_table.replace(unmatched_df.unionByName(new_state_df))
        _, unmatched_results_df = split_by_keys(result_table.read(), keys_df)
        result_table.replace(
            unmatched_results_df.unionByName(
                result_fn(new_state_df).select(*result_table.schema.names)
            )
        )
