"""Transformations for provider downloads, where each row holds the bars of many symbols for one date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, day, date_array, relative_change
from factorloom.operators.cleaning import conform_to_schema, nullify_non_finite
from factorloom.operators.grouping import aggregate, collect_distinct_dates, keep_last
from factorloom.schemas import BAR_FIELDS, BARS

IS_COMPLETE_BAR = all_not_null(BAR_FIELDS)

# A run looks back two calendar months, which covers its latest bar and the previous one.
TRAILING_MONTHS = 2

# Default mapping from bar columns to the field names in a provider's wide-format DataFrame.
PROVIDER_FIELDS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


def filter_trailing_window(
    downloads: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return downloads dated within their run's trailing window, limited to the ``as_of`` run if given."""
    runs_df = (
        downloads if as_of is None else downloads.filter(f"run_date = {day(as_of)}")
    )
    return runs_df.filter(
        f"trade_date > add_months(run_date, -{TRAILING_MONTHS}) AND trade_date <= run_date"
    )


def explode_entries(downloads: DataFrame) -> DataFrame:
    """Explode ``bars`` into one row per entry, with a 1-based ``entry_no``. Duplicate rows are kept."""
    exploded_df = downloads.selectExpr(
        "download_id", "trade_date", "run_date", "posexplode(bars) AS (position, bar)"
    )
    return nullify_non_finite(
        exploded_df.selectExpr(
            "download_id", "trade_date", "position + 1 AS entry_no", "run_date", "bar.*"
        )
    )


def unpivot_downloads(downloads: DataFrame) -> DataFrame:
    """Return one row per distinct ``bars`` entry, with an ``is_complete`` flag.

    Deduplication runs after the explode, so a large array is never shuffled as a single value.
    """
    return (
        explode_entries(downloads)
        .distinct()
        .selectExpr("*", f"{IS_COMPLETE_BAR} AS is_complete")
    )


def unpivot_symbol_columns(
    wide_df: DataFrame, field_mapping: Mapping[str, str] = PROVIDER_FIELDS
) -> DataFrame:
    """Unpivot a DataFrame with ``trade_date`` and one struct column per symbol into one row per bar."""
    long_df = wide_df.unpivot("trade_date", None, "symbol", "bar")
    renamed_df = long_df.selectExpr(
        "trade_date",
        "symbol",
        *(f"bar.`{field_mapping[name]}` AS {name}" for name in BAR_FIELDS),
    )
    return conform_to_schema(renamed_df, BARS)


def bars_to_download(bars: DataFrame, run_date: date) -> DataFrame:
    """Convert monthly bars, which must be unique by symbol and date, to the monthly run's download schema."""
    entry_expr = f"struct(symbol, {', '.join(BAR_FIELDS)})"
    return bars.selectExpr(
        "0L AS download_id",
        f"{day(run_date)} AS run_date",
        "trade_date",
        f"array({entry_expr}) AS bars",
    )


def get_latest_bars_per_run(
    downloads: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Deduplicate bars by run, symbol and date, keeping the last entry from the latest retry."""
    entries_df = explode_entries(filter_trailing_window(downloads, as_of)).filter(
        "symbol IS NOT NULL"
    )
    latest_df = keep_last(
        entries_df, ["run_date", "symbol", "trade_date"], ["download_id", "entry_no"]
    )
    return latest_df.selectExpr("run_date", "symbol", "trade_date", *BAR_FIELDS)


def find_rejected_symbols(
    downloads: DataFrame, universe: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Find universe symbols in each run that lack the two complete bars needed for a return, with the reason."""
    run_dates = (
        collect_distinct_dates(downloads, "run_date") if as_of is None else [as_of]
    )
    expected_df = universe.selectExpr(
        f"explode({date_array(run_dates)}) AS run_date", "symbol"
    )
    bar_counts_df = aggregate(
        get_latest_bars_per_run(downloads, as_of),
        ["run_date", "symbol"],
        "count(*) AS bars",
        f"count_if({IS_COMPLETE_BAR}) AS complete",
    )
    return (
        expected_df.join(bar_counts_df, ["run_date", "symbol"], "left")
        .filter("coalesce(complete, 0) < 2")
        .selectExpr(
            "run_date",
            "symbol",
            "coalesce(bars, 0) AS bar_count",
            "coalesce(complete, 0) AS complete_count",
            """CASE WHEN bars IS NULL THEN 'not_delivered'
                    WHEN complete = 0 THEN 'no_complete_bar'
                    ELSE 'short_history' END AS reason""",
        )
    )


def find_bar_revisions(downloads: DataFrame) -> DataFrame:
    """Find bars whose close price differs between their first and last download."""
    versions_df = aggregate(
        explode_entries(downloads).filter(all_not_null(["symbol", "close_price"])),
        ["symbol", "trade_date", "download_id"],
        "max_by(close_price, entry_no) AS close_price",
    )
    first_last_df = aggregate(
        versions_df,
        ["symbol", "trade_date"],
        "count(*) AS version_count",
        "min_by(close_price, download_id) AS first_close",
        "max_by(close_price, download_id) AS last_close",
    )
    return first_last_df.filter("first_close != last_close").selectExpr(
        "*", f"{relative_change('last_close', 'first_close')} AS revision"
    )
