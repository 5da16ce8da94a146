"""Aggregate individual trades into monthly bars and last known prices.

The feed can be heavily skewed by symbol, so trades are always aggregated and never windowed directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, day, date_array, month_start
from factorloom.operators.grouping import aggregate
from factorloom.schemas import BAR_FIELDS

BAR_KEY = ("symbol", "trade_date")
BAR_COLUMNS = (*BAR_KEY, *BAR_FIELDS, "quote_count")


def _start_of_day_expr(value: date) -> str:
    return f"CAST({day(value)} AS TIMESTAMP_NTZ)"


def filter_closed_months(quotes: DataFrame, as_of: date) -> DataFrame:
    """Keep quotes that were published before ``as_of`` and belong to a month that had ended by then."""
    return quotes.filter(
        f"published_at < {_start_of_day_expr(as_of)} AND quoted_at < {_start_of_day_expr(as_of.replace(day=1))}"
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Drop quotes with a null symbol, timestamp or price, deduplicate, and add the month as ``trade_date``."""
    return (
        quotes.filter(all_not_null(["symbol", "quoted_at", "price"]))
        .drop("published_at")
        .distinct()
        .selectExpr("*", f"{month_start('quoted_at')} AS trade_date")
    )


def build_partial_bars_by_published_month(quotes: DataFrame) -> DataFrame:
    """Apply ``build_partial_bars`` per ``published_month`` in a single scan of the quotes."""
    with_published_month = quotes.selectExpr(
        "*", f"{month_start('published_at')} AS published_month"
    )
    return build_partial_bars(
        clean_quotes(with_published_month), ["published_month", *BAR_KEY]
    )


def build_partial_bars(
    cleaned_quotes: DataFrame, group_by: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Aggregate one batch of cleaned quotes into partial bars that ``merge_bars`` can combine."""
    return _flatten_open_close(
        aggregate(
            cleaned_quotes,
            group_by,
            "min(struct(quoted_at AS opened_at, quote_id AS opening_id, price AS open_price)) AS opening",
            """max(struct(quoted_at AS closed_at, quote_id AS closing_id,
                          price AS close_price, adj_price AS adj_close)) AS closing""",
            "max(price) AS high_price",
            "min(price) AS low_price",
            "sum(volume) AS volume",
            "count(*) AS quote_count",
            "1L AS load_count",
        )
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars per symbol and month. They must come from disjoint quotes but can be in any order."""
    return _flatten_open_close(
        aggregate(
            parts,
            BAR_KEY,
            "min(struct(opened_at, opening_id, open_price)) AS opening",
            "max(struct(closed_at, closing_id, close_price, adj_close)) AS closing",
            "max(high_price) AS high_price",
            "min(low_price) AS low_price",
            *(
                f"sum({name}) AS {name}"
                for name in ("volume", "quote_count", "load_count")
            ),
        )
    )


def _flatten_open_close(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("* EXCEPT (opening, closing)", "opening.*", "closing.*")


def build_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Build OHLCV bars per symbol and month. Timestamp ties are broken by quote ID."""
    return build_partial_bars(clean_quotes(quotes)).selectExpr(*BAR_COLUMNS)


def get_last_known_prices(
    quotes: DataFrame, universe: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the latest trade executed and published before each run date, for every tracked symbol.

    Each quote is assigned to the first run it is visible to and aggregated there, so the forward fill
    to later runs only processes one row per symbol and run.
    """
    sorted_dates = sorted(set(run_dates))
    first_run_cases = " ".join(
        f"WHEN known_at < {_start_of_day_expr(run_date)} THEN {day(run_date)}"
        for run_date in sorted_dates
    )
    visible_quotes = (
        quotes.filter(all_not_null(["symbol", "price"]))
        .filter(
            f"quoted_at < {_start_of_day_expr(sorted_dates[-1])} AND published_at < {_start_of_day_expr(sorted_dates[-1])}"
        )
        .selectExpr("*", "greatest(quoted_at, published_at) AS known_at")
    )
    latest_per_run = aggregate(
        visible_quotes,
        ["symbol", f"CASE {first_run_cases} END AS run_date"],
        "max(struct(quoted_at, quote_id, price)) AS newest",
    )
    return (
        universe.selectExpr(
            "symbol", f"explode({date_array(sorted_dates)}) AS run_date"
        )
        .join(latest_per_run, ["symbol", "run_date"], "left")
        .selectExpr(
            "run_date",
            "symbol",
            "max(newest) OVER (PARTITION BY symbol ORDER BY run_date) AS known",
        )
        .selectExpr(
            "run_date",
            "symbol",
            "known.quote_id",
            "known.price",
            "datediff(run_date, CAST(known.quoted_at AS DATE)) AS age_days",
        )
    )
