"""Convert bars keyed by provider symbol into raw rows of monthly returns keyed by ISIN.

Bars must be unique by ``series`` and date. A series is a symbol, or a symbol within one run.
The universe grows with the market, so it has no broadcast hint; Spark picks the join strategy by size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from factorloom.functions.scalars import relative_change
from factorloom.operators.downloads import IS_COMPLETE_BAR, get_latest_bars_per_run
from factorloom.operators.grouping import keep_first, keep_last
from factorloom.operators.lookups import materialize_lookup, split_by_keys
from factorloom.schemas import KEY, RAW

# The security type assigned to loaded rows.
SECURITY_TYPE = "Ordinary Shares"


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with every field populated, even fields unused by returns, since incomplete bars are unreliable."""
    return bars.filter(IS_COMPLETE_BAR)


def filter_tracked_symbols(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in the universe."""
    return bars.join(universe, "symbol", "left_semi")


def with_ticker(
    bars: DataFrame, universe: DataFrame, *, keep_untracked: bool = False
) -> DataFrame:
    """Add ``ticker``: the symbol's ISIN, falling back to the symbol if the ISIN is unknown."""
    joined = bars.join(universe, "symbol", "left" if keep_untracked else "inner")
    return joined.selectExpr(*bars.columns, "coalesce(isin, symbol) AS ticker")


def with_returns(bars: DataFrame, series: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute each bar's returns relative to the previous bar in its series, regardless of any date gap.

    Adds unadjusted and adjusted returns, ``previous_date`` (null for a first bar), ``is_latest`` and ``bar_count``.
    """
    partition_clause = f"PARTITION BY {', '.join(series)}"
    window = f"OVER ({partition_clause} ORDER BY trade_date)"
    lagged = bars.selectExpr(
        "*",
        f"lag(trade_date) {window} AS previous_date",
        f"lag(close_price) {window} AS previous_close",
        f"lag(adj_close) {window} AS previous_adj_close",
        f"lead(trade_date) {window} IS NULL AS is_latest",
        f"count(*) OVER ({partition_clause}) AS bar_count",
    )
    return lagged.selectExpr(
        "* EXCEPT (previous_close, previous_adj_close)",
        f"{relative_change('close_price', 'previous_close')} AS return_generic",
        f"{relative_change('adj_close', 'previous_adj_close')} AS return_adj_generic",
    )


def raw_rows(returns: DataFrame, dedup_key: Sequence[str]) -> DataFrame:
    """Project bars that have a ticker and a previous bar onto the raw schema plus the ``dedup_key`` columns.

    If several listings of a security share a ``dedup_key``, the one with the smallest symbol is kept.
    """
    columns = list(dict.fromkeys([*RAW.names, *dedup_key]))
    listings = returns.filter("previous_date IS NOT NULL").withColumnRenamed(
        "close_price", "generic"
    )
    deduplicated = keep_first(
        listings.selectExpr("symbol", *(c for c in columns if c != "security_type")),
        dedup_key,
        ["symbol"],
    )
    return deduplicated.selectExpr(
        "*", f"'{SECURITY_TYPE}' AS security_type"
    ).selectExpr(*columns)


def compute_run_deltas(
    downloads: DataFrame, universe: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one raw row, with its ``run_date``, per run and tracked security that has two complete bars."""
    bars = with_ticker(
        filter_complete_bars(get_latest_bars_per_run(downloads, as_of)), universe
    )
    return raw_rows(
        with_returns(bars, ["symbol", "run_date"]).filter("is_latest"),
        ["ticker", "run_date"],
    )


def compute_monthly_delta(
    downloads: DataFrame, universe: DataFrame, as_of: date
) -> DataFrame:
    """Compute the latest monthly return of each tracked security from the run on ``as_of``."""
    return compute_run_deltas(downloads, universe, as_of).drop("run_date")


def get_latest_bar_versions(bar_history: DataFrame) -> DataFrame:
    """Return the latest version of each bar."""
    return keep_last(bar_history, ["symbol", "trade_date"], ["bar_id"]).drop("bar_id")


def compute_return_history(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute a raw row for every complete bar of each tracked symbol, except its first."""
    return raw_rows(
        with_returns(with_ticker(filter_complete_bars(bars), universe)), KEY
    )


def rekey_to_isin(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Rekey rows from symbol to ISIN, recording the previous key in ``old_ticker``.

    On a key conflict, a row already keyed by the ISIN takes precedence, then the smallest symbol. Only
    rows for the rekeyed symbols and their target ISINs are shuffled for deduplication.
    """
    isin_mapping = universe.filter("isin != symbol").selectExpr(
        "symbol AS ticker", "isin"
    )
    applicable_mapping = materialize_lookup(
        isin_mapping.join(raw.select("ticker").distinct(), "ticker", "left_semi")
    )
    affected_tickers = materialize_lookup(
        applicable_mapping.selectExpr(
            "explode(array(ticker, isin)) AS ticker"
        ).distinct()
    )
    affected, unaffected = split_by_keys(raw, affected_tickers)
    rekeyed = affected.join(applicable_mapping, "ticker", "left").selectExpr(
        *(
            "coalesce(isin, ticker) AS ticker" if name == "ticker" else name
            for name in raw.columns
        ),
        "IF(isin IS NULL, NULL, ticker) AS old_ticker",
    )
    return unaffected.unionByName(
        keep_first(rekeyed, KEY, ["old_ticker"]), allowMissingColumns=True
    )
