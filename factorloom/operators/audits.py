"""Data quality reports for issues in the raw history that would silently distort the factors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factorloom.functions.factors import LOOKBACK_PERIODS
from factorloom.functions.scalars import (
    double,
    finite_or_null,
    month_index,
    month_start,
    relative_change,
)
from factorloom.operators.grouping import TICKER_WINDOW_SPEC, aggregate
from factorloom.schemas import KEY

NUMERIC_FIELDS = ("generic", "volume", "return_generic", "return_adj_generic")

_HISTORY_WINDOW = f"OVER ({TICKER_WINDOW_SPEC})"


def profile_values(uncleaned_df: DataFrame) -> DataFrame:
    """Return null, non-finite and zero counts and the finite min and max for each date and numeric field.

    Unlike other operators, this expects input that still contains NaN and infinity.
    """

    def build_profile_expr(field: str) -> str:
        return f"""struct(
            '{field}' AS field_name,
            count(*) AS row_count,
            count_if({field} IS NULL) AS null_count,
            count({field}) - count({finite_or_null(field)}) AS non_finite_count,
            count_if({field} = 0) AS zero_count,
            CAST(min({finite_or_null(field)}) AS DOUBLE) AS min_value,
            CAST(max({finite_or_null(field)}) AS DOUBLE) AS max_value)"""

    by_date_df = aggregate(
        uncleaned_df,
        ["trade_date"],
        f"array({', '.join(map(build_profile_expr, NUMERIC_FIELDS))}) AS fields",
    )
    return by_date_df.selectExpr("trade_date", "inline(fields)")


def find_history_gaps(raw: DataFrame) -> DataFrame:
    """Find consecutive rows of a ticker with at least one full calendar month missing between them."""
    return (
        raw.selectExpr(
            "ticker",
            f"lag(trade_date) {_HISTORY_WINDOW} AS previous_date",
            "trade_date AS next_date",
        )
        .selectExpr(
            "*",
            f"{month_index('next_date')} - {month_index('previous_date')} - 1 AS missing_months",
        )
        .filter("missing_months > 0")
    )


def panel_coverage(raw: DataFrame) -> DataFrame:
    """Count the tickers per month that are present, new, last seen, or have enough history for every factor.

    Each ticker is counted on its last row of the month, so sums can replace distinct counts.
    """
    sequenced_df = raw.selectExpr(
        "trade_date",
        f"row_number() {_HISTORY_WINDOW} AS row_no",
        f"lead(trade_date) {_HISTORY_WINDOW} AS next_date",
    ).selectExpr(
        "*",
        f"{month_start('next_date')} IS DISTINCT FROM {month_start('trade_date')} AS ends_month",
    )
    conditions = {
        "ticker_count": "ends_month",
        "new_count": "row_no = 1",
        "final_count": "next_date IS NULL",
        "seasoned_count": f"ends_month AND row_no > {LOOKBACK_PERIODS}",
    }
    by_date_df = aggregate(
        sequenced_df,
        ["trade_date"],
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items()),
    )
    return aggregate(
        by_date_df,
        [f"{month_start('trade_date')} AS month_start"],
        "count(*) AS date_count",
        *(f"sum({name}) AS {name}" for name in conditions),
    )


def find_return_mismatches(raw: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Find rows whose stored return differs from the price-implied return by more than ``tolerance``."""
    return (
        raw.selectExpr(
            "*",
            f"lag(trade_date) {_HISTORY_WINDOW} AS previous_date",
            f"lag(generic) {_HISTORY_WINDOW} AS previous",
        )
        .selectExpr(
            *KEY,
            "previous_date",
            "return_generic",
            f"{relative_change('generic', 'previous')} AS implied_return",
        )
        .filter(f"abs(return_generic - implied_return) > {double(tolerance)}")
    )


def find_stale_price_runs(raw: DataFrame, min_rows: int = 3) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows with the same price. A null price ends a run."""
    numbered_df = raw.selectExpr(
        "*", f"generic IS DISTINCT FROM lag(generic) {_HISTORY_WINDOW} AS moved"
    ).selectExpr(
        "*",
        f"count_if(moved) OVER ({TICKER_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING) AS run_no",
    )
    runs_df = aggregate(
        numbered_df.filter("generic IS NOT NULL"),
        ["ticker", "run_no"],
        "min(trade_date) AS first_date",
        "max(trade_date) AS last_date",
        "min(generic) AS price",
        "count(*) AS row_count",
        "count_if(volume > 0) AS traded_count",
    )
    return runs_df.filter(f"row_count >= {min_rows}").drop("run_no")
