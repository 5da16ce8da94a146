"""Grouped aggregations. All of them reduce rows map-side before the shuffle, so hot keys don't cause skew."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICKER_WINDOW_SPEC = "PARTITION BY ticker ORDER BY trade_date"


def aggregate(rows: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy`` and ``agg`` with the keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def keep_last(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order_by`` order."""
    return _keep_one_per_key(rows, key, order_by, "max")


def keep_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order_by`` order. Nulls sort first."""
    return _keep_one_per_key(rows, key, order_by, "min")


def _keep_one_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in key and name not in order_by
    ]
    deduplicated = aggregate(
        rows,
        key,
        f"{agg_func}(struct({', '.join([*order_by, *other_columns])})) AS winner",
    )
    return deduplicated.selectExpr(
        *(name if name in key else f"winner.{name}" for name in rows.columns)
    )


def newest_rows(rows: DataFrame, series: str, count: int) -> DataFrame:
    """Return the latest ``count`` rows of each series. Rows must be unique by series and ``trade_date``."""
    recency_rank = F.expr(
        f"row_number() OVER (PARTITION BY {series} ORDER BY trade_date DESC)"
    )
    return (
        rows.withColumn("recency", recency_rank)
        .filter(f"recency <= {count}")
        .drop("recency")
    )


def latest_date(rows: DataFrame) -> date | None:
    """Return the maximum ``trade_date``, or None if there are no rows."""
    return rows.selectExpr("max(trade_date)").first()[0]


def collect_distinct_dates(
    rows: DataFrame, date_expr: str = "trade_date"
) -> list[date]:
    """Collect the distinct non-null dates in ascending order. The result is small regardless of row count."""
    distinct_dates = (
        rows.selectExpr(f"{date_expr} AS found").filter("found IS NOT NULL").distinct()
    )
    return sorted(row.found for row in distinct_dates.collect())
