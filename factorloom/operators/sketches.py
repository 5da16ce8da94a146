"""Sketch-based approximate statistics for monitoring, designed for a single scan with minimal shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from factorloom.functions.scalars import all_not_null, double, month_start
from factorloom.operators.grouping import aggregate
from factorloom.operators.quantiles import MAX_SKETCHES
from factorloom.operators.winsorize import RETURN_COL, TAIL_PROBABILITIES
from factorloom.schemas import FEATURES


def approx_return_bounds(raw: DataFrame, relative_error: float = 0.0002) -> DataFrame:
    """Return one row with the non-null return count and winsorization bounds within ``relative_error`` in rank."""
    percentile_expr = f"percentile_approx({RETURN_COL}, array({', '.join(map(double, TAIL_PROBABILITIES))}), {ceil(1 / relative_error)})"
    stats_df = raw.coalesce(MAX_SKETCHES).selectExpr(
        f"count({RETURN_COL}) AS value_count", f"{percentile_expr} AS bounds"
    )
    return stats_df.selectExpr(
        "value_count", "bounds[0] AS lower_bound", "bounds[1] AS upper_bound"
    )


def approx_feature_quantiles(
    features: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per date and feature, within ``relative_error`` in rank."""
    sketch_exprs = ", ".join(
        f"""struct('{name}' AS feature_name, count({name}) AS value_count,
                   percentile_approx({name}, array(0.01D, 0.5D, 0.99D), {ceil(1 / relative_error)}) AS at)"""
        for name in FEATURES
    )
    return (
        aggregate(
            features.coalesce(MAX_SKETCHES),
            ["trade_date"],
            f"array({sketch_exprs}) AS sketches",
        )
        .selectExpr("trade_date", "inline(sketches)")
        .filter("value_count > 0")
        .selectExpr("* EXCEPT (at)", "at[0] AS p01", "at[1] AS p50", "at[2] AS p99")
    )


def approx_symbol_coverage(quotes: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return each month's quote count with its monthly and cumulative distinct symbol estimates.

    The estimates use HyperLogLog and have a standard error of 0.8% at the default ``log2_buckets``.
    """
    monthly_df = aggregate(
        quotes.filter(all_not_null(["symbol", "quoted_at"])),
        [f"{month_start('quoted_at')} AS month_start"],
        "count(*) AS row_count",
        # Hash symbols first because the HLL sketch ignores empty strings.
        f"hll_sketch_agg(xxhash64(symbol), {log2_buckets}) AS symbols",
    )
    return monthly_df.selectExpr(
        "month_start",
        "row_count",
        "hll_sketch_estimate(symbols) AS symbol_estimate",
        "hll_sketch_estimate(hll_union_agg(symbols) OVER (ORDER BY month_start)) AS cumulative_estimate",
    )


def approx_frequent_symbols(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every symbol with at least ``min_share`` of the quotes, and none below half that share.

    The sketch is sized to keep the error under a tenth of ``min_share``, and the filter threshold is
    midway between the two limits.
    """
    top_k_df = (
        quotes.coalesce(MAX_SKETCHES)
        .filter("symbol IS NOT NULL")
        .selectExpr(
            "count(*) AS total_rows",
            f"approx_top_k(symbol, {ceil(2 / min_share)}, {ceil(40 / min_share)}) AS busiest",
        )
    )
    exploded_df = top_k_df.selectExpr(
        "inline(busiest) AS (symbol, row_estimate)", "total_rows"
    )
    return exploded_df.filter(
        f"row_estimate >= {double(0.75 * min_share)} * total_rows"
    )
