"""Cross-sectional z-scores per date.

A window partitioned by date would put a whole cross-section in one task. Instead, the statistics are
aggregated and joined back, which avoids shuffling the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.aggregates import safe_stddev
from factorloom.functions.scalars import clip, double
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import (
    materialize_small_lookup,
    broadcast_if_small,
    get_date_span_days,
)


def _mean_stddev_exprs(measures: Sequence[str]) -> list[str]:
    return [
        stat
        for m in measures
        for stat in (f"avg({m}) AS {m}_mean", f"{safe_stddev(m)} AS {m}_deviation")
    ]


def _zscore_exprs(measures: Sequence[str]) -> list[str]:
    return [f"try_divide({m} - {m}_mean, {m}_deviation) AS {m}_z" for m in measures]


def compute_cross_section_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the non-null count, mean and sample standard deviation per date and measure."""
    stats_df = aggregate(
        df,
        ["trade_date"],
        *_mean_stddev_exprs(measures),
        *(f"count({m}) AS {m}_count" for m in measures),
    )
    stack_args = ", ".join(
        f"'{m}', {m}_count, {m}_mean, {m}_deviation" for m in measures
    )
    return stats_df.selectExpr(
        "trade_date",
        f"stack({len(measures)}, {stack_args}) AS (measure_name, value_count, mean_value, stddev_value)",
    )


def with_zscores(
    df: DataFrame, measures: Sequence[str], max_dates: int | None = None
) -> DataFrame:
    """Add ``<measure>_z`` for each measure, null on dates with fewer than two distinct values.

    Pass ``max_dates``, an upper bound on the number of dates, to avoid an extra scan.
    """
    stats_df = aggregate(df, ["trade_date"], *_mean_stddev_exprs(measures))
    lookup_df = broadcast_if_small(
        stats_df, get_date_span_days(df) if max_dates is None else max_dates
    )
    return df.join(lookup_df, "trade_date").selectExpr(
        *df.columns, *_zscore_exprs(measures)
    )


def with_iterated_zscores(
    df: DataFrame, measures: Sequence[str], limit: float = 3.0, num_passes: int = 10
) -> DataFrame:
    """Add ``<measure>_z`` by standardizing, then clipping to +/- ``limit`` and restandardizing ``num_passes`` times.

    Clipping a z-score is equivalent to clipping the value at mean +/- limit * stddev, and successive
    clips compose into a single clip. Each pass therefore only tightens two bounds per date, without
    shuffling or rewriting the input rows. Values and bounds are expressed as offsets from a centre
    that tracks the mean: on dates where nearly all values are equal, the bounds converge to a range
    narrower than the floating-point precision of the values.
    """
    state_cols = [
        f"{m}_{suffix}" for m in measures for suffix in ("centre", "floor", "ceiling")
    ]
    clipped_exprs = [
        f"{clip(f'({m} - {m}_centre)', f'{m}_floor', f'{m}_ceiling')} AS {m}_held"
        for m in measures
    ]
    agg_exprs = [
        *_mean_stddev_exprs([f"{m}_held" for m in measures]),
        *(f"first({c}) AS {c}" for c in state_cols),
    ]

    def compute_clipped_stats(bounded_df: DataFrame) -> DataFrame:
        return materialize_small_lookup(
            aggregate(
                bounded_df.selectExpr("*", *clipped_exprs), ["trade_date"], *agg_exprs
            )
        )

    def next_state_exprs(m: str) -> tuple[str, str, str]:
        centre = f"({m}_centre + {m}_held_mean)"
        half_width = f"{double(limit)} * {m}_held_deviation"
        return (
            f"{centre} AS {m}_centre",
            f"greatest({m}_floor, {m}_held_mean - {half_width}) - ({centre} - {m}_centre) AS {m}_floor",
            f"least({m}_ceiling, {m}_held_mean + {half_width}) - ({centre} - {m}_centre) AS {m}_ceiling",
        )

    initial_state_exprs = (
        f"{double(0 if name.endswith('_centre') else None)} AS {name}"
        for name in state_cols
    )
    stats_df = compute_clipped_stats(df.selectExpr("*", *initial_state_exprs))
    for _ in range(num_passes):
        bounds_df = stats_df.selectExpr(
            "trade_date", *(expr for m in measures for expr in next_state_exprs(m))
        )
        stats_df = compute_clipped_stats(df.join(bounds_df, "trade_date"))
    zscore_exprs = (
        f"try_divide({m}_held - {m}_held_mean, {m}_held_deviation) AS {m}_z"
        for m in measures
    )
    return (
        df.join(stats_df, "trade_date")
        .selectExpr("*", *clipped_exprs)
        .selectExpr(*df.columns, *zscore_exprs)
    )
