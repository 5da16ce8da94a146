"""Exact, linearly interpolated quantiles for columns too large for a single task.

Spark's ``percentile`` collects every distinct value in one task. This module first narrows the range
that contains the target value, then counts the values below that range and sorts only the few inside
it. The full column is scanned a few times but never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor, inf
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorloom.functions.scalars import double
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import materialize_small_lookup, materialize_lookup
from factorloom.operators.slicing import with_slices
from factorloom.session import materialize, get_max_rows_per_task

# Cap the partition count, because a single task merges the quantile sketches of all partitions.
MAX_SKETCHES = 4096

# The relative rank error of a sketch is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY

_MIN_BUCKETS = 16
_TARGET_KEY = ("trade_date", "name", "fraction")


class _Bracket(NamedTuple):
    """Inclusive lower and upper bounds, taken from the data, on the value at a target position."""

    low: float
    high: float

    def inside(self) -> str:
        return f"value > {double(self.low)} AND value < {double(self.high)}"

    def tally(self, *, with_values: bool) -> str:
        low, high = double(self.low), double(self.high)
        return f"""struct(
            count_if(value < {low}) AS below_low, count_if(value <= {low}) AS up_to_low,
            count_if(value < {high}) AS below_high, count_if(value <= {high}) AS up_to_high,
            sort_array(collect_list(value) FILTER (WHERE {with_values} AND {self.inside()})) AS inside)"""


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute quantiles of the non-null values. The p-quantile of n values is at position (n - 1) * p."""
    return exact_quantiles_with_agg(df, column, probabilities, "NULL")[0]


def exact_quantiles_with_agg(
    df: DataFrame, column: str, probabilities: Sequence[float], agg_expr: str
) -> tuple[list[float | None], Any]:
    """Return ``exact_quantiles`` and the result of ``agg_expr``, evaluated over all rows during the first scan."""
    with_value = df.withColumn("value", F.expr(column))
    count, endpoints, agg_result = _compute_sketch(with_value, probabilities, agg_expr)
    if not count:
        return [None] * len(probabilities), agg_result
    positions = [(count - 1) * probability for probability in probabilities]
    values = with_value.select("value").filter("value IS NOT NULL")
    adjacent_values = _get_values_at_positions(
        values, [[floor(pos), ceil(pos)] for pos in positions], count, endpoints
    )
    quantiles = [
        low + (high - low) * (pos - floor(pos))
        for pos, (low, high) in zip(positions, adjacent_values)
    ]
    return quantiles, agg_result


def _compute_sketch(
    values: DataFrame, probabilities: Sequence[float], *agg_exprs: str
) -> Row:
    """Return the value count, the endpoints of the full range and each quantile's bracket, and any ``agg_exprs``."""
    bracket_probabilities = [
        min(1.0, max(0.0, p + sign * _BRACKET_MARGIN))
        for p in probabilities
        for sign in (-1, 1)
    ]
    sketch_expr = f"percentile_approx(value, array({', '.join(map(double, [0, 1, *bracket_probabilities]))}), {_SKETCH_ACCURACY})"
    return (
        values.coalesce(MAX_SKETCHES)
        .selectExpr("count(value)", sketch_expr, *agg_exprs)
        .first()
    )


def _build_brackets(count: int, endpoints: list[float]) -> list[_Bracket]:
    full_range, *brackets = map(_Bracket, endpoints[::2], endpoints[1::2])
    # For small inputs the margin may not span adjacent values, so fall back to the full range.
    return brackets if count >= _SKETCH_ACCURACY else [full_range] * len(brackets)


def _get_values_at_positions(
    values: DataFrame,
    position_groups: list[list[int]],
    count: int,
    endpoints: list[float],
) -> list[list[float]]:
    """Return the values at each group of adjacent, zero-based positions in sort order.

    Values equal to a bracket endpoint are counted rather than collected, so heavy duplication adds no cost.
    """
    brackets = _build_brackets(count, endpoints)
    fits_in_task = (
        count < _SKETCH_ACCURACY
        or 3 * _BRACKET_MARGIN * count <= get_max_rows_per_task(values.sparkSession)
    )
    bracket_stats = values.selectExpr(
        *(bracket.tally(with_values=fits_in_task) for bracket in brackets)
    ).first()
    results = []
    for positions, bracket, stats in zip(position_groups, brackets, bracket_stats):
        if positions[0] < stats.below_low or positions[-1] >= stats.up_to_high:
            raise RuntimeError(
                "The values changed between two scans, so their quantiles can't be found."
            )
        inner_positions = [
            position - stats.up_to_low
            for position in positions
            if stats.up_to_low <= position < stats.below_high
        ]
        if fits_in_task or not inner_positions:
            inner_values = [stats.inside[position] for position in inner_positions]
        else:
            narrowed = materialize(values.filter(bracket.inside()))
            probability = inner_positions[0] / (stats.below_high - stats.up_to_low)
            [inner_values] = _get_values_at_positions(
                narrowed, [inner_positions], *_compute_sketch(narrowed, [probability])
            )
        low_count = sum(position < stats.up_to_low for position in positions)
        results.append(
            [bracket.low] * low_count
            + inner_values
            + [bracket.high] * (len(positions) - low_count - len(inner_values))
        )
    return results


def expanding_quantiles(
    df: DataFrame, column: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute the named quantiles for each ``trade_date`` over all values on or before that date.

    Each date has its own *targets*: the positions on either side of each quantile. Each target belongs
    to a *cell*, a range of values. All cells are narrowed in shared passes until they contain few
    distinct values. Dates before the first non-null value are omitted.
    """
    dated_values = df.selectExpr("trade_date", f"{column} AS value")
    cumulative_counts = materialize_small_lookup(
        aggregate(dated_values, ["trade_date"], "count(value) AS added").selectExpr(
            "trade_date",
            "sum(added) OVER (ORDER BY trade_date) AS value_count",
            "0 AS cell",
        )
    )
    date_count, candidate_count = cumulative_counts.selectExpr(
        "count(*)", "coalesce(max(value_count), 0)"
    ).first()
    targets = _build_initial_targets(cumulative_counts, probabilities)
    candidates = dated_values.filter("value IS NOT NULL").selectExpr(
        "0 AS cell", "trade_date", "value", "1L AS copies"
    )

    # Each target is checked against every bucket in its cell, so use fewer buckets when there are more dates.
    buckets_per_cell = max(
        _MIN_BUCKETS, get_max_rows_per_task(df.sparkSession) // max(date_count, 500)
    )
    max_cardinality = candidate_count
    prev_max_cardinality = inf
    while buckets_per_cell < max_cardinality < prev_max_cardinality:
        slice_size = max(max_cardinality / buckets_per_cell, buckets_per_cell / 2)
        sliced = with_slices(
            candidates, "value", candidate_count, ceil(candidate_count / slice_size)
        )
        # Cell and slice are both monotonic in the value, so their sum uniquely identifies the pair.
        next_cell_expr = "cell + slice AS cell"
        targets = materialize_lookup(
            _locate_targets(targets, sliced, "slice").selectExpr(
                *_TARGET_KEY, next_cell_expr, "position"
            )
        )
        matched = sliced.selectExpr(
            next_cell_expr, "trade_date", "value", "copies"
        ).join(targets, "cell", "left_semi")
        candidates = materialize(
            aggregate(matched, ["cell", "trade_date", "value"], "sum(copies) AS copies")
        )
        cell_stats = aggregate(
            candidates, ["cell"], "count(*) AS size", "count(DISTINCT value) AS width"
        )
        prev_max_cardinality = max_cardinality
        candidate_count, max_cardinality = cell_stats.selectExpr(
            "sum(size)", "max(width)"
        ).first()

    def interpolation_expr(name: str) -> str:
        name_filter = f"FILTER (WHERE name = '{name}')"
        return f"min(value) {name_filter} + (max(value) {name_filter} - min(value) {name_filter}) * max(fraction) {name_filter} AS {name}"

    return aggregate(
        _locate_targets(targets, candidates, "value"),
        ["trade_date"],
        *map(interpolation_expr, probabilities),
    )


def _build_initial_targets(
    cumulative_counts: DataFrame, probabilities: dict[str, float]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', (value_count - 1) * {double(p)}"
        for name, p in probabilities.items()
    )
    return (
        cumulative_counts.filter("value_count > 0")
        .selectExpr(
            "trade_date",
            "cell",
            f"stack({len(probabilities)}, {stack_args}) AS (name, place)",
        )
        .selectExpr(
            "* EXCEPT (place)",
            "place - floor(place) AS fraction",
            "explode(array(floor(place), ceil(place))) AS position",
        )
    )


def _locate_targets(
    targets: DataFrame, candidates: DataFrame, bucket_col: str
) -> DataFrame:
    """Find the bucket (``bucket_col``) of its cell that contains each target, and the target's position in it.

    Target dates are unioned with each bucket's per-date counts, so a running sum gives the number of
    values in the bucket as of each target date.
    """
    counts = materialize_lookup(
        aggregate(
            candidates, ["cell", bucket_col, "trade_date"], "sum(copies) AS copies"
        )
    )
    probes = (
        targets.select("cell", "trade_date")
        .distinct()
        .join(counts.select("cell", bucket_col).distinct(), "cell")
    )
    cumulative_frame = "ROWS UNBOUNDED PRECEDING"
    running_count_expr = f"sum(copies) OVER (PARTITION BY {bucket_col}, cell ORDER BY trade_date, copies NULLS LAST {cumulative_frame})"
    bucket_offset_expr = f"sum(known) OVER (PARTITION BY trade_date, cell ORDER BY {bucket_col} {cumulative_frame}) - known"
    return (
        probes.unionByName(counts, allowMissingColumns=True)
        .selectExpr("*", f"{running_count_expr} AS known")
        .filter("copies IS NULL AND known > 0")
        .selectExpr("*", f"{bucket_offset_expr} AS before")
        .join(targets, ["cell", "trade_date"])
        .filter("position >= before AND position < before + known")
        .selectExpr(*_TARGET_KEY, "cell", bucket_col, "position - before AS position")
    )
