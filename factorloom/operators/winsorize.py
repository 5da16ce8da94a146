"""Winsorize returns at their pooled percentiles so that bad ticks don't dominate the factors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from factorloom.functions.scalars import clip, double
from factorloom.operators.lookups import materialize_small_lookup
from factorloom.operators.quantiles import exact_quantiles, expanding_quantiles

RETURN_COL = "return_adj_generic"

# Returns are clipped to their 1st and 99th percentiles.
TAIL_PROBABILITIES = (0.01, 0.99)


class Bounds(NamedTuple):
    """The range that returns are clipped to. None leaves that side unbounded."""

    lower_bound: float | None
    upper_bound: float | None

    def clip(self, expr: str) -> str:
        """Return a SQL expression that clips ``expr`` to the bounds."""
        return clip(expr, double(self.lower_bound), double(self.upper_bound))


def compute_return_bounds(
    raw: DataFrame, probabilities: tuple[float, float] = TAIL_PROBABILITIES
) -> Bounds:
    """Compute exact percentiles of the adjusted returns, pooled across all tickers and dates."""
    return Bounds(*exact_quantiles(raw, RETURN_COL, probabilities))


def winsorize(raw: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Add the bound columns and ``clipped_return``. By default, the bounds are computed from ``raw``."""
    bounds = bounds or compute_return_bounds(raw)
    bound_exprs = (
        f"{double(value)} AS {name}" for name, value in bounds._asdict().items()
    )
    return raw.selectExpr(
        "*", *bound_exprs, f"{bounds.clip(RETURN_COL)} AS clipped_return"
    )


def winsorize_point_in_time(
    raw: DataFrame, probabilities: tuple[float, float] = TAIL_PROBABILITIES
) -> DataFrame:
    """Like ``winsorize``, but compute each row's bounds only from returns on or before its date."""
    bounds_df = expanding_quantiles(
        raw, RETURN_COL, dict(zip(Bounds._fields, probabilities))
    )
    return raw.join(
        materialize_small_lookup(bounds_df), "trade_date", "left"
    ).selectExpr("*", f"{clip(RETURN_COL, *Bounds._fields)} AS clipped_return")
