"""Aggregate expressions that distinguish a constant column from one that varies only by floating-point noise."""

from __future__ import annotations


def has_variation(value: str) -> str:
    """Return a predicate that is true for groups with at least two distinct values."""
    return f"(min({value}) < max({value}))"


def safe_stddev(value: str) -> str:
    """Return the sample standard deviation: exactly zero for a constant column, null for fewer than two values."""
    return f"CASE WHEN {has_variation(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def safe_corr(x: str, y: str) -> str:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    corr_expr = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) * var_pop({y})))"
    return f"IF({has_variation(x)} AND {has_variation(y)}, {corr_expr}, NULL)"
