"""SQL literals and arithmetic expressions. Undefined results are null rather than NaN or an error."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import combinations


def double(value: float | None) -> str:
    """Return a double literal that preserves the full precision of ``value``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def day(value: date | None) -> str:
    """Return a date literal."""
    return "CAST(NULL AS DATE)" if value is None else f"DATE'{value.isoformat()}'"


def date_array(dates: Iterable[date]) -> str:
    """Return an array of date literals, cast so that an empty array has the same type."""
    return f"CAST(array({', '.join(map(day, dates))}) AS ARRAY<DATE>)"


def in_dates(column: str, dates: Collection[date]) -> str:
    """Return a predicate that is true where ``column`` is in ``dates``."""
    return f"{column} IN ({', '.join(map(day, sorted(dates)))})" if dates else "false"


def month_start(date_expr: str) -> str:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def month_index(date_expr: str) -> str:
    """Return an integer index that increases by one per calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def all_not_null(columns: Iterable[str]) -> str:
    """Return a predicate that is true where all ``columns`` are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinity with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < CAST('Infinity' AS DOUBLE), {value}, NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip ``value`` to the given bounds. Null values stay null, and null bounds are ignored."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def relative_change(current: str, previous: str) -> str:
    """Compute the simple return from ``previous`` to ``current``, or null if ``previous`` is zero."""
    return f"try_divide({current} - {previous}, {previous})"


def row_sum(values: Sequence[str]) -> str:
    """Return the row-wise sum, evaluated left to right, or null if any value is null."""
    return f"({' + '.join(values)})"


def mean(values: Sequence[str]) -> str:
    """Return the row-wise mean, or null if any value is null."""
    return f"({row_sum(values)} / {len(values)})"


def row_stddev(values: Sequence[str]) -> str:
    """Return the row-wise sample standard deviation, or null if any value is null.

    Uses pairwise differences instead of deviations from the mean, which is subject to rounding error,
    so that equal values give exactly zero.
    """
    squared_diffs = [f"({a} - {b}) * ({a} - {b})" for a, b in combinations(values, 2)]
    return f"sqrt({row_sum(squared_diffs)} / {len(values) * (len(values) - 1)})"
