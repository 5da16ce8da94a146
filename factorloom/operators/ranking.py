"""Exact ranks within groups of any size. Group keys and values must not be null.

Group sizes are computed first. If no group is large, a plain window function is used. Otherwise the
values are range-partitioned into slices, and a row's rank is the row count of its group's lower slices
plus its rank within its own slice. Rows with a hot value share one rank and are spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame

from factorloom.functions.aggregates import safe_corr
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import materialize_lookup
from factorloom.operators.slicing import IS_SINGLE_VALUE_SLICE, RangeSlicer, with_slices
from factorloom.session import materialize, get_max_rows_per_task

_MIN_SLICES = 128


class _SliceConfig(NamedTuple):
    row_count: int
    slice_count: int


def with_rank_counts(
    rows: DataFrame,
    group_by: Sequence[str],
    value_cols: Sequence[str],
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the counts that determine each row's rank within its group.

    For each column ``v`` in ``value_cols``, adds ``v_below``, the number of rows in the group with a
    smaller value, and ``v_up_to``, which also includes ties. Ranks under any tie method can be derived
    from these. ``sized_by`` is an optional superset of ``rows`` that is cheaper to count.
    """
    slice_config = _plan_slicing(rows if sized_by is None else sized_by, group_by)
    if slice_config is None:
        return rows.selectExpr(
            "*",
            *(
                expr
                for value_col in value_cols
                for expr in _rank_count_exprs(group_by, value_col)
            ),
        )

    # Materialize because slices are counted and sorted in separate passes, which must see bit-identical values.
    ranked = materialized = materialize(
        rows.selectExpr("*", "monotonically_increasing_id() AS row_no")
    )
    partition_key = [*group_by, "slice", "part"]
    for value_col in value_cols:
        slicer = RangeSlicer(materialized, value_col, *slice_config)
        slice_lookup = _build_slice_lookup(
            slicer.with_parts(materialized, "row_no"), group_by, partition_key
        )
        with_offsets = slicer.with_parts(ranked, "row_no").join(
            slice_lookup, partition_key
        )
        ranked = with_offsets.selectExpr(
            "*", *_rank_count_exprs(partition_key, value_col, offset="slice_start")
        ).selectExpr(
            *ranked.columns,
            f"{value_col}_below",
            f"IF({IS_SINGLE_VALUE_SLICE}, slice_start + slice_size, {value_col}_up_to) AS {value_col}_up_to",
        )
    return ranked.drop("row_no")


def with_average_ranks(
    rows: DataFrame, group_by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_rank`` for each value column: the 1-based rank within the group, averaged over ties."""
    rank_exprs = (
        f"({value_col}_below + {value_col}_up_to + 1) / 2 AS {value_col}_rank"
        for value_col in value_cols
    )
    return with_rank_counts(rows, group_by, value_cols).selectExpr(
        *rows.columns, *rank_exprs
    )


def rank_correlation(
    rows: DataFrame, group_by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute ``pair_count`` and the Spearman correlation ``rank_ic`` per group, reusing existing rank columns."""
    ranked = with_average_ranks(
        rows,
        group_by,
        [value_col for value_col in (x, y) if f"{value_col}_rank" not in rows.columns],
    )
    return aggregate(
        ranked,
        group_by,
        "count(*) AS pair_count",
        f"{safe_corr(f'{x}_rank', f'{y}_rank')} AS rank_ic",
    )


def compute_bucket_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    measure_col: str,
    buckets: int,
) -> DataFrame:
    """Compute ``row_count`` and the ``total`` of ``measure_col`` per group and quantile ``bucket`` of ``value_col``.

    Buckets are 1-based and tied values share a bucket. For large groups, only the few slices that cross
    a bucket boundary are sorted; the rest are aggregated directly.
    """

    def bucket_expr(rows_below_expr: str) -> str:
        return f"CAST(1 + {buckets} * ({rows_below_expr}) DIV group_size AS INT)"

    def assign_row_buckets(ranked_rows: DataFrame) -> DataFrame:
        return ranked_rows.selectExpr(
            *group_by,
            f"{bucket_expr(f'{value_col}_below')} AS bucket",
            "1L AS size",
            f"{measure_col} AS total",
        )

    slice_config = _plan_slicing(rows, group_by)
    if slice_config is None:
        group_size_expr = (
            f"count(*) OVER (PARTITION BY {', '.join(group_by)}) AS group_size"
        )
        partial_totals = assign_row_buckets(
            rows.selectExpr(
                "*", *_rank_count_exprs(group_by, value_col), group_size_expr
            )
        )
    else:
        sliced = with_slices(materialize(rows), value_col, *slice_config)
        slice_lookup = _build_slice_lookup(
            sliced, group_by, [*group_by, "slice"], f"sum({measure_col}) AS total"
        )
        in_one_bucket = f"({IS_SINGLE_VALUE_SLICE} OR {bucket_expr('slice_start')} = {bucket_expr('slice_start + slice_size - 1')})"
        single_bucket_totals = slice_lookup.filter(in_one_bucket).selectExpr(
            *group_by,
            f"{bucket_expr('slice_start')} AS bucket",
            "slice_size AS size",
            "total",
        )
        boundary_rows = sliced.filter(f"NOT {IS_SINGLE_VALUE_SLICE}").join(
            slice_lookup.filter(f"NOT {in_one_bucket}"), [*group_by, "slice"]
        )
        ranked = boundary_rows.selectExpr(
            "*",
            *_rank_count_exprs([*group_by, "slice"], value_col, offset="slice_start"),
        )
        partial_totals = assign_row_buckets(ranked).unionByName(single_bucket_totals)
    return aggregate(
        partial_totals,
        [*group_by, "bucket"],
        "sum(size) AS row_count",
        "sum(total) AS total",
    )


def _plan_slicing(rows: DataFrame, group_by: Sequence[str]) -> _SliceConfig | None:
    """Return a slice config if any group exceeds the per-task row limit or would cause a straggler, else None."""
    group_sizes = aggregate(rows, group_by, "count(*) AS size")
    row_count, max_group_size = group_sizes.selectExpr(
        "sum(size)", "coalesce(max(size), 0)"
    ).first()
    max_rows_per_task = get_max_rows_per_task(rows.sparkSession)
    if max_group_size <= max_rows_per_task // 10 or max_group_size <= min(
        max_rows_per_task, row_count // 10
    ):
        return None
    return _SliceConfig(
        row_count, max(_MIN_SLICES, ceil(4 * row_count / max_rows_per_task))
    )


def _build_slice_lookup(
    sliced: DataFrame,
    group_by: Sequence[str],
    partition_key: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Build a lookup of ``agg_exprs``, slice size, slice start offset and group size per ``partition_key``.

    ``partition_key`` identifies a slice of a group, or one part of that slice.
    """
    group_window = f"PARTITION BY {', '.join(group_by)}"
    range_window_prefix = f"{group_window} ORDER BY slice RANGE BETWEEN"
    slice_stats = aggregate(
        sliced, partition_key, "count(*) AS size", *agg_exprs
    ).selectExpr(
        "* EXCEPT (size)",
        f"sum(size) OVER ({range_window_prefix} CURRENT ROW AND CURRENT ROW) AS slice_size",
        f"coalesce(sum(size) OVER ({range_window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS slice_start",
        f"sum(size) OVER ({group_window}) AS group_size",
    )
    return materialize_lookup(slice_stats)


def _rank_count_exprs(
    partition_key: Sequence[str], value_col: str, offset: str = "0L"
) -> list[str]:
    window = f"OVER (PARTITION BY {', '.join(partition_key)} ORDER BY {value_col})"
    return [
        f"{offset} + rank() {window} - 1 AS {value_col}_below",
        f"{offset} + count(*) {window} AS {value_col}_up_to",
    ]
