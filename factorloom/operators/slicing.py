"""Range-partition a numeric column into ordered slices to avoid sorting it in a single task."""

from __future__ import annotations

from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 20

# True for slices in which every row has the same value.
IS_SINGLE_VALUE_SLICE = "((slice & 1) = 1)"


class RangeSlicer:
    """Range partitioner for the non-null double column ``value_col``.

    Cut points come from a random sample and only affect load balancing. Odd slices hold the rows equal
    to a cut point, and even slices hold the rows between two cut points. Frequent values become cut
    points, so even slices stay near ``row_count / num_slices`` rows regardless of skew, and odd slices
    need no sorting.
    """

    def __init__(
        self, rows: DataFrame, value_col: str, row_count: int, num_slices: int
    ):
        num_slices = min(max(num_slices, 2), MAX_SLICES)
        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
        sample = (
            rows.selectExpr(f"0D + {value_col}")
            .sample(fraction=fraction, seed=0)
            .toArrow()
            .column(0)
            .to_numpy()
        )
        sample = sample[np.isfinite(sample)]
        quantiles = (
            np.quantile(sample, np.arange(1, num_slices) / num_slices, method="nearest")
            if len(sample)
            else [0.0]
        )
        self._value = value_col
        self._cuts, self._repeats = (
            arr.tolist() for arr in np.unique(quantiles, return_counts=True)
        )

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add a ``slice`` ID that is monotonically non-decreasing in the value."""
        bucketizer = Bucketizer(
            inputCols=["rising", "falling"],
            outputCols=["cuts_at_or_below", "cuts_at_or_above"],
            splitsArray=[
                [-inf, *self._cuts, inf],
                [-inf, *(0.0 - cut for cut in reversed(self._cuts)), inf],
            ],
        )
        # Adding to zero normalizes -0.0, which Bucketizer would otherwise order below 0.0.
        signed_df = rows.selectExpr(
            "*", f"0D + {self._value} AS rising", f"0D - {self._value} AS falling"
        )
        slice_expr = f"CAST(cuts_at_or_below + {len(self._cuts)} - cuts_at_or_above AS INT) AS slice"
        return bucketizer.transform(signed_df).selectExpr(*rows.columns, slice_expr)

    def with_parts(self, rows: DataFrame, row_id_col: str) -> DataFrame:
        """Add ``slice`` and ``part``, a salt that spreads a frequent value's rows over slice-sized partitions."""
        num_parts_expr = f"IF({IS_SINGLE_VALUE_SLICE}, from_json('{self._repeats}', 'array<int>')[shiftright(slice, 1)], 1)"
        return self.with_slices(rows).selectExpr(
            "*", f"pmod(hash({row_id_col}), {num_parts_expr}) AS part"
        )


def with_slices(
    rows: DataFrame, value_col: str, row_count: int, num_slices: int
) -> DataFrame:
    """Fit a ``RangeSlicer`` on ``rows`` and use it to add the ``slice`` column."""
    return RangeSlicer(rows, value_col, row_count, num_slices).with_slices(rows)
