"""Histogram-based regression trees, with histograms aggregated by Spark over cached blocks of binned rows.

MLlib's tree learners cache several objects per row and create new ones for every tree or level. Here,
each block stores one byte per feature value in NumPy arrays instead. Threshold selection and row sampling
match MLlib's, so the same seed produces the same trees in both.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.models.settings import ModelSettings
from factorloom.operators.grouping import aggregate
from factorloom.schemas import FEATURES, LABEL

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for choosing split thresholds. Histograms still use all rows.
_THRESHOLD_SAMPLE_ROWS = 10_000
# Smaller nodes skip histogram subtraction: computing them directly is cheap and avoids inheriting the parent's rounding error.
_MIN_SUBTRACTION_ROWS = 1_000
# Two features share one 2D histogram when there are at least this many rows per cell.
_ROWS_PER_CELL = 4
# Fits with at least this many rows skip the sum of squared targets. It cancels out of every gain and only matters on
# small datasets, where splits often tie and rounding must break the tie the same way as in MLlib.
LARGE_ROW_COUNT = 100_000
# Every pair of the seven features appears in exactly one of these triples.
_FEATURE_TRIPLES = (
    (0, 1, 3),
    (1, 2, 4),
    (2, 3, 5),
    (3, 4, 6),
    (4, 5, 0),
    (5, 6, 1),
    (6, 0, 2),
)
# Score about this many rows per batch to amortize the fixed cost of each split.
_SCORING_BATCH_ROWS = 65_536
_EPSILON = np.finfo(float).eps


class SplitBitmaps(dict):
    """Lazy cache from (feature, split bin) to a bitmap of the rows that go right, shared across trees."""

    def __init__(self, bins: np.ndarray):
        super().__init__()
        self.bins = bins
        self.row_count = bins.shape[1]

    def __missing__(self, split: tuple[int, int]) -> np.ndarray:
        feature, split_bin = split
        return self.setdefault(split, np.packbits(self.bins[feature] > split_bin))


class Tree(NamedTuple):
    """A regression tree with nodes in level order. The children of split i are nodes 2i + 1 and 2i + 2."""

    # Per split: (node, feature, last bin that goes left), and the reduction in squared error.
    splits: Sequence[tuple[int, int, int]] = ()
    gains: Sequence[float] = ()
    # Per node: depth, target statistics (count, sum and optional sum of squares), and contribution to the prediction.
    depths: Sequence[int] = (0,)
    totals: np.ndarray | None = None
    steps: np.ndarray | None = None

    @property
    def depth(self) -> int:
        """The depth of the deepest node."""
        return self.depths[-1]

    def members(self, split_bitmaps: SplitBitmaps) -> dict[int, np.ndarray]:
        """Return a bitmap of the rows assigned to each leaf."""
        leaf_bitmaps = {0: np.packbits(np.ones(split_bitmaps.row_count, bool))}
        for split_index, (node, feature, split_bin) in enumerate(self.splits):
            rows = leaf_bitmaps.pop(node)
            right = rows & split_bitmaps[feature, split_bin]
            rows ^= right
            leaf_bitmaps[2 * split_index + 1], leaf_bitmaps[2 * split_index + 2] = (
                rows,
                right,
            )
        return leaf_bitmaps

    def row_steps(self, split_bitmaps: SplitBitmaps) -> np.ndarray:
        """Return this tree's contribution to each row's prediction."""
        leaf_bitmaps = self.members(split_bitmaps)
        return self.steps[list(leaf_bitmaps)].take(
            _bitmaps_to_group_ids(list(leaf_bitmaps.values()), split_bitmaps.row_count)
        )

    def histogram(
        self,
        bins: np.ndarray,
        width: int,
        targets: np.ndarray,
        counts: np.ndarray | None,
        squares: bool = True,
    ) -> np.ndarray:
        """Compute the target count, sum and, if ``squares``, sum of squares by deepest-level node, feature and bin."""
        weighted_targets = targets if counts is None else counts * targets
        level_start = self.depths.index(self.depth)
        sum_fn, weights = (
            (_sums, (counts, weighted_targets, weighted_targets * targets))
            if squares
            else (_joint_sums, (counts, weighted_targets))
        )
        histogram = np.zeros(
            (len(weights), len(self.depths) - level_start, len(bins), width)
        )
        if nonempty_leaves := {
            node: rows
            for node, rows in self.members(SplitBitmaps(bins)).items()
            if np.count_nonzero(rows)
        }:
            groups = _bitmaps_to_group_ids(list(nonempty_leaves.values()), len(targets))
            positions = np.array(list(nonempty_leaves)) - level_start
            histogram[:, positions[positions >= 0]] = sum_fn(
                groups, len(nonempty_leaves), bins, width, weights
            )[:, positions >= 0]
        return histogram

    def histogram_from_pairs(self, pair_histograms: np.ndarray) -> np.ndarray:
        """Derive the deepest level's histogram from ``pairwise_histograms``. The tree must have at most one split."""
        width = pair_histograms.shape[-1]
        grids = np.zeros((len(FEATURES), len(FEATURES), width, width), complex)
        for (i, j), grid in zip(
            (pair for triple in _FEATURE_TRIPLES for pair in combinations(triple, 2)),
            pair_histograms,
        ):
            grids[i, j], grids[j, i] = grid, grid.T
            grids[i, i], grids[j, j] = np.diag(grid.sum(axis=1)), np.diag(
                grid.sum(axis=0)
            )
        node_grids = [grids[0]]
        for _, feature, split_bin in self.splits:
            node_grids = np.split(grids[feature], [split_bin + 1], axis=1)
        sums = np.array([node_grid.sum(axis=1) for node_grid in node_grids])
        return np.array([sums.real, sums.imag])

    def derived(self) -> Iterator[tuple[int, int, int]]:
        """Yield (node, smaller sibling, parent) for each deepest-level node that uses histogram subtraction."""
        for left in range(max(self.depths.index(self.depth), 1), len(self.depths), 2):
            sibling, node = sorted(
                (left, left + 1), key=lambda child: self.totals[child, 0]
            )
            if self.totals[node, 0] >= _MIN_SUBTRACTION_ROWS:
                yield node, sibling, self.splits[left // 2][0]

    def rows_to_count(
        self,
        bins: np.ndarray,
        sample_mask: np.ndarray,
        split_bitmaps: SplitBitmaps | None = None,
    ) -> np.ndarray:
        """Return the indices of sampled rows in deepest-level nodes that don't use histogram subtraction."""
        leaf_bitmaps = self.members(
            SplitBitmaps(bins) if split_bitmaps is None else split_bitmaps
        )
        direct_nodes = set(range(self.depths.index(self.depth), len(self.depths))) - {
            node for node, _, _ in self.derived()
        }
        row_bitmap = reduce(
            np.bitwise_or, (leaf_bitmaps[node] for node in direct_nodes)
        )
        return np.flatnonzero(
            sample_mask & np.unpackbits(row_bitmap, count=len(sample_mask)).view(bool)
        )

    def inherited(self, parent_histogram: np.ndarray) -> np.ndarray:
        """Initialize the deepest level's histogram, copying each derived node's values from its parent."""
        level_start = self.depths.index(self.depth)
        histogram = np.zeros(
            (
                len(parent_histogram),
                len(self.depths) - level_start,
                *parent_histogram.shape[2:],
            )
        )
        for node, _, parent in self.derived():
            histogram[:, node - level_start] = parent_histogram[
                :, parent - self.depths.index(self.depth - 1)
            ]
        return histogram

    def completed(self, merged_histogram: np.ndarray) -> np.ndarray:
        """Apply sibling subtraction to the sum of the ``inherited`` and directly computed deepest-level histograms."""
        level_start = self.depths.index(self.depth)
        histogram = merged_histogram.copy()
        for node, sibling, _ in self.derived():
            histogram[:, node - level_start] -= merged_histogram[
                :, sibling - level_start
            ]
        # Zero out empty bins, where rounding error would break the tie between the splits on either side.
        return np.where(histogram[0] > 0, histogram, 0)

    def deepened(self, histogram: np.ndarray, leaf_rows: int) -> Tree:
        """Return the tree grown by one level, applying each deepest node's best split if its gain is positive."""
        cumulative = histogram.cumsum(axis=-1)
        splits = list(self.splits)
        gains = list(self.gains)
        depths = list(self.depths)
        totals = list(self.totals) if splits else [cumulative[:, 0, 0, -1]]
        for node, left in enumerate(
            cumulative.swapaxes(0, 1), depths.index(self.depth)
        ):
            total, right = totals[node], left[..., -1:] - left
            gain = _split_gains(total, left, right)
            gain[np.minimum(left[0], right[0]) < leaf_rows] = 0
            feature, split_bin = divmod(int(gain.argmax()), gain.shape[1])
            if gain[feature, split_bin] > 0:
                splits.append((node, feature, split_bin))
                gains.append(float(gain[feature, split_bin] * total[0]))
                depths += [self.depth + 1] * 2
                totals += left[:, feature, split_bin], right[:, feature, split_bin]
        totals = np.array(totals)
        return Tree(
            splits, gains, depths, totals, totals[:, 1] / np.maximum(totals[:, 0], 1)
        )

    def cut_to(self, max_depth: int) -> Tree:
        """Return the tree pruned to ``max_depth``."""
        node_count = sum(node_depth <= max_depth for node_depth in self.depths)
        split_fields = (self.splits, self.gains)
        node_fields = (self.depths, self.totals, self.steps)
        return Tree(
            *(field[: node_count // 2] for field in split_fields),
            *(field[:node_count] for field in node_fields),
        )

    def feature_gains(self) -> np.ndarray:
        """Return the total reduction in squared error per feature."""
        return np.bincount(
            np.array([feature for _, feature, _ in self.splits], int),
            self.gains,
            len(FEATURES),
        )


class TreeModel(Model, HasPredictionCol):
    """A tree ensemble that predicts the sum of its trees' outputs divided by ``divisor``. Summary attributes follow MLlib naming."""

    def __init__(
        self,
        thresholds: list[np.ndarray],
        trees: list[Tree],
        gains: np.ndarray,
        divisor: int = 1,
    ):
        super().__init__()
        self.thresholds = thresholds
        self.trees = trees
        self.divisor = divisor
        self.getNumTrees = len(trees)
        self.totalNumNodes = sum(len(tree.depths) for tree in trees)
        self.featureImportances = DenseVector(normalize_gains(gains))

    def setPredictionCol(self, name: str) -> TreeModel:
        """Set the name of the column that ``transform`` adds."""
        return self._set(predictionCol=name)

    def errors_by_tree(self, rows: DataFrame) -> list[float]:
        """Compute the mean squared error on labelled ``rows`` after each successive tree, in a single scan."""
        thresholds = self.thresholds
        trees = self.trees
        divisor = self.divisor

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors, count = np.zeros(len(trees)), 0
            for batch in map(
                pa.Table.from_batches, _group_batches(batches, _SCORING_BATCH_ROWS)
            ):
                split_bitmaps = SplitBitmaps(bin_features(thresholds, batch.columns))
                residuals = np.array(batch[LABEL])
                count += len(batch)
                for tree_index, tree in enumerate(trees):
                    residuals = residuals - tree.row_steps(split_bitmaps) / divisor
                    errors[tree_index] += np.square(residuals).sum()
            yield pa.record_batch(
                {
                    "tree": np.arange(len(trees)),
                    "error": errors,
                    "row_count": [count] * len(trees),
                }
            )

        partition_errors = rows.select(*FEATURES, LABEL).mapInArrow(
            sum_squared_errors, "tree BIGINT, error DOUBLE, row_count BIGINT"
        )
        return [
            error
            for _, error in sorted(
                aggregate(
                    partition_errors, ["tree"], "sum(error) / sum(row_count)"
                ).collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds = self.thresholds
        trees = self.trees
        divisor = self.divisor

        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch_group in _group_batches(
                (bin_features(thresholds, columns).T for columns in batches),
                _SCORING_BATCH_ROWS,
            ):
                yield pd.Series(
                    add_tree_predictions(
                        0.0, trees, np.hstack([rows.T for rows in batch_group])
                    )
                    / divisor
                )

        return dataset.withColumn(
            self.getPredictionCol(), F.pandas_udf(predict, "double")(*FEATURES)
        )


def find_thresholds(
    rows: DataFrame, row_count: int, settings: ModelSettings
) -> list[np.ndarray]:
    """Compute the candidate split thresholds for each feature."""
    if settings.max_bins < 2:
        raise ValueError("Trees need at least two bins per feature.")
    spark = rows.sparkSession
    fraction = min(1.0, max(settings.max_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count)
    if fraction < 1:
        # Sample on the JVM to match MLlib: Python's samplers select different rows for the same seed.
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    columns = rows.select(*FEATURES).toArrow().columns
    return [
        _quantile_thresholds(
            column.to_numpy(), fraction * row_count, min(settings.max_bins, row_count)
        )
        for column in columns
    ]


def bin_features(
    thresholds: list[np.ndarray], columns: Iterable[pa.Array | pd.Series]
) -> np.ndarray:
    """Map each feature value to its bin index. The features must come first in ``columns``."""
    values = [np.asarray(column) for _, column in zip(thresholds, columns)]
    if np.isnan(values).any():
        raise ValueError("Trees take only rows that have all features.")
    return np.array(
        list(map(np.searchsorted, thresholds, values)),
        np.min_scalar_type(max_bin_count(thresholds)),
    )


def max_bin_count(thresholds: list[np.ndarray]) -> int:
    """Return the maximum number of bins across all features."""
    return max(map(len, thresholds)) + 1


def add_tree_predictions(
    scores: np.ndarray | float, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    """Return ``scores`` plus the sum of the trees' predictions for each row."""
    split_bitmaps = SplitBitmaps(bins)
    return sum((tree.row_steps(split_bitmaps) for tree in trees), scores)


def pairwise_histograms(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]], width: int
) -> np.ndarray:
    """Compute a 2D histogram per feature pair, holding the target count (real part) and sum (imaginary part)."""
    cubes = np.zeros((len(_FEATURE_TRIPLES), width, width, width), complex)
    for bins, targets in blocks:
        bins = bins.astype(np.min_scalar_type(width**3))
        weights = _pack_complex(None, targets)
        for cube, (first, second, third) in zip(cubes, _FEATURE_TRIPLES):
            cells = (bins[first] * width + bins[second]) * width + bins[third]
            np.add.at(cube.reshape(-1), cells.astype(np.intp), weights)
    return np.array([cube.sum(axis=axis) for cube in cubes for axis in (2, 1, 0)])


def normalize_gains(gains: np.ndarray) -> np.ndarray:
    """Normalize gains to sum to 1, or return zeros if the total gain is zero."""
    return gains / (gains.sum() or 1)


def convert_batches(
    rows: DataFrame, convert: Callable[[pa.Table], object], batch_rows: int = 1
) -> RDD:
    """Apply ``convert`` to Arrow batches coalesced to reach ``batch_rows``, preserving partitioning and order."""

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Read all input before writing output, since the worker's socket can deadlock if it fills in both directions.
        results = [
            convert(pa.Table.from_batches(batch_group))
            for batch_group in _group_batches(batches, batch_rows)
        ]
        for result in results:
            yield pa.record_batch({"part": [pickle.dumps(result)]})

    return rows.mapInArrow(convert_partition, "part BINARY").rdd.map(
        lambda row: pickle.loads(row.part)
    )


def _group_batches(batches: Iterable[Sized], row_count: int) -> Iterator[list]:
    """Group consecutive batches into lists, flushing each list once it reaches ``row_count`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= row_count:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield buffer


def _bitmaps_to_group_ids(groups: list[np.ndarray], row_count: int) -> np.ndarray:
    """Convert disjoint group bitmaps to a group index per row."""
    group_ids = np.zeros(row_count, np.min_scalar_type(len(groups)))
    bit_value = 1
    while len(groups) > 1:
        even, odd = groups[::2], groups[1::2]
        group_ids += (
            np.unpackbits(reduce(np.bitwise_or, odd), count=row_count).astype(
                group_ids.dtype, copy=False
            )
            * bit_value
        )
        groups = [*map(np.bitwise_or, even, odd), *even[len(odd) :]]
        bit_value = 2 * bit_value
    return group_ids


def _pack_complex(counts: np.ndarray | None, targets: np.ndarray) -> np.ndarray:
    """Pack counts (real) and targets (imaginary) into complex numbers, so summing both costs about as much as one."""
    weights = np.empty(len(targets), complex)
    weights.real, weights.imag = 1 if counts is None else counts, targets
    return weights


def _joint_sums(
    groups: np.ndarray,
    group_count: int,
    bins: np.ndarray,
    width: int,
    weights: Sequence,
) -> np.ndarray:
    """Compute ``_sums`` for two weights at once by packing them into complex numbers."""
    [sums] = _sums(groups, group_count, bins, width, [_pack_complex(*weights)])
    return np.array([sums.real, sums.imag])


def _cell_sums(
    cells: np.ndarray, weight: np.ndarray | None, cell_count: int
) -> np.ndarray:
    if not np.iscomplexobj(weight):
        return np.bincount(cells, weight, cell_count)
    sums = np.zeros(cell_count, complex)
    np.add.at(sums, cells, weight)
    return sums


def _sums(
    groups: np.ndarray,
    group_count: int,
    bins: np.ndarray,
    width: int,
    weights: Sequence,
) -> np.ndarray:
    """Sum each weight by group, feature and bin. A weight of None counts rows."""
    sums = np.empty(
        (len(weights), group_count, len(bins), width),
        np.result_type(weights[-1], np.float64),
    )
    features_per_pass = (
        2 if len(groups) >= _ROWS_PER_CELL * group_count * width**2 else 1
    )
    group_offsets = (
        groups.astype(np.min_scalar_type(group_count * width**features_per_pass))
        * width
    )
    for feature in range(0, len(bins), features_per_pass):
        cells = group_offsets + bins[feature]
        inner_width = 1
        if is_paired := features_per_pass == 2 and feature + 1 < len(bins):
            cells = cells * width + bins[feature + 1]
            inner_width = width
        cells = cells.astype(np.intp)
        for weight_sums, weight in zip(sums, weights):
            grid = _cell_sums(cells, weight, group_count * width * inner_width).reshape(
                group_count, width, -1
            )
            if is_paired:
                weight_sums[:, feature], weight_sums[:, feature + 1] = np.einsum(
                    "gab->ga", grid
                ), np.einsum("gab->gb", grid)
            else:
                weight_sums[:, feature] = grid[..., 0]
    return sums


def _quantile_thresholds(
    sample: np.ndarray, expected_rows: float, bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into roughly equal-frequency bins. Any shortfall from ``expected_rows`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    thresholds = []
    target_count = stride = expected_rows / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def _split_gains(total: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the variance reduction of each candidate split, or zero if the node's targets are constant up to rounding."""
    if len(total) == 2:
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = left[0] * right[0] * np.square(mean_diff / max(total[0], 1))
        return np.where(gains < _EPSILON, 0, gains)
    if (variance := _variance(total)) < _EPSILON:
        return np.zeros_like(left[0])
    return (
        variance
        - left[0] / total[0] * _variance(left)
        - right[0] / total[0] * _variance(right)
    )


def _variance(totals: np.ndarray) -> np.ndarray:
    count = np.maximum(totals[0], 1)
    return (totals[2] - totals[1] * totals[1] / count) / count
