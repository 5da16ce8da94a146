"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Best-fit decreasing assigns each piece, longest first, to the smallest gap (the remaining capacity of
a sequence) that fits it. Each step does this for all pending pieces in parallel:

1. Pieces and the gaps of open sequences are range-partitioned and sorted together, largest first.
2. A sequential scan in that order would push each gap onto a stack and pop one for each piece, giving
   it the smallest free gap that fits. Pieces competing for a gap are assigned in rank order. The stack
   depth at any row is a prefix sum, so all partitions can be scanned in parallel, and each piece is
   matched to the gap most recently pushed at its depth.
3. Each gap shrinks by the size of its assigned pieces, and unmatched pieces carry over to the next step.

New sequences are opened only when the pending pieces provably need them. The driver collects only one
count per size and partition.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.tasks import Columns, map_texts, select_texts
from factorloom.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile
from factorloom.operators.lookups import broadcast_if_small
from factorloom.session import materialize, get_max_rows_per_task

# Each state row is a gap (sequence_id set), a pending piece (item set) or a placed piece (both set).
_IS_PLACED = "NOT is_gap AND sequence_id IS NOT NULL"
_RUN_KEY = ["size", "is_gap", "part"]
_PIECE_KEY = ["doc_id", "piece", "length", "ids_crc32"]


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``ids_crc32``. A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows yield duplicate pieces, null document ids are
    preserved, and other columns are ignored.
    """
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def split_batch(batch: pa.RecordBatch) -> Columns:
        encoded = [
            ids + end_bytes for ids in tokenizer.encode(batch["text"].to_pylist())
        ]
        splits = [
            (row, start)
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), piece_bytes)
        ]
        return {
            "doc_id": batch["doc_id"].take([row for row, _ in splits]),
            "piece": [start // piece_bytes for _, start in splits],
            "ids": [encoded[row][start : start + piece_bytes] for row, start in splits],
        }

    return map_texts(
        select_texts(documents),
        split_batch,
        "doc_id long, piece int, ids binary",
        2 << 20,
    ).selectExpr(
        "doc_id",
        "piece",
        f"CAST(piece AS long) * {capacity} AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
        "crc32(ids) AS ids_crc32",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` such that no sequence exceeds ``capacity``.

    Only ``length`` is required, and it must be between 1 and ``capacity``. All other columns are carried
    through the shuffles, so drop ``ids`` first. Pieces are laid out contiguously from offset 0. Every row
    is placed, including duplicates, and ties are broken by row hash, so the result is independent of input
    order. Existing ``sequence_id`` and ``offset`` columns are replaced. Empty input yields an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    size = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(F.raise_error(f"Every length must lie between 1 and {capacity}."))
    pending_df = pieces.select(
        size.alias("size"), F.lit(False).alias("is_gap"), F.struct("*").alias("item")
    )
    pending_df = materialize(
        pending_df.withColumn("sequence_id", F.lit(None).cast("long"))
    )
    state_df = _range_sort(pending_df, pending_df.count())
    placed_df = state_df.where(_IS_PLACED)
    num_opened = 0

    while not (runs := _collect_active_runs(state_df)).empty:
        num_needed = _min_sequences_needed(runs, capacity)
        # Empty sequences are the largest gaps, so they get their own partition id (-1) ahead of the sorted rows.
        runs.loc[len(runs)] = capacity, True, -1, num_needed, num_opened
        new_gaps_df = pieces.sparkSession.range(
            num_opened, num_opened + num_needed
        ).selectExpr(
            f"{capacity}L AS size",
            "true AS is_gap",
            "id AS sequence_id",
            "-1 AS part",
            "id AS number",
        )
        num_opened += num_needed
        unplaced_df = state_df.where(f"NOT ({_IS_PLACED})").unionByName(
            new_gaps_df, allowMissingColumns=True
        )
        state_df = _range_sort(
            _match_pieces_to_gaps(_assign_stack_depths(unplaced_df, runs)),
            int(runs["rows"].sum()),
        )
        placed_df = placed_df.unionByName(state_df.where(_IS_PLACED))

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), F.xxhash64("item")
    )
    end_offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return placed_df.select(
        "item.*", "sequence_id", (end_offset - F.col("size")).alias("offset")
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build the packed sequences from the outputs of ``split_into_pieces`` and ``pack_pieces``.

    Returns ``sequence_id``, the concatenated ``ids``, and the ``doc_ids`` and ``offsets`` of the pieces,
    which a trainer uses to build the attention mask.
    """
    tokens_df = pieces.select(F.struct(*_PIECE_KEY).alias("key"), "ids").dropDuplicates(
        ["key"]
    )
    offsets_df = placements.select(
        F.struct(*_PIECE_KEY).alias("key"), "doc_id", "sequence_id", "offset"
    )
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences_df = (
        offsets_df.join(tokens_df, "key").groupBy("sequence_id").agg(sorted_pieces)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _min_sequences_needed(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    For each size, all pieces of at least that size must fit both by total volume and by count.
    """
    sizes = np.arange(capacity + 1)
    pieces, gaps = np.zeros((2, capacity + 1), np.int64)
    for counts, subset in (
        (pieces, runs[~runs["is_gap"]]),
        (gaps, runs[runs["is_gap"]]),
    ):
        np.add.at(counts, subset["size"], subset["rows"])
    cum_pieces, cum_gaps, cum_excess = (
        np.cumsum(x[::-1])[::-1] for x in (pieces, gaps, (pieces - gaps) * sizes)
    )
    volume_bound = cum_excess[1:].max() / capacity
    count_bound = max(
        (cum_pieces[s] - cum_gaps[s::s].sum()) / (capacity // s)
        for s in np.flatnonzero(pieces)
    )
    return max(0, math.ceil(volume_bound), math.ceil(count_bound))


def _range_sort(df: DataFrame, max_rows: int) -> DataFrame:
    """Sort by descending size, gaps before pieces, and number the rows consecutively within each partition."""
    sort_keys = [F.desc("size"), F.desc("is_gap"), "sequence_id", F.xxhash64("item")]
    num_partitions = 1 + max_rows // get_max_rows_per_task(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )


def _collect_active_runs(state_df: DataFrame) -> pd.DataFrame:
    """Collect the row count and first row number of each active run of equal ``size``, ``is_gap`` and ``part``.

    Gaps too small for any pending piece are final and are excluded.
    """
    grouped = state_df.where(f"NOT ({_IS_PLACED})").groupBy(*_RUN_KEY)
    runs = (
        grouped.agg(F.count("*").alias("rows"), F.min("number").alias("first"))
        .toArrow()
        .to_pandas()
    )
    return runs[runs["size"] >= runs.loc[~runs["is_gap"], "size"].min()].reset_index(
        drop=True
    )


def _assign_stack_depths(sorted_df: DataFrame, runs: pd.DataFrame) -> DataFrame:
    """Add the stack ``depth`` that each piece pops from, and one row per depth that each gap is pushed to.

    A gap that fits the longest pending piece n times is pushed n times, so that many short pieces can
    fill it in one step.
    """
    runs = runs.sort_values(_RUN_KEY, ascending=[False, False, True])
    max_piece_size = runs.loc[~runs["is_gap"], "size"].max()
    runs["change"] = np.where(
        runs["is_gap"], np.maximum(runs["size"] // max_piece_size, 1), -1
    )
    runs["entry_depth"] = (runs["change"] * runs["rows"]).cumsum().shift(fill_value=0)
    runs_df = sorted_df.sparkSession.createDataFrame(
        pa.Table.from_pandas(runs, preserve_index=False)
    )

    prev_depth = "(entry_depth + (number - first) * change)"
    depth_expr = f"explode(sequence({prev_depth} + IF(is_gap, 1, 0), {prev_depth} + greatest(change, 0))) AS depth"
    joined_df = sorted_df.join(broadcast_if_small(runs_df, len(runs)), _RUN_KEY)
    return joined_df.selectExpr("size", "is_gap", "sequence_id", "item", depth_expr)


def _match_pieces_to_gaps(depths_df: DataFrame) -> DataFrame:
    """Match each piece to the preceding gap at its depth and return the state for the next step.

    Gaps and pieces alternate at each depth, so a window partition has at most two rows per size.
    """
    window = Window.partitionBy("depth").orderBy(F.desc("size"), F.desc("is_gap"))
    df = depths_df.withColumns(
        {
            "host": F.lag("sequence_id").over(window),
            "taken": F.lead("size", 1, 0).over(window),
        }
    )
    pieces_df = df.where("NOT is_gap").selectExpr(
        "size", "is_gap", "host AS sequence_id", "item"
    )
    gaps_df = (
        df.where("is_gap")
        .groupBy("is_gap", "sequence_id")
        .agg((F.max("size") - F.sum("taken")).alias("size"))
    )
    return pieces_df.unionByName(gaps_df.where("size > 0"), allowMissingColumns=True)
