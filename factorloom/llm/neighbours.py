"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

Each vector is mean-centred, randomly rotated and quantized to its sign bits. The code and one scalar
give an unbiased estimate of any inner product, and a second scalar bounds the estimation error
(Gao and Long, "RaBitQ", SIGMOD 2024). A search computes the exact inner product only for vectors
whose upper bound reaches the k-th best score found so far.

The search is partitioned into tiles, each pairing one query block with one index shard. Each tile
emits only its top k results per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.arrays import segment_ids, concat_ranges, find_runs
from factorloom.llm.tasks import Columns, from_list_array, map_batches, map_groups
from factorloom.session import materialize

# Maximum number of elements in a block of vectors and in any intermediate matrix, respectively.
_MAX_BLOCK_VALUES = 1 << 22
_MAX_MATRIX_VALUES = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer: the mean of the indexed vectors and a rotation with one output dimension per code bit."""

    mean: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> Columns:
        """Return the ``code``, ``scale`` and ``error`` of each vector.

        For a unit query q, ``scale`` times the dot product of the rotated q and the code's signs estimates
        the inner product of q and the mean-centred vector, with a standard error of at most ``error``.
        """
        rotated = (vectors - self.mean) @ self.rotation
        num_bits = rotated.shape[1]
        norm = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each rotated vector and its quantized form (a hypercube vertex).
        cosine = np.divide(
            np.abs(rotated).sum(axis=1),
            norm * math.sqrt(num_bits),
            np.ones_like(norm),
            where=norm > 0,
        )
        return {
            "code": [row.tobytes() for row in np.packbits(rotated > 0, axis=1)],
            "scale": norm / (cosine * math.sqrt(num_bits)),
            "error": norm
            * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1))
            / cosine,
        }


@dataclass(frozen=True)
class BitIndex:
    """Index of all valid vectors, with ``size`` rows of ``vec_id``, ``vector``, ``code``, ``scale`` and ``error``."""

    rows: DataFrame
    size: int
    quantizer: Quantizer


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the valid rows of ``embeddings`` (``vec_id``, ``embedding``).

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or non-finite
    component. Deduplicates by id, keeping the greatest vector. Other columns are ignored.
    """
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def build_index(embeddings: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Index the output of ``filter_valid_vectors``, treating shorter vectors as zero-padded to the longest.

    Codes use one bit per dimension but at least ``min_bits``, because the error decreases with the square
    root of the code length.
    """
    vectors_df = filter_valid_vectors(embeddings)
    dim_stats_df = (
        vectors_df.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col"), F.count("*"))
    )
    dim_stats = sorted(dim_stats_df.collect())
    num_vectors = dim_stats[0][2] if dim_stats else 0
    mean = np.array([total / num_vectors for _, total, _ in dim_stats])
    num_bits = 64 * math.ceil(max(len(mean), min_bits) / 64)
    quantizer = Quantizer(
        mean,
        np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(mean)))
        )[0].T,
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in _steps(len(batch), num_bits):
                chunk = batch[rows]
                codes = quantizer.encode(_to_matrix(chunk["vector"], len(mean)))
                yield {"vec_id": chunk["vec_id"], "vector": chunk["vector"], **codes}

    schema = f"{vectors_df.schema.toDDL()}, code binary, scale double, error double"
    return BitIndex(
        materialize(map_batches(vectors_df, encode_batches, schema)),
        num_vectors,
        quantizer,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    block_rows: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query that passes ``filter_valid_vectors``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision. Ties are broken by the smaller ``vec_id``. A query never matches its own
    id, and matches all other vectors if there are fewer than ``k``. The result is empty if the index or
    ``queries`` is empty.

    ``confidence`` is the width of the error bound in standard errors. At 2.5, even a neighbour tied with
    the k-th is missed less than 1% of the time; infinity makes the search exact.
    """
    quantizer = index.quantizer
    block_rows = block_rows or max(1, _MAX_BLOCK_VALUES // quantizer.rotation.shape[1])
    queries_df = materialize(filter_valid_vectors(queries))
    num_shards, num_blocks = (
        max(1, math.ceil(rows / block_rows))
        for rows in (index.size, queries_df.count())
    )

    def assign_tiles(
        rows: DataFrame, hash_col: str, num_buckets: int, copy_col: str, num_copies: int
    ) -> DataFrame:
        replicate_expr = f"explode(sequence(0L, {num_copies - 1})) AS {copy_col}"
        return rows.selectExpr(
            "*", f"pmod(xxhash64(vec_id), {num_buckets}) AS {hash_col}", replicate_expr
        )

    tiles_df = assign_tiles(
        index.rows, "shard", num_shards, "block", num_blocks
    ).unionByName(
        assign_tiles(queries_df, "block", num_blocks, "shard", num_shards),
        allowMissingColumns=True,
    )
    candidates_df = map_groups(
        tiles_df,
        ["shard", "block"],
        lambda tile: _search_tile(tile, quantizer, k, confidence),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class Shard:
    """A searchable in-memory shard of the index."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer, k: int):
        rows = rows.sort_by("vec_id")
        vectors = _to_matrix(rows["vector"], len(quantizer.mean))
        # Ties are broken by smaller id, so keep only the first k duplicates of a vector, plus one for a self-match.
        duplicate_groups = np.unique(vectors, axis=0, return_inverse=True)[1]
        group_order = np.argsort(duplicate_groups, kind="stable")
        retained_idx = _first_n_per_group(duplicate_groups, group_order, k + 1)
        rows = rows.take(retained_idx)

        self.quantizer, self.k = quantizer, k
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = vectors[retained_idx]
        self.scale = rows["scale"].to_numpy()
        self.error = rows["error"].to_numpy()
        bits = np.unpackbits(
            np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8)
        )
        self.signs = bits.reshape(len(rows), -1).astype(np.float32) * 2 - 1

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, confidence: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and exact scores of the top ``k`` matches per query."""
        query_idx, vector_idx = self.shortlist(ids, queries, confidence)
        scores = self._exact(queries, query_idx, vector_idx)
        top_k = _first_n_per_group(
            query_idx, np.lexsort((self.ids[vector_idx], -scores, query_idx)), self.k
        )
        return ids[query_idx[top_k]], self.ids[vector_idx[top_k]], scores[top_k]

    def shortlist(
        self, ids: np.ndarray, queries: np.ndarray, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) indices of the candidates to rerank.

        A candidate's upper bound must reach the k-th best exact score among the top-estimated vectors.
        """
        not_self = ids[:, None] != self.ids
        num_probes = 2 * self.k
        if len(self.ids) <= num_probes or math.isinf(confidence):
            return np.nonzero(not_self)

        norms = np.maximum(
            np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
        )
        rotated = (queries / norms @ self.quantizer.rotation).astype(np.float32)
        estimates = np.where(not_self, (rotated @ self.signs.T) * self.scale, -np.inf)
        probe_idx = np.argpartition(estimates, -num_probes, axis=1)[:, -num_probes:]
        scores = self._exact(
            queries, np.repeat(np.arange(len(ids)), num_probes), probe_idx.ravel()
        )
        kth_best = np.sort(scores.reshape(-1, num_probes), axis=1)[:, [-self.k]]

        candidates = (
            estimates + confidence * self.error
            >= (kth_best - queries @ self.quantizer.mean[:, None]) / norms
        )
        np.put_along_axis(candidates, probe_idx, True, axis=1)
        return np.nonzero(candidates & not_self)

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products pair by pair, so identical vectors score the same regardless of position."""
        scores = np.empty(len(query_idx))
        for pairs in _steps(len(query_idx), queries.shape[1]):
            scores[pairs] = (
                queries[query_idx[pairs]] * self.vectors[vector_idx[pairs]]
            ).sum(axis=1)
        return scores


def _search_tile(
    tile: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Columns:
    index_rows = tile.filter(pc.is_valid(tile["code"]))
    query_rows = tile.filter(pc.is_null(tile["code"]))
    if not len(index_rows) or not len(query_rows):
        return {"query_id": [], "vec_id": [], "score": []}
    shard = Shard(index_rows, quantizer, k)
    ids = query_rows["vec_id"].to_numpy()
    queries = _to_matrix(query_rows["vector"], len(quantizer.mean))
    results = [
        shard.nearest(ids[rows], queries[rows], confidence)
        for rows in _steps(len(ids), len(shard.ids))
    ]
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a list column to a matrix of doubles, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths, values = from_list_array(column)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[segment_ids(lengths), concat_ranges(np.zeros_like(lengths), lengths)] = (
        values
    )
    return matrix[:, :dimensions]


def _first_n_per_group(groups: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` indices of each group. ``order`` must keep each group contiguous."""
    starts, lengths = find_runs(groups[order])
    return order[concat_ranges(starts, np.minimum(lengths, count))]


def _steps(rows: int, columns: int) -> Iterator[slice]:
    chunk_size = max(1, _MAX_MATRIX_VALUES // columns)
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))
