"""Represent documents as shingle sets, keeping only the shingles that can contribute to an intersection.

A shingle unique to one document affects only that document's set size. Shingles that occur in exactly
the same documents always match together, so they are merged into one *token* whose *weight* is the
shingle count. Two near-duplicates of any length thus shrink to a few tokens each, and all intersections
remain exact up to 64-bit hash collisions.

Building the tokens requires the join's only large shuffle: every shingle hash is sent, packed in arrays,
to the bucket that counts it. Shingles are pre-aggregated within each chunk to limit skew, so even the
most frequent shingle adds at most one entry per chunk to its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from factorloom.llm.arrays import (
    hash_integers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    rolling_hashes,
)
from factorloom.llm.tasks import (
    Columns,
    to_list_array,
    from_list_array,
    map_batches,
    map_groups,
    iter_text_chunks,
    select_texts,
)
from factorloom.llm.words import Words, spaced_alphabet
from factorloom.session import materialize, get_shuffle_partitions

_CHUNK_BYTES = 2 << 20
# Hashing words uses dozens of bytes of memory per character, so each chunk is hashed in parts of this size.
_HASH_CHUNK_BYTES = 1 << 18
_TEXT_BYTES_PER_BUCKET = 8 << 20
# A shingle's holder is either a row key or a group id: the sum of the group's hashed row keys with this bit set.
_GROUP_FLAG = np.uint64(1 << 63)

_ROW_FIELD = "row struct<key: long, doc_id: long, size: long, digest: binary, groups: array<long>>"
_POSTINGS_FIELD = (
    "postings struct<shingles: array<long>, holders: array<long>, rows: array<int>>"
)
_SHARE_FIELD = "share struct<holder: long, token: long, frequency: long, weight: long>"


def build_shingle_sets(
    texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and the concatenation of each set's sorted hashes."""
    words = Words(texts, spaced_alphabet())
    # Pad non-empty texts with fewer than ``width`` words so that they produce one shingle.
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[concat_ranges(starts, words.counts)] = words.hashes()

    shingles = rolling_hashes(word_hashes, width)[concat_ranges(starts, shingle_counts)]
    text_ids = segment_ids(shingle_counts)
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    distinct_indices, _ = find_runs(text_ids, shingles)
    return (
        np.bincount(text_ids[distinct_indices], minlength=len(texts)),
        shingles[distinct_indices],
    )


def count_shingles(documents_df: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Count the shingles of all documents, and return the per-row metadata and the shared token weights.

    The first DataFrame has each row's unique ``key``, its ``doc_id``, the ``size`` and ``digest`` of its
    set, and the ``groups`` it belongs to. The second has the partial ``weight`` of each ``token`` per
    ``holder`` (a row or group of rows), and the token's document ``frequency``.
    """
    text_bytes = documents_df.selectExpr("ifnull(sum(octet_length(text)), 0)").first()[
        0
    ]
    num_partitions = get_shuffle_partitions(documents_df.sparkSession)
    num_buckets = num_partitions * max(
        1, round(text_bytes / _TEXT_BYTES_PER_BUCKET / num_partitions)
    )

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield from _emit_postings(chunk, width, num_buckets)

    # Sort so that a retried task deterministically assigns the same keys and forms the same groups.
    sorted_df = select_texts(documents_df).sortWithinPartitions("doc_id", "text")
    keyed_df = sorted_df.withColumn("key", F.monotonically_increasing_id())
    # With so few buckets per partition, hash partitioning would make some partitions several times the average size.
    postings_df = map_batches(
        keyed_df, generate_postings, f"bucket int, {_ROW_FIELD}, {_POSTINGS_FIELD}"
    ).repartitionById(num_partitions, "bucket")
    counts_df = materialize(
        map_groups(
            postings_df, ["bucket"], _count_bucket, f"{_ROW_FIELD}, {_SHARE_FIELD}"
        )
    )
    return counts_df.filter("row IS NOT NULL").select("row.*"), counts_df.filter(
        "share IS NOT NULL"
    ).select("share.*")


def build_weighted_sets(
    rows_df: DataFrame, shares_df: DataFrame, min_shared_fraction: float
) -> DataFrame:
    """Return one row per distinct set that shares at least ``min_shared_fraction`` of its shingles with other rows.

    Each row has the ``key`` and ``doc_id`` of the set's first document, its ``digest`` and ``size``, and
    the number of documents with that exact set (``copies``). ``tokens`` are sorted rarest first, with
    their ``weights`` and the suffix sums of those weights (``remaining``). ``centrality`` is high if much
    of the set is shared with many other rows.
    """
    first_document = F.min(F.struct("doc_id", "key", "size", "groups")).alias("first")
    distinct_df = (
        rows_df.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(first_document, F.count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df.select("digest", "copies", "first.*"))

    holders_df = distinct_df.selectExpr(
        "key", "size", "explode(array_append(groups, key)) AS holder"
    )
    tokens_df = (
        shares_df.groupBy("holder", "token", "frequency")
        .agg(F.sum("weight").alias("weight"))
        .join(holders_df, "holder")
    )
    frequency_desc_window = Window.partitionBy("key").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    suffix_sums_df = tokens_df.withColumn(
        "remaining", F.sum("weight").over(frequency_desc_window)
    )
    aggregated_df = suffix_sums_df.groupBy("key").agg(
        F.sort_array(
            F.collect_list(F.struct("frequency", "token", "weight", "remaining"))
        ).alias("entries"),
        F.expr("sum(weight * CAST(1000 * log(frequency) AS long)) / max(size)").alias(
            "centrality"
        ),
        F.expr(f"sum(weight) >= floor({min_shared_fraction}D * max(size))").alias(
            "linkable"
        ),
    )
    sets_df = aggregated_df.filter("linkable").selectExpr(
        "key",
        "centrality",
        "entries.token AS tokens",
        "entries.weight AS weights",
        "entries.remaining AS remaining",
    )
    return materialize(sets_df.join(distinct_df.drop("groups"), "key"))


def _emit_postings(
    chunk: pa.RecordBatch, width: int, num_buckets: int
) -> Iterator[Columns]:
    """Yield the chunk's row metadata, which passes through the shuffle unchanged, then its postings per bucket."""
    parts = (
        build_shingle_sets(part["text"].to_pylist(), width)
        for part in iter_text_chunks([chunk], _HASH_CHUNK_BYTES)
    )
    sizes, shingles = map(np.concatenate, zip(*parts))
    digests = [
        xxh3_128_digest(shingles[start:end].data)
        for start, end in pairwise(lengths_to_offsets(sizes).tolist())
    ]
    keys = chunk["key"].to_numpy()
    order = np.argsort(shingles)
    shingles, row_indices = shingles[order], segment_ids(sizes)[order]
    starts, row_counts = find_runs(shingles)
    group_ids = (
        np.add.reduceat(hash_integers(keys)[row_indices], starts) | _GROUP_FLAG
    ).view(np.int64)
    holders = np.where(row_counts > 1, group_ids, keys[row_indices[starts]])

    unique_holders, first_indices, holder_indices = np.unique(
        holders, return_index=True, return_inverse=True
    )
    first_indices = first_indices[unique_holders < 0]
    member_rows = row_indices[
        concat_ranges(starts[first_indices], row_counts[first_indices])
    ]
    groups_by_row = np.repeat(holders[first_indices], row_counts[first_indices])[
        np.argsort(member_rows, kind="stable")
    ]
    memberships = to_list_array(
        np.bincount(member_rows, minlength=len(chunk)), groups_by_row
    )
    rows = _to_struct_array(
        key=keys,
        doc_id=chunk["doc_id"],
        size=sizes,
        digest=pa.array(digests),
        groups=memberships,
    )
    yield {
        "bucket": (hash_integers(keys) % np.uint64(num_buckets)).view(np.int64),
        "row": rows,
        "postings": [None] * len(rows),
    }

    bucket_ids = (shingles[starts] % np.uint64(num_buckets)).view(np.int64)
    # Sort by holder within each bucket, so the arrays compress to little more than the size of the hashes.
    order = np.argsort(bucket_ids * len(unique_holders) + holder_indices)
    bucket_starts, lengths = find_runs(bucket_ids[order])
    postings = _to_struct_array(
        shingles=to_list_array(lengths, shingles[starts][order].view(np.int64)),
        holders=to_list_array(lengths, holders[order]),
        rows=to_list_array(lengths, row_counts[order].astype(np.int32)),
    )
    yield {
        "bucket": bucket_ids[order][bucket_starts],
        "row": [None] * len(postings),
        "postings": postings,
    }


def _count_bucket(bucket: pa.Table) -> Columns:
    """Aggregate a bucket's postings into token weights per holder, passing its row metadata through.

    A token's id is the sum of the hashed keys of all rows that contain it, regardless of how they were grouped.
    """
    rows = bucket["row"].drop_null()
    postings = bucket["postings"].drop_null()
    shingles, holders, row_counts = _shared_postings(*postings.flatten())
    starts, posting_counts = find_runs(shingles)
    hash_sums = np.add.reduceat(
        np.where(holders < 0, holders.view(np.uint64), hash_integers(holders)), starts
    )
    token = np.repeat((hash_sums | _GROUP_FLAG).view(np.int64), posting_counts)
    frequency = np.repeat(
        np.add.reduceat(row_counts, starts, dtype=np.int64), posting_counts
    )

    order = np.lexsort((token, holders))
    first_indices, weight = find_runs(holders[order], token[order])
    first_indices = order[first_indices]
    shares = _to_struct_array(
        holder=holders[first_indices],
        token=token[first_indices],
        frequency=frequency[first_indices],
        weight=weight,
    )
    return {
        "row": pa.chunked_array([*rows.chunks, pa.nulls(len(shares), rows.type)]),
        "share": pa.chunked_array([pa.nulls(len(rows), shares.type), shares]),
    }


def _shared_postings(
    shingles: pa.ChunkedArray, holders: pa.ChunkedArray, row_counts: pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the postings of shingles found in multiple rows, sorted by shingle. These are a small part of the total."""
    order = np.argsort(from_list_array(shingles)[1])
    equals_next = np.diff(from_list_array(shingles)[1][order]) == 0
    is_shared = from_list_array(row_counts)[1][order] > 1
    is_shared[:-1] |= equals_next
    is_shared[1:] |= equals_next
    return [
        from_list_array(column)[1][order[is_shared]]
        for column in (shingles, holders, row_counts)
    ]


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
