"""Token counting with a cache keyed by content digest, so that each text is encoded once per tokenizer.

A corpus is recounted after every cleaning step and every new crawl, even though most texts are
unchanged. Only digests are joined to the cache; a text is reread only on a cache miss.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.llm.tasks import Columns, map_texts, select_texts
from factorloom.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile
from factorloom.operators.lookups import broadcast_if_small, salted_join
from factorloom.session import materialize
from factorloom.sources.tables import ParquetTable

_CACHE_SCHEMA = "tokenizer_version string, content_digest binary, n_tokens long"


def open_count_cache(spark: SparkSession, path: str) -> ParquetTable:
    """Open the cache at ``path``, which is empty if it doesn't exist yet. Multiple tokenizers can share a cache."""
    return ParquetTable(
        spark, path, StructType.fromDDL(_CACHE_SCHEMA), date_column=None
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    cache: ParquetTable,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``content_digest`` (SHA-256) for each input row.

    Texts missing from ``cache`` for this tokenizer version are encoded once each, and their counts are
    appended atomically. Text is normalised before hashing and encoding. By default this only replaces
    nulls with empty strings and repairs invalid UTF-8, because anything more would change the counts
    for some tokenizers. Use ``normalise`` to add any steps that are also applied during training.

    Null or empty texts have zero bytes and tokens. Long texts are not truncated. Duplicate rows and
    null ids are preserved, empty input produces empty output, and other columns are ignored.
    """
    texts_df = select_texts(documents)
    if normalise is not None:
        texts_df = select_texts(texts_df.withColumn("text", normalise(F.col("text"))))
    texts_df = texts_df.withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    digests_df = materialize(
        texts_df.selectExpr(
            "doc_id", "bigint(octet_length(text)) AS n_bytes", "content_digest"
        )
    )

    cache_keys_df = digests_df.select("content_digest").distinct()
    misses_df = materialize(
        cache_keys_df.join(
            _read_cached_counts(cache, tokenizer), "content_digest", "left_anti"
        )
    )
    if n_misses := misses_df.count():
        # Duplicates are combined map-side before the shuffle, and Spark pushes a broadcast semi join below that step.
        unique_texts_df = texts_df.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        uncached_df = unique_texts_df.join(
            broadcast_if_small(misses_df, n_misses), "content_digest", "left_semi"
        )
        cache.append(_compute_token_counts(uncached_df, tokenizer))

    counts_df = salted_join(
        digests_df, _read_cached_counts(cache, tokenizer), "content_digest", "doc_id"
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "content_digest")


def _read_cached_counts(cache: ParquetTable, tokenizer: TokenizerFile) -> DataFrame:
    return (
        cache.read()
        .filter(F.col("tokenizer_version") == tokenizer.version)
        .drop("tokenizer_version")
    )


def _compute_token_counts(texts_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        return {
            "tokenizer_version": [tokenizer.version] * len(chunk),
            "content_digest": chunk["content_digest"],
            "n_tokens": [
                len(ids) // TOKEN_ID_DTYPE.itemsize
                for ids in tokenizer.encode(chunk["text"].to_pylist())
            ],
        }

    return map_texts(texts_df, count_chunk_tokens, _CACHE_SCHEMA)
