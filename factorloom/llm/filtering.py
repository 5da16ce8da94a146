"""Row selection helpers: bounded sampling for model fitting, and filtering documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.lookups import materialize_lookup


def sample_by_hash(df: DataFrame, count: int, key_col: str) -> DataFrame:
    """Return up to ``count`` rows with the smallest hashes of ``key_col``, regardless of partitioning.

    A plain top-N would collect ``count`` rows from every partition, so prefilter to about ``2 * count`` rows in total.
    """
    normalized_hash = F.xxhash64(key_col) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * df.count() <= 2 * count)
        .orderBy(normalized_hash, *df.columns)
        .limit(count)
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents_df`` whose ``doc_id`` is not in ``excluded_df``, using a null-safe anti join."""
    excluded_ids_df = materialize_lookup(excluded_df.select("doc_id").distinct())
    return documents_df.join(
        excluded_ids_df,
        documents_df["doc_id"].eqNullSafe(excluded_ids_df["doc_id"]),
        "left_anti",
    )
