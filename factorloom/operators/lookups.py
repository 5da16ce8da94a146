"""Lookup table and join helpers. Every broadcast in the library goes through a size check here."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.session import (
    get_max_broadcast_rows,
    materialize,
    get_shuffle_partitions,
)

# Lookups with up to this many rows are inlined in the query plan, which avoids writing them to storage.
_MAX_INLINE_ROWS = 20_000

DATE_SPAN_DAYS_EXPR = "coalesce(datediff(max(trade_date), min(trade_date)) + 1, 0)"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(lookup: DataFrame, max_row_count: int) -> DataFrame:
    """Add a broadcast hint if ``max_row_count`` is within the broadcast limit; otherwise return ``lookup`` as is."""
    return (
        F.broadcast(lookup)
        if max_row_count <= get_max_broadcast_rows(lookup.sparkSession)
        else lookup
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that every later use sees the same values, and broadcast it if it is small."""
    materialized = materialize(df)
    return broadcast_if_small(materialized, materialized.count())


def materialize_small_lookup(df: DataFrame) -> DataFrame:
    """Like ``materialize_lookup``, but faster for inputs that are almost always tiny, such as one row per month."""
    spark = df.sparkSession
    arrow_table = df.limit(_MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > _MAX_INLINE_ROWS:
        return materialize_lookup(df)
    return broadcast_if_small(
        spark.createDataFrame(arrow_table, df.schema), arrow_table.num_rows
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that don't. ``keys`` should be a size-checked lookup."""
    return tuple(
        df.join(keys, keys.columns, how).select(*df.columns)
        for how in ("left_semi", "left_anti")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to an unskewed ``lookup`` of any size.

    Each key's rows are distributed across partitions by hashing ``salt_by``. A lookup row is replicated
    only for the salts that occur with its key, so rare keys add little overhead. ``df`` is scanned twice.
    """
    join_key = [join_key] if isinstance(join_key, str) else list(join_key)
    salted = df.withColumn(
        "salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salts_by_key = salted.groupBy(*join_key).agg(F.collect_set("salt").alias("salt"))
    replicated_lookup = lookup.join(salts_by_key, join_key).withColumn(
        "salt", F.explode("salt")
    )
    return salted.join(replicated_lookup, [*join_key, "salt"], how).drop("salt")


def get_date_span_days(df: DataFrame) -> int:
    """Return the inclusive ``trade_date`` span in days, an upper bound on the size of any per-date aggregate."""
    return df.selectExpr(DATE_SPAN_DAYS_EXPR).first()[0]
