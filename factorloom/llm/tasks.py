"""Helpers for running Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.llm.arrays import lengths_to_offsets, slices_by_budget
from factorloom.llm.memory import release_worker_memory

# Maps each output column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Any]

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64
# Limits on how much input and output map_rows buffers as Python objects.
_ROWS_PER_BATCH = 256
_OUTPUT_BATCH_BYTES = 4 << 20
# Max batch size sent from the JVM to Python. Just under twice the largest text chunk, to avoid a tiny trailing chunk.
_MAX_BATCH_BYTES = 4_000_000
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def clean_text(column: str = "text") -> Column:
    """Return the column as a valid UTF-8 string, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, cleaned ``text`` and ``extra_cols`` to avoid collisions with internal column names."""
    return documents.select(
        F.col("doc_id").cast("long"), clean_text().alias("text"), *extra_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(dict(columns), arrow_schema).to_batches()
        release_worker_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each containing about ``chunk_bytes`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of rows, for record-at-a-time processing."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        columns, buffered_bytes = defaultdict(list), 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            for name, value in row.items():
                columns[name].append(value)
                buffered_bytes += sys.getsizeof(value)
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield columns
                columns, buffered_bytes = defaultdict(list), 0
        if columns:
            yield columns

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(dict(func(group)), arrow_schema), spark_schema
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``chunk_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in slices_by_budget(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, chunk_bytes
        ):
            yield batch[row_slice]


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flattened values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and flattened values of an Arrow list array."""
    return (
        pc.list_value_length(column).to_numpy().astype(np.int64),
        pc.list_flatten(column).to_numpy(),
    )


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _configure_local_worker_path(spark)
    _limit_arrow_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured for the session.

    Each task holds several copies of a batch off-heap, where Spark neither tracks nor spills them.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


def _configure_local_worker_path(spark: SparkSession) -> None:
    """Add the library to the workers' ``PYTHONPATH`` in local mode. Clusters get it through ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
