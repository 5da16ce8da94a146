"""A streaming file source over a landing directory of Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorloom.functions.scalars import day
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.grouping import collect_distinct_dates
from factorloom.session import scratch_scope


@dataclass(frozen=True)
class Inbox:
    """A landing directory (``folder``) and checkpoint location (``progress``); both must be on shared storage.

    Without a trigger ``interval``, such as "10 minutes", the stream processes the available files and stops.
    ``max_files`` limits the number of files per micro-batch.
    """

    folder: str
    progress: str
    interval: str | None = None
    max_files: int | None = None


def consume(
    spark: SparkSession,
    inbox: Inbox,
    schema: StructType,
    process_batch: Callable[[DataFrame], object],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint.

    Intermediate data materialized by a batch is cleaned up when the batch finishes.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            process_batch(nullify_non_finite(batch_df))

    # With the default maxFileAge, Spark would skip a late-arriving file written a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if inbox.max_files:
        reader = reader.option("maxFilesPerTrigger", inbox.max_files)
    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    return (
        reader.parquet(inbox.folder)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", inbox.progress)
        .trigger(**trigger)
        .start()
    )


def replay_archive(
    archive_df: DataFrame,
    arrival_col: str,
    base_dir: str,
    start_query: Callable[[Inbox], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay archived rows through a streaming job in order of ``arrival_col``, a non-null date column.

    The rows are split by arrival date into up to ``num_chunks`` chunks, written under the new ``base_dir``.
    The job stops after each chunk and resumes from its checkpoint, as a scheduled job would.
    """
    inbox = Inbox(f"{base_dir}/inbox", f"{base_dir}/progress")
    dates = collect_distinct_dates(archive_df, arrival_col)
    chunk_size = max(1, ceil(len(dates) / num_chunks))
    for offset in range(0, len(dates), chunk_size):
        chunk_dates = dates[offset : offset + chunk_size]
        chunk_df = archive_df.filter(
            f"{arrival_col} BETWEEN {day(chunk_dates[0])} AND {day(chunk_dates[-1])}"
        )
        chunk_df.write.parquet(f"{inbox.folder}/{chunk_dates[0]}")
        start_query(inbox).awaitTermination()
