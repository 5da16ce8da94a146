"""Spark session setup, shared scratch storage and the size thresholds used to choose query plans."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.factorloom.rowsPerTask"
BROADCAST_ROWS_KEY = "spark.factorloom.broadcastRows"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Settings not given here come from ``spark-submit``."""
    builder = SparkSession.builder.appName("factorloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Listing a few decades of monthly partitions on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum group size that a single task may sort. Larger groups are split by value."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table. Larger tables are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory on first use.

    On a cluster, ``spark.checkpoint.dir`` is required. Only local sessions fall back to a temporary
    directory, because in local mode it is visible to every task.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="factorloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed once and survive executor loss.

    The data is stored as Parquet, which is several times faster to reread than a checkpoint. It is
    deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    scope = _SCRATCH_SCOPE.get()
    with ExitStack() as local_stack:
        output_dir = (scope or local_stack).enter_context(
            Folder(spark, get_shared_dir(spark)).attempt("rows-", until_exit=True)
        )
        rows.write.parquet(output_dir.path)
        output_dir.kept = scope is None
    return spark.read.schema(rows.schema).parquet(output_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit. DataFrames created in the block must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
