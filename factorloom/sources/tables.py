"""The table interface and its default implementation: Parquet directories tracked by a manifest.

Spark's ``append`` and ``overwrite`` are not atomic. A partially appended month would advance the
table's latest date and permanently exclude the remaining rows, and a partial overwrite loses data.
Each write therefore goes to a new directory and is committed only when a new manifest lists it::

    <table>/write=<id>/trade_date=2024-12-01/part-*.parquet
    <table>/_manifests/0000000007.json

Committed files are never modified or deleted, so a job can overwrite the dates that it is reading.
A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.functions.scalars import in_dates
from factorloom.operators.cleaning import nullify_non_finite
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import create_local_df
from factorloom.sources.folders import Folder

_MANIFEST_DIR = "_manifests"
_WRITE_DIR_PREFIX = "write="


class Table(Protocol):
    """The table interface required by the monthly run. A table that doesn't exist yet reads as empty."""

    date_column: str | None

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``."""

    def latest_date(self) -> date | None:
        """Return the latest stored date, or None if the table is empty."""

    def append(self, df: DataFrame) -> int:
        """Atomically append ``df`` and return its row count."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return its row count."""


class ConcurrentWriteError(RuntimeError):
    """The write was not committed because another job modified the table concurrently."""


class _Manifest(NamedTuple):
    version: int
    # Maps each active directory, relative to the table root, to the ISO dates that it contains.
    folders: dict[str, list[str]]
    labels: list[str]


class ParquetTable:
    """A versioned Parquet table at ``path``.

    ``date_column`` is the non-null column used for partial reads and overwrites; pass None for a
    table that is always read and written in full. Writes are partitioned by date unless
    ``partitioned`` is False, which avoids many small files in a small table and can be changed at
    any time. A write may have a ``label``, which is committed with it, so that a restarted job can
    check whether that write succeeded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str | None = "trade_date",
        *,
        partitioned: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_column = date_column
        self.partitioned = partitioned and date_column is not None
        self._root = Folder(spark, path)
        self._last_scan: tuple[list[str], DataFrame] | None = None

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``dates``. Later writes don't affect the result."""
        folders = self._manifest().folders
        if dates is None:
            return self._scan(folders)
        return self._scan(_filter_folders_by_dates(folders, dates)).filter(
            in_dates(self.date_column, dates)
        )

    def written_since(self, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after ``version``, without scanning the rest."""
        return self._scan(
            self._manifest().folders.keys() - self._manifest(version).folders.keys()
        )

    def dates(self) -> set[date]:
        """Return the stored dates from the manifest, without scanning any data."""
        return _get_folder_dates(self._manifest().folders)

    def latest_date(self) -> date | None:
        """Return the latest stored date, or None if the table is empty."""
        return max(self.dates(), default=None)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        versions = (
            name.removesuffix(".json")
            for name in self._root.names(_MANIFEST_DIR)
            if name.endswith(".json")
        )
        return max(map(int, versions), default=0)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return self._manifest().labels

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Atomically append ``df`` and return its row count. Appending an empty DataFrame is a no-op."""
        return self._write(self._laid_out(df), self._manifest(), (), label)

    def replace(
        self, df: DataFrame, label: str | None = None, *, gather_dates: bool = True
    ) -> int:
        """Overwrite the table with ``df``, regardless of its previous schema, and return the row count.

        With ``gather_dates=False`` the shuffle is skipped, and each task writes a file for each of its dates.
        """
        current = self._manifest()
        return self._write(
            self._laid_out(df) if gather_dates else self._typed(df),
            current,
            current.folders,
            label,
        )

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[date],
        label: str | None = None,
        *,
        keeping: DataFrame | None = None,
    ) -> None:
        """Overwrite ``dates`` with ``df``. Directories that contain none of those dates are left untouched.

        ``keeping`` holds existing rows of those dates to retain. They are already grouped by date and aren't shuffled.
        """
        current = self._manifest()
        outdated = _filter_folders_by_dates(current.folders, dates)
        if colocated_dates := _get_folder_dates(outdated) - set(dates):
            df = (
                self._scan(outdated)
                .filter(in_dates(self.date_column, colocated_dates))
                .unionByName(self._typed(df))
            )
        output_df = self._laid_out(df)
        self._write(
            output_df if keeping is None else self._typed(keeping).union(output_df),
            current,
            outdated,
            label,
        )

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories, which a retention job may delete while the table is not in use."""
        active, unused = self._manifest().folders, []
        for write_dir in (
            name for name in self._root.names() if name.startswith(_WRITE_DIR_PREFIX)
        ):
            partitions = [
                f"{write_dir}/{name}"
                for name in self._root.names(write_dir)
                if name.startswith(f"{self.date_column}=")
            ]
            unused += [
                f"{self.path}/{folder}"
                for folder in partitions or [write_dir]
                if folder not in active
            ]
        return unused

    def _write(
        self,
        df: DataFrame,
        current: _Manifest,
        outdated: Collection[str],
        label: str | None,
    ) -> int:
        folders = {
            folder: iso_dates
            for folder, iso_dates in current.folders.items()
            if folder not in outdated
        }
        with self._root.attempt(_WRITE_DIR_PREFIX) as attempt:
            row_count, new_folders = self._save(df, attempt.name)
            if row_count:
                attempt.kept = True
                folders.update(new_folders)
        if folders != current.folders:
            manifest = _Manifest(
                current.version + 1,
                folders,
                [*current.labels, label] if label else current.labels,
            )
            if not self._root.create_text(
                _get_manifest_path(manifest.version), json.dumps(manifest._asdict())
            ):
                raise ConcurrentWriteError(
                    f"Version {manifest.version} of {self.path} was written by another job."
                )
        return row_count

    def _save(self, df: DataFrame, write_dir: str) -> tuple[int, dict[str, list[str]]]:
        """Write ``df``, then read it back to return its row count and manifest entries."""
        if self.partitioned:
            df.write.partitionBy(self.date_column).parquet(f"{self.path}/{write_dir}")
            folders = [
                f"{write_dir}/{name}"
                for name in self._root.names(write_dir)
                if name.startswith(f"{self.date_column}=")
            ]
        else:
            df.write.parquet(f"{self.path}/{write_dir}")
            folders = [write_dir]
        if self.date_column is None:
            return self._scan(folders).count(), {write_dir: []}

        counts_by_date = dict(
            aggregate(self._scan(folders), [self.date_column], "count(*)").collect()
        )
        if None in counts_by_date:
            raise ValueError(
                f"Rows without a {self.date_column} can't be stored in {self.path}."
            )
        iso_dates = sorted(map(date.isoformat, counts_by_date))
        new_folders = (
            {f"{write_dir}/{self.date_column}={day}": [day] for day in iso_dates}
            if self.partitioned
            else {write_dir: iso_dates}
        )
        return sum(counts_by_date.values()), new_folders

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast and, if partitioned, rebalance by date: small partitions get one file, large ones span many tasks."""
        return (
            self._typed(df).hint("rebalance", self.date_column)
            if self.partitioned
            else self._typed(df)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        # Directories are immutable, so the file listing from a write's row count can be reused by the next read.
        cache_key = sorted(folders)
        if self._last_scan is None or self._last_scan[0] != cache_key:
            partitioned = [f for f in cache_key if "/" in f]
            unpartitioned = [f for f in cache_key if "/" not in f]
            scans = (
                self._scan_alike(group)
                for group in (partitioned, unpartitioned)
                if group
            )
            self._last_scan = cache_key, nullify_non_finite(
                reduce(DataFrame.unionByName, scans)
            )
        return self._last_scan[1]

    def _scan_alike(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*self.schema.names)

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        if not version:
            return _Manifest(0, {}, [])
        return _Manifest(
            **json.loads(self._root.read_text(_get_manifest_path(version)))
        )


def _get_manifest_path(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _filter_folders_by_dates(
    folders: dict[str, list[str]], dates: Collection[date]
) -> dict[str, list[str]]:
    target_dates = {value.isoformat() for value in dates}
    return {
        folder: iso_dates
        for folder, iso_dates in folders.items()
        if target_dates.intersection(iso_dates)
    }


def _get_folder_dates(folders: dict[str, list[str]]) -> set[date]:
    return {
        date.fromisoformat(value)
        for iso_dates in folders.values()
        for value in iso_dates
    }
