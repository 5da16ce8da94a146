"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WriteAttempt:
    """The output subdirectory of an in-progress write."""

    name: str
    path: str
    kept: bool = False


class Folder:
    """A handle to a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory or in ``subdir``, sorted and non-recursively."""
        dir_path = self._at(subdir)
        if not self._system.exists(dir_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._at(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(final_path) and self._system.rename(
            temp_path, final_path
        )

    @contextmanager
    def attempt(
        self, prefix: str, *, until_exit: bool = False
    ) -> Iterator[WriteAttempt]:
        """Yield a uniquely named subdirectory for the ``with`` block to write to.

        It is deleted after the block unless the caller sets ``kept``. With ``until_exit``, a kept
        directory is deleted when the application exits. Nothing else in the library deletes files.
        """
        name = f"{prefix}{uuid.uuid4()}"
        attempt = WriteAttempt(name, f"{self.path}/{name}")
        try:
            yield attempt
        finally:
            if not attempt.kept:
                self._system.delete(self._at(name), True)
            elif until_exit:
                self._system.deleteOnExit(self._at(name))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
