"""Write and range-read multi-member gzip files from within Spark tasks.

Spark's writers don't report byte offsets and its readers don't accept byte ranges, so these helpers use
Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import os
import uuid
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def compress(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a single gzip member. Concatenated members form a valid gzip file."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Decompress the gzip member at the given byte range. A corrupt member fails its checksum and raises."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def unique_file_name(suffix: str) -> str:
    """Generate a unique file name so that two attempts of a task never write to the same file."""
    return f"{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_random_access(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(folder).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
