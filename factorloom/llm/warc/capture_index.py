"""A two-level index from URLs to the byte ranges of their records.

Captures are sorted by a URL key that starts with the reversed host, so a site and its subdomains are
adjacent. The sorted lines are split into independently compressed blocks, and a sparse directory stores
each block's first key, last key and byte range. A lookup binary-searches the directory, range-reads the
candidate blocks, and binary-searches those.

Each range partition writes one shard of blocks with its own directory, so no task has to hold the whole
index. The shard manifest is written last, and only the files it lists are part of the index.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.tasks import map_rows
from factorloom.llm.warc import files
from factorloom.session import get_max_rows_per_task, get_shuffle_partitions

CAPTURES_SCHEMA = "url_key string, page_id long, file string, offset long, length long"

# Caps the size of the shard manifest, which is sent to every lookup task. Past this limit, shards get larger.
_MAX_SHARDS = 50_000
_CAPTURE_FIELDS = ("url_key", "page_id", "file", "offset", "length")
_URL_PARTS_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^#]*)"
)


def url_key(url: Column) -> Column:
    """Return the sort key of a URL: ``https://Blog.Example.com:443/a?b#c`` becomes ``com,example,blog)/a?b``.

    The scheme, user info, port and fragment are dropped, and the host is lowercased.
    """
    path_and_query = F.regexp_extract(url, _URL_PARTS_PATTERN, 2)
    return F.concat(
        host_key(url),
        F.when(path_and_query.startswith("/"), ")").otherwise(")/"),
        path_and_query,
    )


def host_key(url: Column) -> Column:
    """Return the host labels of a URL or bare hostname, reversed and comma-separated."""
    host = F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1)), r"\.?(:[0-9]*)?$", ""
    )
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


class CaptureIndex:
    """A capture index stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def build(self, captures: DataFrame, block_lines: int = 256) -> None:
        """Index materialized ``CAPTURES_SCHEMA`` rows. A hot URL's captures can span multiple blocks and shards."""
        num_shards = min(
            math.ceil((captures.count() + 1) / get_max_rows_per_task(self.spark)),
            _MAX_SHARDS,
        )
        sorted_captures = captures.repartitionByRange(
            num_shards, *_CAPTURE_FIELDS
        ).sortWithinPartitions(*_CAPTURE_FIELDS)
        write_partition = partial(_write_shard, self.folder, block_lines)
        map_rows(
            sorted_captures, write_partition, "first string, last string, shard string"
        ).write.parquet(f"{self.folder}/shards")

    def lookup(self, key_ranges: DataFrame) -> DataFrame:
        """Return the ``CAPTURES_SCHEMA`` rows with keys in [``low``, ``high``], once per matching range."""
        shards = sorted(
            map(tuple, self.spark.read.parquet(f"{self.folder}/shards").collect())
        )
        sorted_ranges = (
            key_ranges.select("low", "high")
            .repartitionByRange("low")
            .sortWithinPartitions("low")
        )
        schema = "shard string, offset long, length long, low string, high string"
        requests = map_rows(
            sorted_ranges, partial(_find_blocks, self.folder, shards), schema
        )
        # Repartition by block so that a wide range is spread across tasks and each block is read only once.
        partitioned_requests = requests.repartition(
            get_shuffle_partitions(self.spark), "shard", "offset"
        )
        sorted_requests = partitioned_requests.sortWithinPartitions("shard", "offset")
        return map_rows(
            sorted_requests, partial(_search_blocks, self.folder), CAPTURES_SCHEMA
        )


def _write_shard(
    folder: str, block_lines: int, captures: Iterator[dict]
) -> Iterator[dict]:
    lines = map(itemgetter(*_CAPTURE_FIELDS), captures)
    blocks = iter(lambda: list(islice(lines, block_lines)), [])
    if (first_block := next(blocks, None)) is None:
        return
    shard = files.unique_file_name(".jsonl.gz")
    directory = []
    with files.create(folder, shard) as file:
        for block in chain([first_block], blocks):
            gzip_member = files.compress(
                "".join(f"{json.dumps(line)}\n" for line in block).encode(), level=6
            )
            directory.append((block[0][0], block[-1][0], file.tell(), len(gzip_member)))
            file.write(gzip_member)
    with files.create(folder, f"{shard}.directory") as file:
        file.write(json.dumps(directory).encode())
    yield {"first": directory[0][0], "last": directory[-1][1], "shard": shard}


def _find_overlapping(entries: list, low: str, high: str) -> list:
    """Return the sorted (first key, last key, ...) entries that overlap [``low``, ``high``]."""
    return entries[
        bisect_left(entries, low, key=itemgetter(1)) : bisect_right(
            entries, high, key=itemgetter(0)
        )
    ]


def _find_blocks(
    folder: str, shards: list, key_ranges: Iterable[dict]
) -> Iterator[dict]:
    @lru_cache(maxsize=4)
    def read_directory(shard: str) -> list:
        with files.open_random_access(folder, f"{shard}.directory") as file:
            return json.loads(file.read())

    for key_range in key_ranges:
        for _, _, shard in _find_overlapping(shards, **key_range):
            for _, _, offset, length in _find_overlapping(
                read_directory(shard), **key_range
            ):
                yield {"shard": shard, "offset": offset, "length": length, **key_range}


def _search_blocks(folder: str, requests: Iterable[dict]) -> Iterator[dict]:
    @lru_cache(maxsize=1)
    def read_block(shard: str, offset: int, length: int) -> list:
        with files.open_random_access(folder, shard) as file:
            return [
                json.loads(line)
                for line in files.read_gzip_member(file, offset, length).splitlines()
            ]

    for request in requests:
        lines = read_block(request["shard"], request["offset"], request["length"])
        start = bisect_left(lines, request["low"], key=itemgetter(0))
        for line in lines[
            start : bisect_right(lines, request["high"], key=itemgetter(0))
        ]:
            yield dict(zip(_CAPTURE_FIELDS, line))
