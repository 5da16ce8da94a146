"""Write pages to WARC files and read them back through the capture index::

    <archive>/records/*.warc.gz      one gzip member per record
    <archive>/index/                 see ``capture_index``

Orphaned files from failed tasks are not indexed, so they are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.tasks import clean_text, map_rows
from factorloom.llm.warc import files
from factorloom.llm.warc.capture_index import CaptureIndex, host_key, url_key
from factorloom.llm.warc.records import (
    RECORDS_SCHEMA,
    build_warcinfo_record,
    build_page_record,
    parse_record,
)
from factorloom.operators.grouping import aggregate
from factorloom.operators.lookups import broadcast_if_small, salted_join
from factorloom.session import materialize, get_shuffle_partitions
from factorloom.sources.folders import Folder

# Records that start in the same file split of this size are read by the same task.
_SPLIT_BYTES = 1 << 20
# Typical lookup row size, used to convert variable-length URLs to a row count for the broadcast size check.
_LOOKUP_ROW_BYTES = 100


class Archive:
    """An indexed WARC archive stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = f"{path.rstrip('/')}/records"
        self.index = CaptureIndex(spark, f"{path.rstrip('/')}/index")

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose URL key matches a ``url`` exactly once. Unknown URLs return no rows."""
        keys = urls.select(url_key(_target_uri()).alias("low")).distinct()
        return self.index.lookup(keys.withColumn("high", F.col("low")))

    def captures_under(self, hosts: DataFrame) -> DataFrame:
        """Return the distinct captures for each ``host`` and its subdomains."""
        host_prefixes = hosts.select(
            host_key(clean_text("host")).alias("stem")
        ).distinct()
        # "*" and "-" sort right after ")" and ",". No key ends with either right after its host, so they are safe upper bounds.
        bounds = "inline(array((stem || ')' AS low, stem || '*' AS high), (stem || ',' AS low, stem || '-' AS high)))"
        return self.index.lookup(host_prefixes.selectExpr(bounds)).distinct()

    def fetch(self, captures: DataFrame) -> DataFrame:
        """Read the record of each capture by its byte range.

        Returns ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``, ``refers_to_record``
        and ``payload``, which is null for a revisit.
        """
        split_id = F.expr(f"offset DIV {_SPLIT_BYTES}")
        # Set the partition count explicitly: index rows are far smaller than the records they point to.
        num_partitions = get_shuffle_partitions(captures.sparkSession)
        ranges = captures.select("file", "offset", "length").repartition(
            num_partitions, "file", split_id
        )
        return map_rows(
            ranges.sortWithinPartitions("file", "offset"),
            partial(_read_records, self.records),
            RECORDS_SCHEMA,
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 256,
    compression_level: int = 3,
) -> Archive:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive and index them.

    The payload is the full HTML encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is stored as a response
    and the rest as revisits of it. Null IDs sort lowest, and rows tied for the largest ID are all
    responses. A null or empty URL becomes ``about:blank``, and whitespace in URLs is percent-encoded.
    Empty input produces an empty archive. Extra columns are ignored.

    Files roll over after ``file_bytes``, and each index block holds ``block_lines`` captures.
    """
    spark = pages.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty.")
    archive = Archive(spark, path)
    payload = clean_text("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("long"),
        _target_uri().alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload"))).withColumn(
        "page", F.struct("page_id", "digest")
    )

    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_records, archive.records, date, file_bytes, compression_level
    )
    with_originals = rows.join(
        _find_revisits(rows, min_revisit_bytes), "page", "left"
    ).drop("page")
    captures = map_rows(
        with_originals,
        write_partition,
        "url string, page_id long, file string, offset long, length long",
    )
    archive.index.build(
        materialize(captures.withColumn("url_key", url_key(F.col("url"))).drop("url")),
        block_lines,
    )
    return archive


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that response's ``page_id`` as ``refers_to``.

    ``records`` is the output of ``fetch``, and ``columns`` can be ``payload`` or any column derived from
    it. Revisits whose response is missing from ``records`` get nulls.
    """
    materialized = materialize(records)
    responses = materialized.filter("record_type = 'response'")
    originals = responses.dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = materialized.filter("record_type = 'revisit'").drop(*columns)
    resolved = salted_join(revisits, originals, "refers_to_record", "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _target_uri() -> Column:
    """Return the ``url`` column sanitized for use as a WARC header value."""
    url = F.coalesce(F.nullif(clean_text("url"), F.lit("")), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _find_revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate ``page`` to its ``original``. Only IDs, URLs and digests are shuffled."""
    candidates = materialize(
        rows.select("page", "url", F.length("payload").alias("bytes"))
    )
    candidates = candidates.filter(F.col("bytes") >= min_bytes).select(
        "page", "page.*", "url"
    )
    originals = aggregate(
        candidates, ["digest"], "max(struct(page_id, url)) AS original", "count(*) AS n"
    )
    duplicates = salted_join(
        candidates.drop("url"), originals.filter("n > 1"), "digest", "page_id"
    )
    revisits = materialize(
        duplicates.filter("NOT page_id <=> original.page_id")
        .select("page", "original")
        .distinct()
    )
    weighted_row_count = revisits.selectExpr(
        f"ifnull(sum(1 + octet_length(original.url) DIV {_LOOKUP_ROW_BYTES}), 0)"
    ).first()[0]
    return broadcast_if_small(revisits, weighted_row_count)


def _write_records(
    folder: str, date: str, file_bytes: int, level: int, pages: Iterator[dict]
) -> Iterator[dict]:
    for first_page in pages:
        file_name = files.unique_file_name(".warc.gz")
        with files.create(folder, file_name) as file:
            offset = file.write(
                files.compress(build_warcinfo_record(file_name, date), level)
            )
            for page in chain([first_page], pages):
                length = file.write(
                    files.compress(build_page_record(page, date), level)
                )
                yield {
                    "url": page["url"],
                    "page_id": page["page_id"],
                    "file": file_name,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= file_bytes:
                    break


def _read_records(folder: str, captures: Iterable[dict]) -> Iterator[dict]:
    for file_name, file_captures in groupby(captures, itemgetter("file")):
        with files.open_random_access(folder, file_name) as file:
            for capture in file_captures:
                yield parse_record(
                    files.read_gzip_member(file, capture["offset"], capture["length"])
                )
