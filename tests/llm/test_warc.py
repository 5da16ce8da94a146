import gzip
import io
import json
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from factorloom.llm import queries, queries_sql
from factorloom.llm.warc import Archive, resolve_revisits, write_archive
from factorloom.llm.warc.capture_index import url_key
from factorloom.session import ROWS_PER_TASK_KEY
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.conftest import configured
from tests.llm.builders import make_documents_df

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages, some with content or URLs that mimic WARC record syntax.
ROWS = [
    *(
        (n, f"https://{('a.', '', 'x')[n % 3]}example.com/{n}", f"<p>{n}</p>")
        for n in range(100, 400)
    ),
    *((n, "http://example.org/hot", LARGE) for n in range(400, 500)),
    *[(900, "http://example.net/original", LARGE)] * 2,
    (None, "http://example.net/no-id", LARGE),
    *((n, "http://example.net/small", SMALL) for n in (1, 2)),
    (3, None, None),
    (4, "", ""),
    (
        5,
        "http://example.net/😀 b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (6, "http://example.net/long", "long " * 1_000_000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archive")
    with configured(spark, {ROWS_PER_TASK_KEY: 60}):
        write_archive(
            make_documents_df(spark, ROWS, PAGES_SCHEMA),
            str(path),
            NOON,
            file_bytes=10_000,
            block_lines=8,
        )
    return path


@pytest.fixture(scope="module")
def archive(spark, folder) -> Archive:
    return Archive(spark, folder.as_uri())


def test_payloads_round_trip_and_revisits_refer_to_max_page_id(spark, archive):
    records_df = resolve_revisits(
        archive.fetch(
            archive.captures_of(make_documents_df(spark, ROWS, PAGES_SCHEMA))
        ),
        "payload",
    )
    expected = []
    for page_id, _, html in ROWS:
        type_and_ref = (
            ("revisit", 900) if html == LARGE and page_id != 900 else ("response", None)
        )
        expected.append((page_id, html or "", *type_and_ref, "2024-05-01T12:00:00Z"))
    assert_rows_equal(
        records_df.selectExpr(
            "page_id", "string(payload)", "record_type", "refers_to", "captured_at"
        ),
        expected,
    )


def test_warc_files_can_be_read_sequentially_without_index(folder):
    record_types = []
    paths = list((folder / "records").iterdir())
    for path in paths:
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
            assert headers["WARC-Type"] != "revisit" or block.endswith(
                b"Content-Length: 1000\r\n\r\n"
            )
            record_types.append(headers["WARC-Type"])
    assert [
        record_types.count(record_type)
        for record_type in ("warcinfo", "revisit", "response")
    ] == [len(paths), 101, len(ROWS) - 101]
    assert len(paths) > 12


def test_host_lookup_matches_only_host_and_subdomains(spark, archive):
    hosts_df = make_documents_df(
        spark,
        [("EXAMPLE.com",), ("a.example.com",), ("unknown.test",), (None,)],
        "host string",
    )
    assert_rows_equal(
        archive.captures_under(hosts_df).select("page_id"),
        [(n,) for n in range(100, 400) if n % 3 < 2],
    )


def test_lookup_prunes_index_blocks_by_key_range(spark, tmp_path):
    archive = write_archive(
        make_documents_df(spark, ROWS[:300], PAGES_SCHEMA),
        str(tmp_path),
        NOON,
        block_lines=8,
    )
    [block_index_path] = (tmp_path / "index").glob("*.directory")
    shard_path = block_index_path.with_suffix("")
    blocks = json.loads(block_index_path.read_text())
    keys = [
        json.loads(line)[0]
        for line in gzip.decompress(shard_path.read_bytes()).splitlines()
    ]
    assert keys == sorted(keys) and len(blocks) == 38

    corrupted_bytes = bytearray(shard_path.read_bytes())
    for min_key, max_key, offset, length in blocks:
        if not min_key <= "com,example)/202" <= max_key:
            corrupted_bytes[offset : offset + length] = bytes(length)
    shard_path.write_bytes(corrupted_bytes)
    urls_df = make_documents_df(
        spark,
        [("http://example.com:80/202#top",), ("http://zz/",), ("http://aa/",)],
        "url string",
    )
    assert_rows_equal(
        archive.fetch(archive.captures_of(urls_df)).selectExpr("string(payload)"),
        [("<p>202</p>",)],
    )


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "https://user@Blog.Example.com.:443/A?b=1#c": "com,example,blog)/A?b=1",
        "example.com?q=a@b": "com,example)/?q=a@b",
        "http://example.com": "com,example)/",
    }
    assert_rows_equal(
        make_documents_df(spark, zip(expected_keys), "url string").select(
            "url", url_key(F.col("url"))
        ),
        expected_keys.items(),
    )


def test_write_archive_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    empty_archive = write_archive(
        make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path), NOON
    )
    assert empty_archive.fetch(
        empty_archive.captures_of(make_documents_df(spark, ROWS[:3], PAGES_SCHEMA))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(
            make_documents_df(spark, ROWS[:3], PAGES_SCHEMA), str(tmp_path), NOON
        )


def test_archive_round_trip_query_matches_reference_sql(
    spark, data_dir, tmp_path, as_if_huge
):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages_df.union(pages_df.withColumn("page_id", -F.col("page_id"))).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        queries.archive_round_trip(spark, str(tmp_path)),
        queries_sql.ARCHIVED_RECORDS,
        str(tmp_path),
    )
