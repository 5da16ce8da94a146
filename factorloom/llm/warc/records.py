"""Serialize and parse WARC 1.1 (ISO 28500) response and identical-payload revisit records."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Mapping

_END_OF_HEADERS = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORDS_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, record_id string,"
    " refers_to_record string, payload binary"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: factorloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response for a page (``page_id``, ``url``, ``payload``, ``digest``), or a revisit if ``original`` is set."""
    original = page["original"]
    payload = page["payload"]
    digest = page["digest"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest.hex(), date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": _format_digest(digest),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest.hex(), date
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return _serialize_record(
        headers,
        http_headers.encode() + _END_OF_HEADERS + (b"" if original else payload),
    )


def parse_record(record: bytes) -> dict:
    """Parse a page record into a ``RECORDS_SCHEMA`` row. The payload is None for revisits."""
    header_bytes, _, body = record.partition(_END_OF_HEADERS)
    version, *header_lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _END_OF_HEADERS
    ):
        raise ValueError("These bytes are not one whole WARC record.")
    payload = body.removesuffix(_END_OF_HEADERS).partition(_END_OF_HEADERS)[2]
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _END_OF_HEADERS + block + _END_OF_HEADERS


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
