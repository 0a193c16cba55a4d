"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

# The standard profile URI for a revisit whose payload digest matches that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7F]")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


def format_record(capture: dict[str, Any]) -> bytes:
    """Serialize a capture as a response if it has a payload, or else as a revisit of its ``original``, if any."""
    is_revisit = capture["payload"] is None
    original = capture.get("original")
    block = (
        (capture["http_headers"] or b"HTTP/1.1 200 OK")
        + BLANK_LINE
        + (capture["payload"] or b"")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": _escape_header_url(capture["url"]),
        "WARC-Payload-Digest": capture["payload_digest"]
        and f"sha1:{capture['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": original and original["captured_at"],
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member so that readers can seek to it. The result always ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB. If that
    byte is nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level=3, wbits=31)
    return member if member[-1] == 0 else member + zlib.compress(b"", wbits=31)


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Yield the responses and revisits in an uncompressed archive, which may arrive in chunks of any size."""
    for fields, block in _split_records(iter(chunks)):
        record_type = fields.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, *body = (
            _END_OF_HTTP_HEADERS.split(block, maxsplit=1) if is_http else (None, block)
        )
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        url = fields.get("warc-target-uri", _DEFAULT_URL)
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": None if url == _DEFAULT_URL else url,
            "captured_at": fields.get("warc-date"),
            "http_headers": http_headers,
            "payload": b"".join(body) if record_type == "response" else None,
            "payload_digest": digest.upper() if algorithm.lower() == "sha1" else None,
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
        }


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Only one record and one chunk are held in memory at a time.
    """
    buffer = bytearray()

    def read_more() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    while True:
        while (header_size := buffer.find(BLANK_LINE)) < 0:
            if not read_more():
                if buffer.strip():
                    raise ValueError("the archive ends inside a record's header")
                return
        version, *lines = (
            buffer[:header_size].strip().decode(errors="replace").split("\r\n")
        )
        del buffer[: header_size + len(BLANK_LINE)]
        if not version:
            continue
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"expected a WARC header with a length, found {version[:40]!r}"
            )
        content_length = int(fields["content-length"])
        while len(buffer) < content_length + len(BLANK_LINE):
            if not read_more():
                raise ValueError("the archive ends inside a record")
        yield fields, bytes(buffer[:content_length])
        del buffer[:content_length]


def _escape_header_url(url: str | None) -> str:
    return (
        _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _DEFAULT_URL
    )
