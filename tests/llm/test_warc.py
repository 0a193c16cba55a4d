"""Test WARC round trips, the byte-level record format, and rewriting archives produced by other tools."""

import base64
import gzip
import random
import zlib
from hashlib import sha1

import pytest

from curbsight.llm import jobs
from curbsight.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_deduplicated,
)
from curbsight.llm.warc_records import gzip_member, parse_records
from tests.llm.corpus import (
    SCHEMAS,
    sort_rows,
    generate_text,
    add_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows

# Synthetic pages, including payloads and a URL that mimic WARC record boundaries.
EDGE_CASE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0é😀\r\n\r"
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", "<p>same</p>")
        for page_id in range(1, 40)
    ),
    (40, "https://example.org/a b\r\nWARC-Type: revisit", EDGE_CASE_PAYLOAD),
    (41, None, EDGE_CASE_PAYLOAD),
    (42, "", None),
    (43, "https://example.org/é", ""),
    (44, "https://example.org/long", generate_text(44, 50_000)),
    (45, "https://example.org/ends", "\r\n"),
    (None, "https://example.org/nameless", "<p>same</p>"),
]


def digest(payload):
    return base64.b32encode(sha1(payload).digest()).decode()


def make_external_warc_record(record_type, url, block, *extra_headers):
    headers = [
        b"WARC/1.0",
        b"warc-type: " + record_type,
        b"WARC-Target-URI: " + url,
        b"WARC-Date: 2020-01-01T00:00:00Z",
        *extra_headers,
    ]
    headers += [
        b"Content-Type: application/http;msgtype=response",
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join(headers) + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_deduplicates_payloads_and_writes_valid_warc_records(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=[*PAGES, PAGES[0], PAGES[38], PAGES[44]])
    result_df = jobs.archive_pages(spark, corpus_dir, str(tmp_path / "archives"))
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    last_id_by_payload = {
        payload: page_id for page_id, payload in payloads.items() if page_id
    }
    assert rows(result_df) == sort_rows(
        (
            page_id,
            len(data),
            digest(data),
            *(
                ("response", None)
                if last_id_by_payload[data] == page_id
                else ("revisit", last_id_by_payload[data])
            ),
        )
        for page_id, data in payloads.items()
    )

    records = {}
    for archive in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            raw_headers, block = decompressor.decompress(remaining).split(
                b"\r\n\r\n", 1
            )
            headers = dict(
                line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
            )
            remaining = decompressor.unused_data
            assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            records[headers["WARC-Record-ID"]] = (
                headers,
                block[:-4].split(b"\r\n\r\n", 1)[1],
            )
    assert len(records) == len(PAGES)
    assert sum(len(payload) for _, payload in records.values()) == sum(
        map(len, last_id_by_payload)
    )
    for record_id, (headers, _) in records.items():
        original_headers, payload = records[headers.get("WARC-Refers-To", record_id)]
        assert (original_headers["WARC-Type"], f"sha1:{digest(payload)}") == (
            "response",
            headers["WARC-Payload-Digest"],
        )


def test_payloads_below_min_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")],
    )
    write_deduplicated(
        pages_to_captures(add_clashing_columns(pages_df)),
        str(tmp_path / "out"),
        min_bytes=3,
        records_per_archive=1,
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "out")))
    assert rows(resolved_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


def test_rewriting_external_archives_preserves_revisit_records(spark, tmp_path):
    image_bytes = random.Random(0).randbytes(5000)
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"
    records = [
        make_external_warc_record(b"warcinfo", b"none", b"software: made up"),
        make_external_warc_record(
            b"response", b"http://a.test/", http_headers + image_bytes
        ),
        make_external_warc_record(
            b"response", b"http://b.test/", http_headers + image_bytes
        ),
        make_external_warc_record(
            b"revisit",
            b"http://c.test/",
            http_headers,
            f"WARC-Payload-Digest: sha1:{digest(image_bytes)}".encode(),
        ),
        make_external_warc_record(
            b"revisit",
            b"http://d.test/",
            b"",
            f"WARC-Payload-Digest: sha1:{digest(b'lost')}".encode(),
        ),
        make_external_warc_record(b"revisit", b"http://e.test/", b""),
    ]
    (tmp_path / "old").mkdir()
    (tmp_path / "old/crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    write_deduplicated(
        read_archives(spark, str(tmp_path / "old")), str(tmp_path / "new")
    )
    rewritten_df = read_archives(spark, str(tmp_path / "new"))
    assert rows(
        rewritten_df.where("payload IS NOT NULL"), "http_headers", "payload"
    ) == [(http_headers[:-4], image_bytes)]
    assert rows(resolve_revisits(rewritten_df), "record_type", "payload_bytes") == [
        ("response", 5000),
        *[("revisit", 5000)] * 2,
        *[("revisit", None)] * 2,
    ]


def test_handles_empty_input(spark, tmp_path):
    assert jobs.archive_pages(spark, write_corpus(tmp_path)).isEmpty()


def test_parse_records_handles_any_chunk_size_and_rejects_corrupted_input():
    record = make_external_warc_record(
        b"response",
        b"http://a.test/",
        b"HTTP/1.1 200 OK\r\n\r\n" + EDGE_CASE_PAYLOAD.encode(),
    )
    assert [
        parsed["payload"]
        for parsed in parse_records(bytes([byte]) for byte in record * 2)
    ] == [EDGE_CASE_PAYLOAD.encode()] * 2
    # These archives are deliberately truncated or malformed.
    for corrupted in (record[:-9], record[:30], b"junk\r\n\r\n" + record):
        with pytest.raises(ValueError):
            list(parse_records([corrupted]))


def test_gzip_member_ends_with_zero_byte_for_large_record():
    member = gzip_member(bytes(17 << 20))
    assert member[-1] == 0 and len(gzip.decompress(member)) == 17 << 20


def test_read_archives_rejects_incomplete_write(spark, tmp_path):
    pages_df = make_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, None, f"page {page_id}") for page_id in range(3)],
    )
    write_deduplicated(
        pages_to_captures(pages_df), str(tmp_path / "crawl"), records_per_archive=1
    )
    last_archive = max(tmp_path.glob("crawl/*.warc.gz"))
    last_archive.rename(str(last_archive).removesuffix("warc.gz") + "txt")
    with pytest.raises(ValueError, match="unfinished"):
        read_archives(spark, str(tmp_path / "crawl"))
