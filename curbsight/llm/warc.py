"""Read and write deduplicated web archives, which store each payload once and its duplicates as revisit records.

A *capture* is a row of ``page_id``, ``url``, ``captured_at``, ``http_headers``, ``payload`` and
``payload_digest`` (base32 SHA-1). A revisit has a null payload. Captures come from a table of pages or
from existing archives, so ``write_deduplicated(read_archives(spark, old), new)`` rewrites a crawl.

Only headers are grouped and joined by digest. I/O uses Spark's built-in text reader and writer, so it
works on any file system, streams archives of any size, and tolerates task failures.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbsight.llm.columns import text_of
from curbsight.llm.joins import join_skewed
from curbsight.llm.warc_records import (
    BLANK_LINE,
    format_record,
    gzip_member,
    parse_records,
)
from curbsight.operators.frames import aggregate, union_all
from curbsight.sources import filesystem
from curbsight.sources.scratch import materialize

RECORDS_PER_ARCHIVE = 50_000

_HEADER_COLUMNS = [
    "record_id",
    "page_id",
    "url",
    "captured_at",
    "http_headers",
    "payload_digest",
]
_HTML_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_RECORD_BATCH_SIZE = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
    }
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures. Other columns are ignored.

    The payload is the UTF-8 encoded page, or empty for a null page. ``captured_at`` defaults to the current time.
    """
    payload = text_of("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("captured_at"),
        F.lit(_HTML_HEADERS).alias("http_headers"),
        payload.alias("payload"),
        _payload_digest(payload).alias("payload_digest"),
    )


def write_deduplicated(
    captures: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write captures as ``.warc.gz`` files with regenerated WARC headers. ``output_dir`` must not exist yet.

    Among captures with identical payloads of at least ``min_bytes``, the one with the highest ``page_id``
    is written as a response and the rest as revisits. Null ids rank lowest, and the record id breaks ties.
    Smaller payloads are always written as responses. An existing revisit remains a revisit and refers to
    the response with its digest, if there is one. Exact duplicate rows produce a single record. Whitespace
    and control characters in a URL are percent-encoded, and a null or empty URL is written as ``about:blank``.
    """
    records = captures.withColumn("record_id", _record_id()).select(
        *_HEADER_COLUMNS, "payload"
    )
    headers = records.groupBy(*_HEADER_COLUMNS, _payload_bytes()).agg(
        F.count("*").alias("copies")
    )
    is_duplicate = (F.col("payload_bytes") >= min_bytes) & (
        F.col("record_id") != F.col("original.record_id")
    )
    is_revisit = F.col("payload_bytes").isNull() | is_duplicate.eqNullSafe(True)
    flagged_headers = _with_original_record(materialize(headers)).withColumn(
        "is_revisit", is_revisit
    )
    duplicate_headers = materialize(flagged_headers.where("is_revisit OR copies > 1"))

    unique_responses = records.join(duplicate_headers, "record_id", "anti")
    deduped_responses = records.join(
        duplicate_headers.where("NOT is_revisit"), "record_id", "semi"
    ).dropDuplicates(["record_id"])
    revisits = duplicate_headers.where("is_revisit").select(
        *_HEADER_COLUMNS, "original"
    )
    gzip_members = union_all(
        [unique_responses, deduped_responses, revisits]
    ).mapInArrow(_compress_records, "member binary")

    # The text writer copies bytes unchanged. Its line separator restores the zero byte that ends each gzip member.
    writer = gzip_members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    filesystem.rename_part_files(captures.sparkSession, output_dir, "warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the captures in a directory's ``.warc.gz`` files, with their ``record_type`` and ``record_id``.

    Records other than responses and revisits are skipped, and a corrupt archive raises an error. A response's
    digest is recomputed from the bytes read. ``page_id`` is null in archives written by other tools.
    Raises ``ValueError`` if the write to the directory was interrupted before all part files were renamed.
    """
    if filesystem.glob(spark, input_dir, f"{{{filesystem.TEXT_PART_GLOB},_temporary}}"):
        raise ValueError(
            f"the archives in {input_dir} are unfinished; write them again into a new folder"
        )
    chunks = spark.read.text(
        input_dir,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    chunks = chunks.selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS piece"
    )
    records = chunks.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn(
        "payload_digest",
        F.coalesce(_payload_digest(F.col("payload")), "payload_digest"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from :func:`read_archives` to the response that stores its payload.

    Returns one row per record: ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_digest``,
    the full payload's ``payload_bytes``, and for a revisit the response's page and record ids as ``refers_to``
    and ``refers_to_record``. The last three are null for a revisit whose response is missing. If several
    responses share a digest, the one with the highest ``page_id`` is used.
    """
    headers = materialize(
        records.select(*_HEADER_COLUMNS, "record_type", _payload_bytes()).drop(
            "http_headers"
        )
    )
    return _with_original_record(headers).selectExpr(
        "page_id",
        "url",
        "record_id",
        "record_type",
        "payload_digest",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "IF(record_type = 'revisit', original.page_id, NULL) AS refers_to",
        "IF(record_type = 'revisit', original.record_id, NULL) AS refers_to_record",
    )


def _with_original_record(headers: DataFrame) -> DataFrame:
    """Add ``original`` to headers that share a digest: the record with a payload and the highest ``page_id``."""
    original_sql = "max(IF(payload_bytes IS NULL, NULL, struct(page_id, record_id, url, captured_at, payload_bytes)))"
    shared_digests = aggregate(
        headers, ["payload_digest"], original=original_sql, captures="count(*)"
    ).where("captures > 1")
    with_digest = headers.where("payload_digest IS NOT NULL")
    without_digest = headers.where("payload_digest IS NULL")
    return union_all(
        [
            join_skewed(
                with_digest,
                materialize(shared_digests),
                ["payload_digest"],
                "captures",
                "left",
            ),
            without_digest,
        ]
    )


def _payload_bytes() -> Column:
    return F.length("payload").cast("bigint").alias("payload_bytes")


def _payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in RFC 4648 base32. Every ten hex digits map to eight base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the capture, so that a retried task produces the same id."""
    content_hash = F.sha2(
        F.to_json(
            F.struct(
                *_HEADER_COLUMNS[1:], F.col("payload").isNull().alias("is_revisit")
            )
        ),
        256,
    )
    return F.regexp_replace(
        content_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORD_BATCH_SIZE):
            captures = batch.slice(start, _RECORD_BATCH_SIZE).to_pylist()
            yield pa.record_batch(
                {
                    "member": [
                        gzip_member(format_record(capture))[:-1] for capture in captures
                    ]
                }
            )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse chunks into records. Gzip files are not splittable, so a file's chunks arrive together and in order."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["archive"].to_pylist(), batch["piece"].to_pylist())
    )
    for archive, rows in groupby(chunks, itemgetter(0)):
        try:
            for records in batched(
                parse_records(chunk + BLANK_LINE for _, chunk in rows),
                _RECORD_BATCH_SIZE,
            ):
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
        except ValueError as error:
            raise ValueError(f"{archive}: {error}") from error
