"""Decode the records in one slice of a shapefile set. This code runs on executors."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from curbsight.functions.datum import ZONE_SCHEMA
from curbsight.schemas import POLYGONS_TYPE
from curbsight.session import register_pickle_by_value
from curbsight.sources.byte_ranges import fetch_slice

register_pickle_by_value(__name__)

Ring = list[tuple[float, float]]
Attributes = list[tuple[str, str | None]]

SET_COLUMNS = ("dataset", "layer", "file_path", "srid", "zone")
SET_SCHEMA = (
    f"dataset string, layer string, file_path string, srid int, zone {ZONE_SCHEMA}"
)
RECORD_SCHEMA = f"""{SET_SCHEMA},
    record_no bigint, attributes map<string,string>, outcome string, kind string, parts {POLYGONS_TYPE}"""
# Size in bytes of the first block of a .dbf header, and of each field descriptor.
DBF_BLOCK_SIZE = 32
# Flush buffered records once their source data reaches this many bytes.
_BYTES_PER_BATCH = 2**18

# Shape type codes. The Z (+10) and M (+20) variants append elevations or measures to the same 2D layout.
_NULL_SHAPE = 0
_BASE_SHAPE_KINDS = {1: "point", 3: "lines", 5: "polygons"}
_SHAPE_KINDS = {
    code + variant: kind
    for code, kind in _BASE_SHAPE_KINDS.items()
    for variant in (0, 10, 20)
}

_DECODED_SCHEMA = pa.schema(
    {
        "record_no": pa.int64(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "outcome": pa.string(),
        "kind": pa.string(),
        "parts": pa.list_(
            pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
        ),
    }
)


def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's non-deleted records, from inline bytes or a fetch ``plan``. Small slices share a batch."""
    for batch in batches:
        records, source_rows, buffered_bytes = [], [], 0
        for row in range(batch.num_rows):
            first_record = batch["first"][row].as_py()
            if "plan" in batch.schema.names:
                shp_offset, *contents = fetch_slice(
                    first_record, batch["plan"][row].as_py()
                )
            else:
                shp_offset, *contents = (
                    batch[name][row].as_py() for name in ("start", "shp", "shx", "dbf")
                )
            records += _iter_records(first_record, shp_offset, *contents)
            source_rows += [row] * (len(records) - len(source_rows))
            buffered_bytes += sum(map(len, contents))
            if records and (
                buffered_bytes >= _BYTES_PER_BATCH or row == batch.num_rows - 1
            ):
                metadata = batch.select(SET_COLUMNS).take(source_rows)
                decoded = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*records), _DECODED_SCHEMA)
                ]
                yield pa.record_batch(
                    [*metadata.columns, *decoded],
                    names=[*SET_COLUMNS, *_DECODED_SCHEMA.names],
                )
                records, source_rows, buffered_bytes = [], [], 0


def _iter_records(
    first_record: int, shp_offset: int, shp: bytes, shx: bytes, dbf: bytes
) -> Iterator[tuple]:
    entries = zip(struct.iter_unpack(">II", shx), _iter_dbf_attributes(dbf))
    for record_no, ((offset, length), attributes) in enumerate(
        entries, first_record + 1
    ):
        if attributes is not None:
            start = 2 * (offset + 4) - shp_offset
            yield record_no, attributes, *_parse_shape(shp[start : start + 2 * length])


def _iter_dbf_attributes(dbf: bytes) -> Iterator[Attributes | None]:
    """Yield each record's (name, value) pairs in file order, or None for a deleted record.

    Blank values become None. After the last record, blank records are yielded indefinitely.
    """
    header_size, record_size = struct.unpack_from(
        "<HH", dbf.ljust(DBF_BLOCK_SIZE, b"\0"), 8
    )
    fields, position = [], 1
    for block in range(
        DBF_BLOCK_SIZE, min(header_size, len(dbf)) - DBF_BLOCK_SIZE + 1, DBF_BLOCK_SIZE
    ):
        if dbf[block] == ord("\r"):
            break
        name, size = (
            dbf[block : block + 11].partition(b"\0")[0].decode(errors="replace"),
            dbf[block + 16],
        )
        fields.append((name, slice(position, position + size)))
        position += size
    for start in count(header_size, record_size):
        record = dbf[start : start + record_size]
        if record.startswith(b"*"):
            yield None
        else:
            yield [
                (name, record[span].strip(b" \0").decode(errors="replace") or None)
                for name, span in fields
            ]


def _parse_shape(content: bytes) -> tuple[str, str | None, list[list[Ring]] | None]:
    """Return a record's outcome, geometry kind and vertices. Points and lines use the same nesting as polygons."""
    try:
        (shape_type,) = struct.unpack_from("<i", content)
        if shape_type == _NULL_SHAPE:
            return "no_geometry", None, None
        kind = _SHAPE_KINDS[shape_type]
        if kind == "point":
            return "loaded", kind, [[[struct.unpack_from("<dd", content, 4)]]]
        part_count, vertex_count = struct.unpack_from("<II", content, 36)
        starts = np.frombuffer(content, "<u4", part_count, 44).tolist()
        vertices = np.frombuffer(
            content, "<f8, <f8", vertex_count, 44 + 4 * part_count
        ).tolist()
    except (KeyError, ValueError, struct.error):
        return "bad_geometry", None, None
    parts = [
        vertices[start:stop] for start, stop in zip(starts, [*starts[1:], vertex_count])
    ]
    return "loaded", kind, [parts] if kind == "lines" else _group_rings(parts)


def _group_rings(rings: list[Ring]) -> list[list[Ring]]:
    """Group rings into polygons.

    Clockwise rings are shells. Every other ring is a hole in the smallest shell whose bounding box contains it.
    """
    if len(rings) == 1 or not all(rings):
        return [rings]
    arrays = [np.array(ring) for ring in rings]
    areas = [
        np.dot(np.diff(ring[:, 0]), ring[1:, 1] + ring[:-1, 1] - 2 * ring[0, 1])
        for ring in arrays
    ]
    bboxes = [np.concatenate([-ring.min(axis=0), ring.max(axis=0)]) for ring in arrays]
    polygons = {shell: [rings[shell]] for shell, area in enumerate(areas) if area > 0}
    if not polygons:
        return [rings]
    for hole, ring in enumerate(rings):
        if hole not in polygons:
            enclosing_shells = (
                shell for shell in polygons if (bboxes[shell] >= bboxes[hole]).all()
            )
            fallback_shell = max(
                (shell for shell in polygons if shell < hole), default=min(polygons)
            )
            polygons[
                min(enclosing_shells, key=areas.__getitem__, default=fallback_shell)
            ].append(ring)
    return list(polygons.values())
