"""Byte-range reads of unarchived files on executors, since Spark's built-in readers only load such files whole.

Files are opened through PyArrow, which supports local disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from curbsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sizes in bytes of the .shp/.shx file header and of one .shx index entry.
HEADER, ENTRY = 100, 8


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def exist(uris: pa.Array) -> pa.Array:
    """Return whether a file exists at each URI."""
    return pa.array(
        [fs.get_file_info(path).is_file for fs, path in map(locate, uris.to_pylist())],
        pa.bool_(),
    )


def read_range(uri: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes of a file from offset ``start``."""
    return read_ranges(uri, (start, length))


def read_ranges(uri: str, *ranges: tuple[int, int]) -> bytes:
    """Read and concatenate several ``(start, length)`` ranges, each as in :func:`read_range`."""
    fs, path = locate(uri)
    with fs.open_input_file(path) as file:
        size = file.size()
        return b"".join(
            file.read_at(min(length, size - start), start)
            for start, length in ranges
            if start < size
        )


def read_heads(uris: pa.Array) -> pa.Array:
    """Read the leading bytes of each file, enough to cover the fixed header of any shapefile component."""
    return pa.array(
        [read_range(uri, 0, HEADER) for uri in uris.to_pylist()], pa.binary()
    )


def fetch_slice(
    first_record: int, read_plan: Mapping[str, Any]
) -> tuple[int, bytes, bytes, bytes]:
    """Read the slice starting at ``first_record``, returning its .shp offset and its .shp, .shx and .dbf bytes."""
    shx = read_range(
        read_plan["shx"], HEADER + ENTRY * first_record, ENTRY * read_plan["count"]
    )
    # Each index entry holds a record's offset and length in 16-bit words; the record header adds four words.
    offsets, lengths = np.frombuffer(shx, ">u4").astype(np.int64).reshape(-1, 2).T
    start = int(2 * offsets.min())
    stop = int(2 * (offsets + 4 + lengths).max())
    dbf_range = (
        read_plan["header"] + read_plan["width"] * first_record,
        read_plan["width"] * read_plan["described"],
    )
    dbf = read_ranges(read_plan["dbf"], (0, read_plan["header"]), dbf_range)
    return start, read_range(read_plan["shp"], start, stop - start), shx, dbf
