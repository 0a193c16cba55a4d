"""Distributed file listing for folders with a large number of subfolders.

Spark's readers collect every file status on the driver to plan their tasks. Here the driver lists only the top-level
entries. Executors walk those entries and emit one row per file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import islice
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from curbsight.operators.frames import spread
from curbsight.session import register_pickle_by_value
from curbsight.sources import subfolders
from curbsight.sources.byte_ranges import locate

register_pickle_by_value(__name__)

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "uri": pa.string(),
        "file_size": pa.int64(),
        "content": pa.binary(),
    }
)
_FILES_PER_BATCH = 4096


def list_files_distributed(
    spark: SparkSession, folder: str, extensions: Sequence[str], read: str
) -> DataFrame | None:
    """List the files with these extensions that Spark's readers would find.

    Each row has a relative ``file_path``, a ``uri`` and a ``file_size``. Files with the ``read`` extension are also
    listed, with their ``content``. Returns None unless the folder is locally mounted and has many top-level entries.
    """
    if not folder.startswith("file:"):
        return None
    root = locate(quote(folder, safe="/:"))[1]
    names = os.listdir(root) if os.path.isdir(root) else []
    if len(names) < subfolders.MANY_SUBFOLDERS:
        return None
    suffixes = tuple(f".{extension}" for extension in (*extensions, read))

    def walk_files(relative_path: str, is_dir: bool) -> Iterator[dict[str, object]]:
        path = f"{root}/{relative_path}"
        if _is_hidden(os.path.basename(relative_path)):
            return
        if is_dir:
            with os.scandir(path) as entries:
                for entry in entries:
                    yield from walk_files(
                        f"{relative_path}/{entry.name}", entry.is_dir()
                    )
        elif relative_path.endswith(suffixes) and (size := _get_file_size(path)):
            content = (
                Path(path).read_bytes() if relative_path.endswith(f".{read}") else None
            )
            yield {
                "file_path": relative_path,
                "uri": f"file:{quote(path)}",
                "file_size": size,
                "content": content,
            }

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_level_names = (
            name for batch in batches for name in batch["name"].to_pylist()
        )
        file_iter = (
            file
            for name in top_level_names
            for file in walk_files(name, os.path.isdir(f"{root}/{name}"))
        )
        while files := list(islice(file_iter, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)

    top_level_df = spark.createDataFrame(
        pa.table({"name": pa.array(names, pa.string())})
    )
    return spread(top_level_df, "name").mapInArrow(
        list_partition, from_arrow_schema(_LISTING_SCHEMA)
    )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _get_file_size(path: str) -> int:
    """Return the file size in bytes, or 0 for a broken symlink."""
    try:
        return os.path.getsize(path)
    except FileNotFoundError:
        return 0
