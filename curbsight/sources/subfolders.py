"""Helpers for tables with many small partition directories, such as one for each of thousands of cities.

On a mounted file system, Spark's writer spawns several processes per file just to set permissions, and the driver then
commits the directories one by one. Here Spark partitions and sorts the rows, and each task writes the same layout
directly. This is only safe for a new directory that is not read until it is marked as complete.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from curbsight.session import shared_setting, register_pickle_by_value
from curbsight.sources.byte_ranges import locate

register_pickle_by_value(__name__)

# With this many partition directories or more, creating them takes longer than writing their rows.
MANY_SUBFOLDERS = 100
# Files up to this size are written in one file system call instead of several per column.
_BUFFER_BYTES = 2**16


def partition_dir_name(column: str, value: str | None) -> str:
    """Return the directory name that Spark uses for a partition value."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value or "",
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits partition discovery to a few tasks per core, not one per directory."""
    max_tasks = 4 * spark.sparkContext.defaultParallelism
    return shared_setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(max_tasks),
    )


def coalesce_small_file_reads(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lets a task read up to a few thousand small files instead of a few dozen."""
    return shared_setting(spark, "spark.sql.files.openCostInBytes", "64k")


def write_partition_dirs(rows: DataFrame, path: str, column: str) -> None:
    """Write Parquet files as ``partitionBy`` would for a string ``column``. A retried task overwrites its own files."""

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[column])
            start = 0
            for value, stop in zip(
                encoded.values.to_pylist(), encoded.run_ends.to_pylist()
            ):
                yield partition_dir_name(column, value), batch.slice(
                    start, stop - start
                ).drop_columns(column)
                start = stop

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(quote(path, safe="/:"))
        file_name = f"part-{TaskContext.get().partitionId():05d}.zstd.parquet"
        temp_name = f".{uuid.uuid4().hex}"
        for dir_name, group in groupby(split_by_partition(batches), itemgetter(0)):
            partition_dir = f"{root}/{dir_name}"
            partition_batches = map(itemgetter(1), group)
            first_batch = next(partition_batches)
            fs.create_dir(partition_dir)
            with (
                fs.open_output_stream(
                    f"{partition_dir}/{temp_name}", buffer_size=_BUFFER_BYTES
                ) as file,
                pq.ParquetWriter(
                    file, first_batch.schema, compression="zstd", use_dictionary=False
                ) as writer,
            ):
                writer.write_batch(first_batch)
                for batch in partition_batches:
                    writer.write_batch(batch)
            fs.move(f"{partition_dir}/{temp_name}", f"{partition_dir}/{file_name}")
        return iter(())

    write_df = rows.sortWithinPartitions(column).mapInArrow(
        write_batches, "nothing boolean"
    )
    write_df.write.format("noop").mode("overwrite").save()
