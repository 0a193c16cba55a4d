"""Run a file stream into a table store with exactly-once semantics.

Stateful operations run in Structured Streaming. Joins with the map layers run on each
micro-batch as static DataFrames, where adaptive query execution can split skewed keys.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators.frames import aggregate
from curbsight.schemas import TABLES
from curbsight.sources import filesystem
from curbsight.sources.changes import TableChange, Tables
from curbsight.sources.scratch import materialize, scratch_scope
from curbsight.sources.tables import TableFolder

# A batch's keys are bucketed into at most about 2**_RANGE_BITS ranges for pruning.
_RANGE_BITS = 5


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and compaction settings for a stream.

    Without ``interval``, the stream processes the available files and stops. With one, such as
    ``"1 minute"``, it keeps polling for new files. Output tables are compacted (fully rewritten)
    every ``compact_every`` batches to keep reads cheap.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    compact_every: int = 50


def read_stream(
    data_dir: str, name: str, out: TableFolder, options: StreamOptions
) -> DataFrame:
    """Stream a published table, a single file or an append-only directory using its declared schema.

    A file source treats every new file as new rows, so an overwritten table would be ingested twice.
    Raises ``ValueError`` if the source table was replaced after the stream into ``out`` first started.
    """
    spark = out.spark
    source_path = TableFolder(spark, data_dir).plain_location(name)
    marker_path = f"{out.path}/streams/{name}.source"
    if not filesystem.exists(spark, marker_path):
        filesystem.create(spark, marker_path, source_path)
    elif filesystem.read_text(spark, marker_path) != source_path:
        raise ValueError(
            f"{name} was replaced after the stream into {out.path} began; start it in a new folder"
        )
    reader = spark.readStream.schema(TABLES[name].ddl).option(
        "maxFilesPerTrigger", options.files_per_batch
    )
    # A file source only accepts a single file if its path is a glob pattern.
    parent_dir, _, basename = filesystem.escape_glob(source_path).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def materialize_sorted_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Materialize ``rows`` sorted by ``key``, so that :func:`prune_by_batch_keys` can skip most files."""
    return materialize(rows.repartitionByRange(key).sortWithinPartitions(key))


def prune_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter stored rows to the batch's integer ``key`` ranges, using a predicate that is pushed down to the scan."""
    min_key, max_key = batch_df.selectExpr(f"min({key})", f"max({key})").first()
    shift = max(0, ((max_key or 0) - (min_key or 0)).bit_length() - _RANGE_BITS)
    key_ranges = (
        batch_df.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    predicates = (
        F.isnull(key) if lower is None else F.col(key).between(lower, upper)
        for _, lower, upper in key_ranges
    )
    return stored_df.where(reduce(operator.or_, predicates, F.lit(False)))


def upsert(rows: DataFrame, key: Sequence[str]) -> TableChange:
    """Return a change that inserts ``rows``, replacing existing rows with the same ``key``."""
    return TableChange(rows, replaces=rows.select(*key))


def merge_aggregates(
    rows: DataFrame,
    out: TableFolder,
    table_name: str,
    key: Sequence[str],
    **aggregates: str,
) -> TableChange:
    """Return an upsert that merges ``rows`` into a published table; the SQL ``aggregates`` must be re-aggregatable."""
    totals_df = materialize_sorted_by_key(aggregate(rows, key, **aggregates), key[0])
    if out.has(table_name):
        stored_df = prune_by_batch_keys(out.read(table_name), totals_df, key[0])
        matched_df = stored_df.join(
            totals_df,
            [stored_df[name].eqNullSafe(totals_df[name]) for name in key],
            "semi",
        )
        totals_df = materialize_sorted_by_key(
            aggregate(totals_df.unionByName(matched_df), key, **aggregates), key[0]
        )
    return upsert(totals_df, key)


def run_stream(
    stream_df: DataFrame,
    out: TableFolder,
    table_name: str,
    compute_changes: Callable[[DataFrame], Tables],
    options: StreamOptions,
) -> DataFrame:
    """Publish the result of ``compute_changes`` for each micro-batch, and return the table once the stream stops.

    The checkpoint is stored in the output directory. Writes are idempotent: each batch is published
    under its batch ID, so a batch that Spark replays after a restart is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(out.spark):
            # Replayed batches must be evaluated too, or their aggregation state is not committed.
            materialized_df = materialize(batch_df, out.spark)
            changed_tables = out.run_stage(
                table_name, str(batch_id), lambda: compute_changes(materialized_df)
            ).names()
        if (batch_id + 1) % options.compact_every == 0:
            out.run_stage(
                f"compact_{table_name}",
                str(batch_id),
                lambda: {name: _sort_by_key(out.read(name)) for name in changed_tables},
            )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.start(
        checkpointLocation=f"{out.path}/streams/{table_name}"
    ).awaitTermination()
    if not out.has(table_name):
        out.publish(compute_changes(out.spark.createDataFrame([], stream_df.schema)))
    return out.read(table_name)


def _sort_by_key(df: DataFrame) -> DataFrame:
    """Range-partition and sort by the first column, which is the key in every streaming output table."""
    return df.repartitionByRange(df.columns[0]).sortWithinPartitions(df.columns[0])
