"""Streaming jobs over crawl results.

Results can arrive days late and more than once, and none may be dropped, so these streams set no
watermark. Their state is one small entry per key, partitioned across all tasks and, with the
recommended settings, stored on disk by RocksDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators.frames import aggregate, join_summary
from curbsight.operators.imagery import summarize_imagery_by_address
from curbsight.operators.pairing import deduplicate_pairs
from curbsight.operators.zones import find_first_neighborhoods
from curbsight.schemas import PAIRS_TABLE
from curbsight.sources.changes import Tables
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_table, read_tables
from curbsight.streaming.runner import (
    StreamOptions,
    merge_aggregates,
    materialize_sorted_by_key,
    prune_by_batch_keys,
    read_stream,
    run_stream,
    upsert,
)

_MICROS_PER_HOUR = 3_600_000_000
_UTC_DAY_SQL = (
    f"date_from_unix_date(floor(unix_micros(fetched_at) / {24 * _MICROS_PER_HOUR}))"
)
_PROGRESS_AGGREGATES = {
    "results": "count(*)",
    "found": "count_if(status = 'ok')",
    "failed": "count_if(status = 'error')",
    "late": f"count_if(unix_micros(received_at) - unix_micros(fetched_at) > {_MICROS_PER_HOUR})",
}


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain result counts per neighborhood and UTC day, for monitoring a running crawl.

    Each result is counted once, under the lowest neighborhood gid that its point intersects, or null if none.
    It is ``late`` if it arrived more than an hour after it was fetched. Returns the ``crawl_progress`` table.
    """
    points, neighborhoods = read_tables(
        spark, data_dir, "request_points", "neighborhoods"
    )
    hood_lookup = materialize_sorted_by_key(
        materialize(find_first_neighborhoods(points, neighborhoods, "req_gid")),
        "req_gid",
    )
    store = TableFolder(spark, out_dir)
    table = "crawl_progress"

    def process_batch(batch: DataFrame) -> Tables:
        with_day = batch.selectExpr("*", f"{_UTC_DAY_SQL} AS crawl_day")
        batch_lookup = prune_by_batch_keys(hood_lookup, batch, "req_gid")
        per_point = aggregate(
            with_day, ["req_gid", "crawl_day"], **_PROGRESS_AGGREGATES
        ).join(batch_lookup, "req_gid", "left")
        sums = {name: f"sum({name})" for name in _PROGRESS_AGGREGATES}
        return {
            table: merge_aggregates(
                per_point, store, table, ["hood_gid", "crawl_day"], **sums
            )
        }

    new_results = read_stream(data_dir, "crawl_results", store, options).dropDuplicates(
        ["result_id"]
    )
    return run_stream(
        new_results.drop("result_id", "pano_id"), store, table, process_batch, options
    )


def stream_address_imagery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track when each address first had imagery and how many panoramas cover it.

    A panorama covers every address paired with its request point. A late-arriving result with an
    earlier fetch time updates the row. Returns the ``address_imagery`` table; each micro-batch
    recomputes the affected rows from the ``point_panoramas`` table.
    """
    pairs_by_point = materialize_sorted_by_key(
        deduplicate_pairs(read_table(spark, data_dir, PAIRS_TABLE)), "req_gid"
    )
    pairs_by_address = materialize_sorted_by_key(pairs_by_point, "addr_gid")
    store = TableFolder(spark, out_dir)
    table = "address_imagery"
    pano_key = ["req_gid", "pano_id"]

    def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
        return join_summary(
            prune_by_batch_keys(df, batch, key), batch.select(key).distinct(), [key]
        )

    def process_batch(batch: DataFrame) -> Tables:
        panoramas = batch
        affected_pairs = materialize(
            filter_by_batch_keys(pairs_by_point, batch, "req_gid")
        )
        if store.has("point_panoramas"):
            affected_pairs = materialize(
                filter_by_batch_keys(pairs_by_address, affected_pairs, "addr_gid")
            )
            existing = filter_by_batch_keys(
                store.read("point_panoramas"), affected_pairs, "req_gid"
            )
            panoramas = materialize(
                batch.unionByName(existing.join(batch, pano_key, "anti"))
            )
        imagery = materialize(summarize_imagery_by_address(affected_pairs, panoramas))
        return {
            table: upsert(imagery, ["addr_gid"]),
            "point_panoramas": upsert(batch, pano_key),
        }

    ok_results = (
        read_stream(data_dir, "crawl_results", store, options)
        .where("status = 'ok'")
        .dropna(subset=pano_key)
    )
    earliest_results = aggregate(
        ok_results, pano_key, first="min(struct(fetched_at, result_id))"
    )
    return run_stream(earliest_results, store, table, process_batch, options)
