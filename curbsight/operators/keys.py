"""Generate sequential surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators.frames import aggregate, with_group_totals
from curbsight.sources.scratch import materialize, materialize_with_metrics


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "gid",
    start: int = 1,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive IDs in ``order_by`` order, restarting for each ``scope`` group.

    Rows are range-partitioned and numbered within each partition; only partition statistics are collected.
    ``order_by`` must be unique within a scope, which makes the IDs deterministic regardless of
    partitioning and task retries. The result is backed by materialized data.
    """
    sort_cols = [*scope, *order_by]
    partitioned, stats = materialize_with_metrics(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        ranges="coalesce(max(_range), 0) + 1",
    )
    offsets = ", ".join(
        f"{offset}L" for offset in _offsets(partitioned, stats["ranges"])
    )
    indexed = partitioned.withColumn(
        "_position", F.expr(f"_position + array({offsets})[_range]")
    ).drop("_range")
    if not scope:
        return indexed.withColumn(id_col, F.col("_position") + start).drop("_position")
    indexed = with_group_totals(indexed, scope, _first="min(_position)")
    return materialize(
        indexed.withColumn(id_col, F.expr("_position - _first") + start).drop(
            "_position", "_first"
        )
    )


def _offsets(partitioned: DataFrame, num_partitions: int) -> list[int]:
    """Return the per-partition offsets that convert ``_position`` to a global row index."""
    offsets, running_total = [0] * num_partitions, 0
    if num_partitions > 1:
        partition_stats = aggregate(
            partitioned, ["_range"], first="min(_position)", rows="count(*)"
        )
        for partition_id, first_position, row_count in sorted(
            partition_stats.collect()
        ):
            offsets[partition_id], running_total = (
                running_total - first_position,
                running_total + row_count,
            )
    return offsets
