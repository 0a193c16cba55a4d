"""Parallel greedy set cover: select a small set of request points that covers every address.

The greedy algorithm selects the point covering the most uncovered addresses, breaking ties by lowest
gid. A point that outranks every other candidate for its addresses is selected regardless of other
choices, so partitions can be processed in parallel. Each iteration splits the remaining pairs into
bounded spatial partitions, and each task selects only points the sequential algorithm would select.

A chain of ties makes each partition depend on the previous one. So once an iteration resolves less than
half of the pairs, each remaining address may be placed in the partition of its first point, and all
partitions are solved independently. This can add an extra point at a partition boundary, so the
approximation is used only when few points span partitions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from curbsight.operators.frames import aggregate, union_all, with_group_totals
from curbsight.session import register_pickle_by_value
from curbsight.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)

PAIRS_PER_TASK = 200_000
# Maximum ratio of cross-partition points to selected points for solving partitions independently.
MAX_BOUNDARY_FRACTION = 0.05

_ASSIGNMENT_SCHEMA = "addr_gid bigint, req_gid bigint"


def greedy_cover(
    pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, exact: bool = True
) -> DataFrame:
    """Assign every ``addr_gid`` to one of its candidate ``req_gid`` values.

    ``pairs`` must be distinct and have a ``locality`` sort key that is similar for nearby points.
    If ``exact``, the result matches the sequential algorithm; otherwise partitions may be solved independently.
    """
    assignments = [pairs.select("addr_gid", "req_gid").where("false")]
    pairs, pair_count = materialize_with_count(
        pairs.select("addr_gid", "req_gid", "locality")
    )
    while pair_count:
        num_partitions = math.ceil(pair_count / pairs_per_task)
        partitioned = _weigh(pairs).repartitionByRange(
            num_partitions, "locality", "req_gid", "addr_gid"
        )
        assignments.append(_select_safe_assignments(partitioned))
        if num_partitions == 1:
            break
        previous_count = pair_count
        pairs, pair_count = materialize_with_count(
            pairs.join(assignments[-1], "addr_gid", "anti")
        )
        try_approx = not exact and 2 * pair_count > previous_count
        if (
            try_approx
            and (
                approx_cover := _cover_partitions_independently(
                    pairs, math.ceil(pair_count / pairs_per_task)
                )
            )
            is not None
        ):
            return union_all([*assignments, approx_cover])
    return union_all(assignments)


def _cover_partitions_independently(
    pairs: DataFrame, num_partitions: int
) -> DataFrame | None:
    """Solve set cover separately in each partition. Return None if too many points span partitions."""
    addresses = aggregate(
        pairs, ["addr_gid"], locality="min(locality)"
    ).repartitionByRange(num_partitions, "locality", "addr_gid")
    addresses = materialize(
        addresses.selectExpr("addr_gid", "spark_partition_id() AS area")
    )
    pairs_with_area = materialize(pairs.join(addresses, "addr_gid"))
    partitioned = pairs_with_area.repartitionById(num_partitions, "area").select(
        "req_gid", "addr_gid"
    )
    assignments = materialize(
        partitioned.mapInArrow(_cover_partition, _ASSIGNMENT_SCHEMA)
    )
    boundary_count = (
        aggregate(pairs_with_area, ["req_gid"], is_shared="min(area) < max(area)")
        .where("is_shared")
        .count()
    )
    return (
        assignments
        if boundary_count
        <= MAX_BOUNDARY_FRACTION * assignments.select("req_gid").distinct().count()
        else None
    )


def _select_safe_assignments(partitioned: DataFrame) -> DataFrame:
    scored = partitioned.select("req_gid", "addr_gid", "gain", "choices", "unbeaten")
    return materialize(scored.mapInArrow(_assign_safe_points, _ASSIGNMENT_SCHEMA))


def _weigh(pairs: DataFrame) -> DataFrame:
    """Add ``gain`` (addresses per point), ``choices`` (points per address) and the ``unbeaten`` flag.

    An ``unbeaten`` point ranks first for all its addresses. It can be selected even if its pairs span
    partitions, which guarantees progress in every iteration.
    """
    best_point_expr = "min(struct(-gain, req_gid)).req_gid"
    scored = with_group_totals(pairs, ["req_gid"], gain="count(*)")
    scored = materialize(
        with_group_totals(
            scored, ["addr_gid"], choices="count(*)", favourite=best_point_expr
        )
    )
    return with_group_totals(
        scored, ["req_gid"], unbeaten="bool_and(favourite = req_gid)"
    )


def _cover_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run greedy set cover on one partition, ignoring all other partitions."""
    pairs = [
        pair
        for batch in batches
        for pair in zip(*(column.to_pylist() for column in batch.columns))
    ]
    gains = Counter(point for point, _ in pairs)
    candidate_counts = Counter(address for _, address in pairs)
    yield _run_greedy_cover(
        (point, address, gains[point], candidate_counts[address], False)
        for point, address in pairs
    )


def _assign_safe_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _run_greedy_cover(
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _run_greedy_cover(scored_pairs: Iterator[tuple]) -> pa.RecordBatch:
    """Run greedy set cover on one partition, deferring assignments that depend on other partitions."""
    addresses_by_point = defaultdict(list)
    gains = {}
    external_candidate_counts = {}
    assignments = {}
    for point, address, gain, candidate_count, is_dominant in scored_pairs:
        addresses_by_point[point].append(address)
        gains[point] = gain
        external_candidate_counts[address] = (
            external_candidate_counts.get(address, candidate_count) - 1
        )
        if is_dominant:
            assignments[address] = point

    deferred = {
        address
        for address, candidate_count in external_candidate_counts.items()
        if candidate_count
    }
    heap = sorted((-gain, point) for point, gain in gains.items())
    while heap:
        negated_gain, point = heapq.heappop(heap)
        uncovered = [
            address
            for address in addresses_by_point[point]
            if address not in assignments
        ]
        external_gain = gains[point] - len(addresses_by_point[point])
        if uncovered and len(uncovered) + external_gain < -negated_gain:
            heapq.heappush(heap, (-len(uncovered) - external_gain, point))
        elif external_gain or not deferred.isdisjoint(uncovered):
            deferred.update(uncovered)
        else:
            assignments.update(dict.fromkeys(uncovered, point))
    columns = [
        pa.array(values, pa.int64())
        for values in (assignments.keys(), assignments.values())
    ]
    return pa.record_batch(columns, names=["addr_gid", "req_gid"])
