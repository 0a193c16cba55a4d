"""Radius joins between points in a projected plane.

Probes and targets have the columns described in :mod:`curbsight.operators.nearest`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.geometry import XY, box_distance, distance
from curbsight.operators import grid
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    join_where,
    bloom_prefilter,
    union_all,
)
from curbsight.operators.nearest import (
    BBOX_CORNERS,
    TARGET_BBOX_AGGS,
    MAX_BROADCAST_PROBES,
    PROBE,
    TARGET,
)
from curbsight.sources.scratch import materialize, materialize_with_metrics

_ROUNDING_TOLERANCE = 1e-6
# Each iteration of max_within_radius splits a cell into this many subcells per axis.
_SPLIT_FACTOR = 16
# Minimum initial cell width in max_within_radius, in radii, chosen so that most probes overlap only one cell.
_INITIAL_CELL_SIZE = 8
# Grid levels for prefilter_by_radius, with cells 2**level wide. The last level is large enough for any map.
_DISC_LEVELS = (6, 7, 8, 9, 10, 12, 14, 16, 18, 21, 24, 60)


def radius_join(
    probes: DataFrame, targets: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per probe-target pair at most ``radius`` apart, with the distance in ``dist``.

    Probes should be deduplicated by position first.
    """
    cell_size = double(max(3 * radius, 1.0))
    probes = grid.explode_nearby_cells(
        probes, PROBE, double(radius + _ROUNDING_TOLERANCE), cell_size
    )
    targets = targets.selectExpr(
        "*", f"{grid.cell_key_sql(TARGET, cell_size)} AS cell"
    ).hint("merge")
    pairs = join_where(
        probes, targets, ["cell", *by], distance(PROBE, TARGET) <= radius
    )
    return pairs.withColumn("dist", distance(PROBE, TARGET)).drop("cell")


def prefilter_by_radius(
    probes: DataFrame, targets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the probes that have a target within their own ``reach``, which may be infinite.

    Probe-target pairs are never enumerated. Each probe is tested against the bounding box of the targets in each
    cell it overlaps, on a grid with cells about as wide as its search diameter. A probe may therefore appear up to
    four times, and the result includes a few false positives whose nearest target is slightly out of range.
    """
    levels = ", ".join(map(str, _DISC_LEVELS))
    tolerance = double(10 * _ROUNDING_TOLERANCE)
    target_cells = targets.selectExpr("*", f"explode(array({levels})) AS _level")
    target_cells = target_cells.selectExpr(
        "*", f"{grid.cell_key_sql(TARGET, 'pow(2, _level)', '_level')} AS cell"
    )
    target_bboxes = materialize(
        aggregate(target_cells, ["cell", *by], **TARGET_BBOX_AGGS)
    )

    search_radius = (
        f"least(reach + {tolerance}, {double(2.0 ** (_DISC_LEVELS[-1] - 1))})"
    )
    level_cases = " ".join(
        f"WHEN {search_radius} <= {double(2.0 ** (level - 1))} THEN {level}"
        for level in _DISC_LEVELS
    )
    probes_with_level = probes.selectExpr("*", f"CASE {level_cases} END AS _level")
    probe_cells = bloom_prefilter(
        grid.explode_nearby_cells(
            probes_with_level, PROBE, search_radius, "pow(2, _level)", "_level"
        ),
        target_bboxes,
        ["cell", *by],
    )
    candidates = join_summary(probe_cells, target_bboxes, ["cell", *by])
    return candidates.where(
        box_distance(PROBE, *BBOX_CORNERS) <= F.expr(search_radius)
    ).select(*probes.columns)


def max_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    value_column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct probes with a target within ``radius``, each with the maximum ``value_column`` in range.

    Probe-target pairs are never enumerated. Each probe is compared only to the highest-valued target per cell.
    A cell is subdivided only if that target is out of range while others may be in range, and only the targets
    in those cells are carried into the next iteration.
    """
    cell_size = 2.0 ** math.ceil(math.log2(max(_INITIAL_CELL_SIZE * radius, 1.0)))
    matches = []
    pending_probes = grid.explode_nearby_cells(
        probes, PROBE, double(radius + _ROUNDING_TOLERANCE), double(cell_size)
    )
    parent_size = cell_size
    while True:
        parent_key = grid.cell_key_sql(TARGET, double(parent_size))
        subcell_key = grid.cell_key_sql(TARGET, double(cell_size))
        target_cells = targets.selectExpr(
            "*", f"{parent_key} AS cell", f"{subcell_key} AS _part"
        )
        cell_summaries = aggregate(
            target_cells,
            ["cell", "_part", *by],
            _best=f"max(struct({value_column}, tx, ty))",
            **TARGET_BBOX_AGGS,
        )
        candidates = (
            join_summary(pending_probes.hint("merge"), cell_summaries, ["cell", *by])
            .where(box_distance(PROBE, *BBOX_CORNERS) <= radius)
            .withColumn("_hit", distance(PROBE, XY("_best.tx", "_best.ty")) <= radius)
            .selectExpr(
                *probes.columns, "_part AS cell", "_hit", f"_best.{value_column}"
            )
        )
        candidates, stats = materialize_with_metrics(
            candidates, undecided="count_if(NOT _hit)"
        )
        matches.append(candidates.where("_hit"))
        if not stats["undecided"]:
            return aggregate(
                union_all(matches),
                probes.columns,
                **{value_column: f"max({value_column})"},
            )
        pending_probes = candidates.where("NOT _hit").drop("_hit", value_column)
        parent_size = cell_size
        cell_size = cell_size / _SPLIT_FACTOR
        pending_cells = pending_probes.selectExpr("cell AS _part", *by).distinct()
        pending_cells = (
            F.broadcast(pending_cells)
            if stats["undecided"] <= MAX_BROADCAST_PROBES
            else pending_cells
        )
        targets = materialize(
            target_cells.join(pending_cells, ["_part", *by], "semi").select(
                *targets.columns
            )
        )
