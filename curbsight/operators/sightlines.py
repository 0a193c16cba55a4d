"""Line-of-sight checks that count the buildings between an address and a point on the street.

A sight line is the straight segment in longitude and latitude from the address (``addr_x``,
``addr_y``) to the request point (``req_x``, ``req_y``). It is clear if it intersects at most one
building, because it normally starts inside the address's own footprint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.geometry import XY, flatten_vertices, segment_extent
from curbsight.operators import grid, polygon_grid
from curbsight.operators.frames import with_maybe_among
from curbsight.operators.layers import deduplicate_geometries, with_extent
from curbsight.operators.polygon_grid import (
    FOOTPRINT_CELL_SIZE,
    MARGIN_CELLS,
    PolygonGrid,
    Segments,
)
from curbsight.schemas import POLYGON_DEPTH
from curbsight.sources.scratch import materialize

HOME = XY.named("addr")
VIEWPOINT = XY.named("req")
PAIR_KEY = ("addr_gid", "req_gid")
MAX_HITS = 1
IS_CLEAR = f"hits <= {MAX_HITS}"

_SIGHTLINE_LENGTH = segment_extent(HOME, VIEWPOINT)
# Most long sight lines are already blocked within this many degrees of the address.
_INITIAL_SCAN_LENGTH = MARGIN_CELLS * FOOTPRINT_CELL_SIZE
# Unresolved lines are rescanned with the scan length multiplied by this factor.
_SCAN_GROWTH_FACTOR = 16
# Up to this many lines are always scanned to their full length in a single pass.
FEW_LINES = 2000
# To find candidate buildings, a line is sampled at both endpoints and at intervals of at most this many degrees.
_SAMPLE_STEP = 4 * FOOTPRINT_CELL_SIZE

# A buildings DataFrame, or its :func:`footprint_grid`.
FootprintSource = DataFrame | PolygonGrid
# An already materialized DataFrame of sight lines, or the result of :func:`materialize_sightlines`.
SightlineSource = DataFrame | Segments


def footprint_grid(
    buildings: FootprintSource, scope: Sequence[str] = (), for_batches: bool = False
) -> PolygonGrid:
    """Index distinct footprints with ``building_gid`` and the duplicate count ``copies``, unless already indexed."""
    if isinstance(buildings, PolygonGrid):
        return buildings
    return PolygonGrid(
        deduplicate_geometries(buildings, "building_gid", scope),
        FOOTPRINT_CELL_SIZE,
        scope,
        for_batches=for_batches,
    )


class LazyFootprintGrid:
    """Indexes only the buildings near the queried sight lines. The rest are scanned but never shuffled."""

    def __init__(self, buildings: DataFrame):
        self._buildings = buildings
        self._count = buildings.count()

    def along(self, lines: Segments) -> PolygonGrid:
        """Return a grid with every building the lines intersect, or the full grid if samples outnumber buildings."""
        if 2 * lines.count + lines.total / _SAMPLE_STEP < self._count:
            return footprint_grid(
                prune_buildings_by_sightlines(self._buildings, lines.rows)
            )
        return self._all

    @cached_property
    def _all(self) -> PolygonGrid:
        return footprint_grid(self._buildings).for_reuse()


def materialize_sightlines(sightlines: DataFrame) -> Segments:
    """Materialize sight lines and collect their count and length metrics in the same pass."""
    return Segments(sightlines, HOME, VIEWPOINT, store=True)


def with_hits(
    sightlines: SightlineSource,
    footprints: PolygonGrid | LazyFootprintGrid,
    key: Sequence[str] = PAIR_KEY,
    enough: int | None = None,
) -> DataFrame:
    """Add ``hits``, the number of building rows each line intersects, or null if an endpoint is missing.

    ``key`` must be unique. ``sightlines`` should be materialized; the result is materialized too.
    If ``enough`` is set, the scan of a line may stop early once it reaches that many hits, so that
    a very long line costs little more than a short one.
    """
    segments = (
        sightlines
        if isinstance(sightlines, Segments)
        else Segments(sightlines, HOME, VIEWPOINT)
    )
    footprint_index = (
        footprints.along(segments)
        if isinstance(footprints, LazyFootprintGrid)
        else footprints
    )
    return _count_hits_incrementally(
        segments, footprint_index, key, enough, _INITIAL_SCAN_LENGTH
    )


def check_visibility(
    sightlines: SightlineSource,
    footprints: PolygonGrid | LazyFootprintGrid,
    key: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Add ``hits`` like :func:`with_hits`, stopping early once a line is known to be blocked."""
    return with_hits(sightlines, footprints, key, enough=MAX_HITS + 1)


def filter_clear_sightlines(
    sightlines: SightlineSource, footprints: PolygonGrid, key: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Return the unobstructed sight lines."""
    return check_visibility(sightlines, footprints, key).where(IS_CLEAR).drop("hits")


def prune_buildings_by_sightlines(
    buildings: DataFrame, sightlines: DataFrame
) -> DataFrame:
    """Filter out buildings too far from every line to intersect it. Worthwhile when there are few lines."""
    cell_size = double(_SAMPLE_STEP)
    first_vertex = XY.of(f"get({flatten_vertices('geom', POLYGON_DEPTH)}, 0)")
    num_steps = f"(floor({_SIGHTLINE_LENGTH} / {cell_size}) + 1)"
    samples = sightlines.selectExpr(
        *HOME, *VIEWPOINT, f"explode(sequence(0L, {num_steps})) AS step"
    )
    # Every point of a line is within half a cell of a sample, as is every point of a small building of its first vertex.
    cells = grid.explode_nearby_cells(
        samples, HOME.towards(VIEWPOINT, f"step / {num_steps}"), cell_size, cell_size
    )
    return (
        with_extent(buildings)
        .selectExpr("*", f"{grid.cell_key_sql(first_vertex, cell_size)} AS cell")
        .transform(with_maybe_among, cells, ["cell"])
        .where(f"_maybe OR extent > 0.49D * {cell_size}")
        .select(*buildings.columns)
    )


def _count_hits_incrementally(
    segments: Segments,
    footprints: PolygonGrid,
    key: Sequence[str],
    enough: int | None,
    scan_length: float,
) -> DataFrame:
    """Count hits within the first ``scan_length`` of each line, then rescan unresolved lines with a longer limit."""
    single_pass_limit = max(
        polygon_grid.FEW_CELLS * FOOTPRINT_CELL_SIZE, segments.count * scan_length
    )
    if scan_length == _INITIAL_SCAN_LENGTH and footprints.suits_tiles(segments):
        hit_counts = _total_to_hits(footprints.sum_nearby(segments, key, "copies"))
    elif segments.count <= FEW_LINES or segments.total <= single_pass_limit:
        # Truncating the long lines would save less than an extra pass costs.
        return _count_hits(segments, footprints, key, math.inf)
    else:
        hit_counts = _count_hits(segments, footprints, key, scan_length)

    is_unresolved = F.expr(f"({_SIGHTLINE_LENGTH} > {double(scan_length)}) IS TRUE")
    if enough:
        is_unresolved &= F.col("hits") < enough
    unresolved = hit_counts.where(is_unresolved).drop("hits")
    endpoint_cols = [*HOME, *VIEWPOINT]
    # Deduplicate by endpoints: coincident addresses, such as those misplaced at (0, 0), have identical lines.
    distinct_lines = materialize_sightlines(
        unresolved.select(*footprints.scope, *endpoint_cols).distinct()
    )
    if not distinct_lines.count:
        return hit_counts
    rescanned = _count_hits_incrementally(
        distinct_lines,
        footprints,
        endpoint_cols,
        enough,
        scan_length * _SCAN_GROWTH_FACTOR if enough else math.inf,
    )
    return hit_counts.where(~is_unresolved).unionByName(
        materialize(unresolved.join(rescanned, [*footprints.scope, *endpoint_cols]))
    )


def _count_hits(
    segments: Segments, footprints: PolygonGrid, key: Sequence[str], scan_length: float
) -> DataFrame:
    return materialize(
        _total_to_hits(footprints.sum_along(segments, key, "copies", scan_length))
    )


def _total_to_hits(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "* EXCEPT (total)", f"nvl2({_SIGHTLINE_LENGTH}, total, NULL) AS hits"
    )
