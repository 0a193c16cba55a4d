"""Spatial join of two layers on geometry intersection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbsight.operators.layers import deduplicate_geometries
from curbsight.operators.polygon_grid import ZONE_CELL_SIZE, PolygonGrid
from curbsight.schemas import POINT_DEPTH, POLYGON_DEPTH, geometry_depth


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    cell: float = ZONE_CELL_SIZE,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose geometries intersect. Both layers need ``gid`` and ``geom``; null geometries never match.

    ``right`` must contain polygons, unless both layers contain points. ``inner`` and ``left`` joins add
    ``other_gid`` to the left columns; ``semi`` and ``anti`` joins only filter.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"how must be inner, left, semi or anti, not {how!r}")
    is_filter_join = how in ("semi", "anti")
    if is_filter_join:
        right_geoms = deduplicate_geometries(right, "other_gid", scope).drop("copies")
    else:
        right_geoms = right.selectExpr(*scope, "gid AS other_gid", "geom")

    if geometry_depth(right) == POLYGON_DEPTH:
        joined = left.join(
            PolygonGrid(right_geoms, cell, scope).join(left).hint("merge"),
            [*scope, "gid"],
            how,
        )
    elif geometry_depth(left) == geometry_depth(right) == POINT_DEPTH:
        joined = left.join(right_geoms, [*scope, "geom"], how)
    else:
        raise ValueError("the right layer must hold polygons, or both layers points")
    return joined.select(*left.columns, *([] if is_filter_join else ["other_gid"]))
