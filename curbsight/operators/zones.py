"""Spatial joins and filters that relate features to neighborhoods and land use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.operators import tiles
from curbsight.operators.frames import aggregate, with_maybe_among
from curbsight.operators.layers import deduplicate_geometries
from curbsight.operators.polygon_grid import ZONE_CELL_SIZE, PolygonGrid
from curbsight.operators.spatial_join import spatial_join
from curbsight.schemas import LINE_DEPTH, POINT_DEPTH, geometry_depth
from curbsight.sources.scratch import materialize


def build_neighborhood_grid(
    neighborhoods: DataFrame, scope: Sequence[str] = ()
) -> PolygonGrid:
    """Build a grid index of neighborhoods for :func:`with_first_neighborhood`."""
    return PolygonGrid(
        deduplicate_geometries(neighborhoods, "zone_gid", scope).drop("copies"),
        ZONE_CELL_SIZE,
        scope,
    )


def with_first_neighborhood(layer: DataFrame, zones: PolygonGrid) -> DataFrame:
    """Add ``hood_gid``, the lowest gid among the neighborhoods that a feature intersects, or null."""
    return zones.summarize(layer, hood_gid="min(zone_gid)")


def find_first_neighborhoods(
    layer: DataFrame, neighborhoods: DataFrame, id_col: str
) -> DataFrame:
    """Return the gid (as ``id_col``) and lowest ``hood_gid`` of each feature that intersects a neighborhood."""
    intersections = build_neighborhood_grid(neighborhoods).join(
        layer.selectExpr(f"gid AS {id_col}", "geom"), [id_col]
    )
    return aggregate(intersections, [id_col], hood_gid="min(zone_gid)")


def clip(layer: DataFrame, zones: PolygonGrid) -> DataFrame:
    """Return each feature that intersects any neighborhood once, with its geometry unchanged.

    In large line or polygon layers, features whose first vertex is in a neighborhood are kept without a geometry shuffle.
    """
    key = [*zones.scope, "gid"]
    depth = geometry_depth(layer)

    def filter_intersecting(features: DataFrame) -> DataFrame:
        return features.join(zones.join(features).hint("merge"), key, "semi").select(
            *layer.columns
        )

    if depth == POINT_DEPTH or layer.limit(tiles.MANY_ROWS).count() < tiles.MANY_ROWS:
        return filter_intersecting(layer)
    paths_sql = "geom" if depth == LINE_DEPTH else "flatten(geom)"
    first_vertices = layer.selectExpr(*key, f"get(get({paths_sql}, 0), 0) AS geom")
    unresolved_keys = materialize(
        layer.select(*key).join(zones.join(first_vertices).hint("merge"), key, "anti")
    )
    flagged = with_maybe_among(layer, unresolved_keys, key)
    unresolved = materialize(flagged.where("_maybe").drop("_maybe"))
    return (
        flagged.where("NOT _maybe")
        .drop("_maybe")
        .unionByName(filter_intersecting(unresolved))
    )


def clip_to_neighborhoods(
    layer: DataFrame, neighborhoods: DataFrame, fan_out: bool = False
) -> DataFrame:
    """Filter features like :func:`clip`. With ``fan_out``, return one row per intersecting neighborhood.

    Don't fan out buildings: a duplicated footprint blocks its own sight lines.
    """
    if fan_out:
        return spatial_join(layer, neighborhoods).drop("other_gid")
    return clip(layer, build_neighborhood_grid(neighborhoods))


def filter_by_neighborhood(layer: DataFrame, neighborhood: DataFrame) -> DataFrame:
    """Return the features that intersect ``neighborhood``, which must have a single row.

    Entire rows are carried through the join, so that the rest of the layer is scanned but never shuffled.
    """
    neighborhood_grid = build_neighborhood_grid(neighborhood)
    return neighborhood_grid.join(
        layer.selectExpr("struct(*) AS feature", "geom"), ["feature"]
    ).select("feature.*")


def find_neighborhood_memberships(
    addresses: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Return ``addr_gid`` and ``hood_gid`` for every intersecting address and neighborhood pair."""
    neighborhood_grid = PolygonGrid(
        neighborhoods.selectExpr("gid AS hood_gid", "geom"), ZONE_CELL_SIZE
    )
    return neighborhood_grid.join(
        addresses.selectExpr("gid AS addr_gid", "geom"), ["addr_gid"]
    )


def is_non_residential(allowed: Sequence[str]) -> Column:
    """Return whether ``use_class`` is outside the ``allowed`` residential classes. A null class yields false."""
    return F.col("use_class").isNotNull() & ~F.col("use_class").isin(list(allowed))
