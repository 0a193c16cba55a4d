"""Clustering of points into compact zones, using k-means with a k that grows with the data.

With millions of zones, the centroids can be neither collected nor broadcast. Points are partitioned
into blocks along a Z-order curve, and each block is clustered within one task. Global iterations
then refine the block boundaries, finding the nearest centroids with a spatial join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double, point
from curbsight.functions.geometry import GEOM, XY, distance
from curbsight.functions.projection import Projection
from curbsight.operators.frames import aggregate, spread, with_group_totals
from curbsight.operators.keys import assign_ids
from curbsight.operators.layers import with_projected_feet
from curbsight.operators.nearest import PROBE, DEFAULT_SEARCH_RADIUS, TARGET, PointGrid
from curbsight.schemas import conform_to_schema
from curbsight.session import register_pickle_by_value
from curbsight.sources.clustered import z_order
from curbsight.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

ZONES_PER_BLOCK = 64
# Global iterations stop once this fraction of all points is assigned to its nearest centroid.
CONVERGENCE_FRACTION = 0.96
# Per-block k-means stops after this many iterations, or once less than this fraction of sites is reassigned.
_LOCAL_PASSES, _LOCAL_CALM = 40, 0.005
# Padding, in degrees, between a zone's outermost points and its outline.
_OUTLINE_MARGIN = 1e-5

_SITE_SCHEMA = "site bigint, px double, py double, weight bigint, zone bigint"


def cluster_into_zones(
    points: DataFrame,
    crs: int | Projection,
    points_per_zone: int,
    zones_per_block: int = ZONES_PER_BLOCK,
) -> DataFrame:
    """Cluster points, adding ``zone_gid`` (the zone's lowest gid), ``zone_size``, ``centre_x`` and ``centre_y``.

    Coincident points are clustered as a single weighted *site*.
    """
    if points_per_zone < 1:
        raise ValueError(f"points_per_zone must be at least 1, not {points_per_zone}")
    sites = with_projected_feet(
        aggregate(points, ["geom"], site="min(gid)", weight="count(*)"), crs, PROBE
    )
    sites, counts = materialize_with_metrics(
        sites.withColumn("curve", z_order(*GEOM)),
        sites="count(*)",
        points="coalesce(sum(weight), 0)",
    )
    num_zones = min(math.ceil(counts["points"] / points_per_zone), counts["sites"])
    # Initialize the zones as equal-sized ranges of sites in Z-order.
    initial_zone = (
        f"CAST(rank AS decimal(19)) * {num_zones} DIV {max(counts['sites'], 1)}"
    )
    clustered = (
        assign_ids(sites.drop("geom"), ["curve", "site"], "rank", start=0)
        .selectExpr(
            "site",
            *PROBE,
            "weight",
            f"{initial_zone} AS zone",
            f"{initial_zone} DIV {zones_per_block} AS block",
        )
        .transform(spread, "block")
        .groupBy("block")
        .applyInPandas(_cluster_block, _SITE_SCHEMA)
    )
    assignments, centroids = _refine_block_boundaries(
        materialize(clustered), counts["points"]
    )
    zones_by_geom = (
        assignments.join(centroids, "zone")
        .join(sites.select("site", "geom"), "site")
        .selectExpr("geom", "zone_gid", "zone_size", *TARGET.alias(XY.named("centre")))
    )
    return points.join(zones_by_geom, "geom")


def zones_to_neighborhoods(zoned_points: DataFrame) -> DataFrame:
    """Convert zones to a table of uniquely named neighborhoods that cover their points."""
    column_mapping = {
        "gid": "zone_gid",
        "hood_name": F.expr("concat('Zone ', zone_gid)"),
    }
    return conform_to_schema(
        build_zone_outlines(zoned_points), "neighborhoods", column_mapping
    )


def build_zone_outlines(zoned_points: DataFrame) -> DataFrame:
    """Return a bounding octagon per ``zone_gid``. Uses min/max aggregates, so no zone's points are collected."""
    axis_exprs = {
        "west": "geom.x",
        "south": "geom.y",
        "south_west": "geom.x + geom.y",
        "north_west": "geom.x - geom.y",
    }
    opposite_sides = {
        "west": "east",
        "south": "north",
        "south_west": "north_east",
        "north_west": "south_east",
    }
    bounds = {
        name: f"min({sql}) - {double(_OUTLINE_MARGIN)}"
        for name, sql in axis_exprs.items()
    }
    bounds |= {
        opposite_sides[name]: f"max({sql}) + {double(_OUTLINE_MARGIN)}"
        for name, sql in axis_exprs.items()
    }
    corners = [
        point("east", "north_east - east"),
        point("north_east - north", "north"),
        point("north_west + north", "north"),
        point("west", "west - north_west"),
        point("west", "south_west - west"),
        point("south_west - south", "south"),
        point("south_east + south", "south"),
        point("east", "east - south_east"),
    ]
    ring = ", ".join([*corners, corners[0]])
    return aggregate(zoned_points, ["zone_gid"], **bounds).selectExpr(
        "zone_gid", f"array(array(array({ring}))) AS geom"
    )


def _refine_block_boundaries(
    sites: DataFrame, num_points: int
) -> tuple[DataFrame, DataFrame]:
    """Reassign sites to their nearest centroids until convergence. Return the sites and the zone centroids."""
    while True:
        centroids, metrics = materialize_with_metrics(
            _compute_zone_centroids(sites),
            radius="coalesce(percentile_approx(radius, 0.9), 0)",
        )
        search_radius = max(DEFAULT_SEARCH_RADIUS, 2 * metrics["radius"])
        probes = sites.join(centroids, "zone").select(
            *sites.columns, distance(PROBE, TARGET).alias("own_dist")
        )
        centroid_grid = PointGrid(
            centroids.selectExpr("zone AS nearest", *TARGET),
            "nearest",
            reach=search_radius,
        )
        with_nearest = centroid_grid.nearest(probes, ["site"]).withColumn(
            "settled", F.expr("own_dist <= dist")
        )
        if (
            with_nearest.where("settled").agg(F.sum("weight")).first()[0] or 0
        ) >= CONVERGENCE_FRACTION * num_points:
            return sites, centroids
        # Keep one site in any zone that would otherwise lose them all, so that the zone count stays constant.
        with_nearest = with_group_totals(
            with_nearest, ["zone"], keeper="IF(bool_or(settled), NULL, min(site))"
        )
        new_zone = F.expr("IF(settled OR site <=> keeper, zone, nearest)")
        sites = materialize(
            with_nearest.withColumn("zone", new_zone).select(*sites.columns)
        )


def _compute_zone_centroids(sites: DataFrame) -> DataFrame:
    return aggregate(
        sites,
        ["zone"],
        zone_gid="min(site)",
        zone_size="sum(weight)",
        tx="sum(px * weight) / sum(weight)",
        ty="sum(py * weight) / sum(weight)",
        radius="sqrt(var_pop(px) + var_pop(py))",
    )


def _cluster_block(block: pd.DataFrame) -> pd.DataFrame:
    """Run Lloyd's algorithm on one block, initialized from its current zone assignments."""
    block = block.sort_values("site")
    zone_ids, labels = np.unique(block["zone"].to_numpy(), return_inverse=True)
    weights, coords = block["weight"].to_numpy(), block[["px", "py"]].to_numpy()
    coords = coords - coords[0]
    for _ in range(_LOCAL_PASSES):
        centroids = np.stack(
            [np.bincount(labels, axis * weights) for axis in coords.T]
        ) / np.bincount(labels, weights)
        new_labels = ((centroids**2).sum(axis=0) - 2 * coords @ centroids).argmin(
            axis=1
        )
        for emptied_label in np.setdiff1d(labels, labels[labels == new_labels]):
            new_labels[np.argmax(labels == emptied_label)] = emptied_label
        changed_fraction, labels = np.mean(labels != new_labels), new_labels
        if changed_fraction < _LOCAL_CALM:
            break
    return block.assign(zone=zone_ids[labels]).drop(columns="block")
