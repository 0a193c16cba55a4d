"""Pair addresses with the request points from which they are visible.

Each address has up to two anchors: its nearest request point overall, and its nearest on a street
with the same name. An anchor with an obstructed sightline is dropped, not replaced. The points near
the remaining anchors are the address's candidate viewpoints.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.geometry import GEOM, XY, distance
from curbsight.functions.names import street_key
from curbsight.functions.projection import Projection
from curbsight.operators import tiles
from curbsight.operators.frames import (
    aggregate,
    tune_shuffle_for_rows,
    estimate_partitions,
)
from curbsight.operators.layers import with_projected_feet
from curbsight.operators.nearest import (
    PROBE,
    TARGET,
    PointGrid,
    TiledPoints,
    prune_targets,
)
from curbsight.operators.polygon_grid import PolygonGrid, Segments
from curbsight.operators.radius import radius_join
from curbsight.operators.sightlines import (
    HOME,
    IS_CLEAR,
    PAIR_KEY,
    VIEWPOINT,
    FootprintSource,
    LazyFootprintGrid,
    prune_buildings_by_sightlines,
    footprint_grid,
    check_visibility,
    filter_clear_sightlines,
    materialize_sightlines,
)
from curbsight.operators.tiles import (
    TILE_COLUMN,
    Tiling,
    allow_copartitioned_joins,
    split_skewed_probes,
)
from curbsight.operators.zones import filter_by_neighborhood
from curbsight.session import run_concurrently
from curbsight.settings import validate_length
from curbsight.sources.clustered import BoundingBox, filter_by_bbox, compute_layer_bbox
from curbsight.sources.scratch import materialize, materialize_with_count

# District padding in degrees (about a quarter of a mile). Few sightlines extend this far unobstructed.
DISTRICT_MARGIN = 2.0**-8

# Explode each row into up to two search keys so that one nearest-neighbor search finds both anchors:
# an empty key for the nearest point overall, and the street name for the nearest on that street.
SEARCH_KEYS_SQL = "explode(IF(street_name IS NULL, array(''), array('', concat('=', street_name)))) AS search"
_ANCHOR_KEY = ("addr_gid", "on_street")
# Tile size and maximum tile margin, in feet, for the tiled home-to-point join used on large inputs.
_TILE_SIDE, _WIDEST_MARGIN = 8192.0, 1024.0

# A DataFrame of request points, or its persisted :func:`viewpoint_grid` index.
ViewpointSource = DataFrame | TiledPoints


def to_homes(
    addresses: DataFrame, crs: int | Projection | None, *extra_cols: str
) -> DataFrame:
    """Select ``addr_gid`` and flattened lon/lat from addresses, adding projected coordinates if ``crs`` is given."""
    homes = addresses.selectExpr("gid AS addr_gid", *GEOM.alias(HOME), *extra_cols)
    return homes if crs is None else with_projected_feet(homes, crs, PROBE, HOME)


def to_viewpoints(
    points: DataFrame, crs: int | Projection | None, *extra_cols: str
) -> DataFrame:
    """Select ``req_gid`` and flattened lon/lat from points, adding projected coordinates if ``crs`` is given."""
    viewpoints = points.selectExpr(
        "gid AS req_gid", *GEOM.alias(VIEWPOINT), *extra_cols
    )
    return (
        viewpoints
        if crs is None
        else with_projected_feet(viewpoints, crs, TARGET, VIEWPOINT)
    )


def with_street_name(
    points: DataFrame, streets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the ``street_name`` of each row's ``street_gid``; null if that street is missing."""
    return points.join(
        streets.selectExpr(*scope, "gid AS street_gid", "street_name"),
        ["street_gid", *scope],
        "left",
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``(req_gid, addr_gid)`` pairs."""
    return pairs.select("req_gid", "addr_gid").distinct()


def enrich_pairs(
    pairs: DataFrame,
    addresses: DataFrame,
    points: DataFrame,
    crs: int | Projection | None = None,
    how: str = "inner",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join distinct pairs to their address and point coordinates, adding ``dist`` if ``crs`` is given.

    A ``left`` join keeps pairs with no matching address or point. ``carry`` lists extra columns from either table.
    """
    homes = to_homes(
        addresses, crs, *(name for name in carry if name in addresses.columns)
    )
    viewpoints = to_viewpoints(
        points, crs, *(name for name in carry if name in points.columns)
    )
    joined = (
        deduplicate_pairs(pairs)
        .join(homes, "addr_gid", how)
        .join(viewpoints, "req_gid", how)
    )
    return joined if crs is None else joined.withColumn("dist", distance(PROBE, TARGET))


def filter_paired_points(
    points: DataFrame, pairs: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the request points referenced by at least one pair."""
    paired_ids = pairs.selectExpr("req_gid AS gid", *scope).distinct()
    return points.join(paired_ids, ["gid", *scope], "semi").select(*points.columns)


def viewpoint_grid(
    points: ViewpointSource,
    streets: DataFrame,
    crs: int | Projection,
    scope: Sequence[str] = (),
    limit: float = math.inf,
) -> PointGrid:
    """Build a grid index of request points for the anchor search, or reuse an existing index."""
    if isinstance(points, TiledPoints):
        return points.whole()
    named_points = materialize(_prepare_named_points(points, streets, crs, scope))
    return _build_anchor_grid(
        named_points.selectExpr("* EXCEPT (street_name)", SEARCH_KEYS_SQL), scope, limit
    )


class Anchors:
    """Compute the unobstructed anchors of all addresses once and derive tables from them.

    ``points`` and ``buildings`` are DataFrames or their indexes. Anchors farther than ``limit`` from their
    address may be omitted, which avoids the long-range search when only nearby viewpoints are needed.
    ``winners`` holds each address's nearest point overall and ``on_street``, with an ``is_clear`` flag.
    """

    def __init__(
        self,
        addresses: DataFrame,
        points: ViewpointSource,
        streets: DataFrame,
        buildings: FootprintSource | LazyFootprintGrid,
        crs: int | Projection,
        scope: Sequence[str] = (),
        limit: float = math.inf,
    ):
        self._addresses = addresses
        self._crs = crs
        self._scope = list(scope)
        probes = build_anchor_probes(addresses, crs, scope)

        def find_nearest_points() -> tuple[DataFrame, DataFrame]:
            viewpoints = viewpoint_grid(points, streets, crs, scope, limit)
            return viewpoints.targets.where("search = ''").drop(
                "search"
            ), _find_nearest_sightlines(probes, viewpoints, crs)

        def build_footprint_grid() -> PolygonGrid | LazyFootprintGrid:
            if isinstance(buildings, LazyFootprintGrid):
                return buildings
            return footprint_grid(buildings, scope).for_reuse()

        self._footprints, (self._points, nearest) = run_concurrently(
            addresses.sparkSession, build_footprint_grid, find_nearest_points
        )
        lines = Segments(nearest, HOME, VIEWPOINT)
        checked_lines = check_visibility(lines, self._footprints, _ANCHOR_KEY)
        self._count = lines.count
        self._clear = checked_lines.where(IS_CLEAR).drop("hits")
        self.winners = checked_lines.selectExpr(
            *scope, *_ANCHOR_KEY, "req_gid", "dist", f"{IS_CLEAR} AS is_clear"
        )

    def closest_points(self) -> DataFrame:
        """Return one row per address with both anchors and their distances; null where missing or obstructed."""
        return build_closest_point_table(self._addresses, self._clear, self._scope)

    def seeds(self) -> DataFrame:
        """Return the distinct address-anchor pairs."""
        return self._clear.select(*self._scope, *PAIR_KEY).distinct()

    def pairs_within(self, radius: float) -> DataFrame:
        """Pair each address with every point within ``radius`` of one of its anchors."""
        validate_length("radius", radius)
        return (
            self._around(self._clear, radius)
            .select(*self._scope, "req_gid", "addr_gid")
            .distinct()
        )

    def visible_pairs(self, radius: float, max_distance: float) -> DataFrame:
        """Materialize the unobstructed pairs from :meth:`pairs_within` with ``dist`` at most ``max_distance``."""
        return (
            self.judged_pairs(radius, max_distance).where("is_clear").drop("is_clear")
        )

    def judged_pairs(self, radius: float, max_distance: float) -> DataFrame:
        """Like :meth:`visible_pairs`, but keep obstructed pairs and add ``is_clear``. Anchors are not rechecked."""
        validate_length("max_distance", max_distance)
        validate_length("radius", radius)
        if self._count >= tiles.MANY_ROWS and max_distance <= _WIDEST_MARGIN:
            sightlines = self._lines_by_tile(radius, max_distance)
        else:
            sightlines = materialize_sightlines(
                self._lines(self._around(self._clear, radius), max_distance)
            )
        non_anchor_lines = check_visibility(
            sightlines.where("NOT is_anchor"), self._footprints
        )
        checked_lines = non_anchor_lines.unionByName(
            sightlines.rows.where("is_anchor").withColumn("hits", F.lit(0))
        )
        return self._measured(checked_lines).selectExpr(
            *self._scope, "req_gid", "addr_gid", "dist", f"{IS_CLEAR} AS is_clear"
        )

    def _measured(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``dist``. Reprojecting the endpoints is cheaper than shuffling and storing them."""
        projected = with_projected_feet(
            with_projected_feet(lines, self._crs, PROBE, HOME),
            self._crs,
            TARGET,
            VIEWPOINT,
        )
        return projected.withColumn("dist", distance(PROBE, TARGET))

    def _lines(
        self, candidates: DataFrame, max_distance: float, *partition_cols: str
    ) -> DataFrame:
        """Filter candidate sightlines to ``max_distance``, deduplicate them and add an ``is_anchor`` flag."""
        in_range = self._measured(candidates).where(F.col("dist") <= max_distance)
        group_cols = [*partition_cols, *self._scope, *PAIR_KEY, *HOME, *VIEWPOINT]
        return aggregate(
            in_range, group_cols, is_anchor="bool_or(req_gid = anchor)"
        ).drop(*partition_cols)

    def _lines_by_tile(self, radius: float, max_distance: float) -> Segments:
        """Materialize :meth:`_lines` for all homes with a join partitioned by tile. Skewed tiles are joined separately."""
        spark = self._clear.sparkSession
        margin = max_distance + 1e-3
        tiling = Tiling(
            _TILE_SIDE, margin, estimate_partitions(spark, self._count), self._scope
        )
        # Beyond this distance, no point within the anchor's radius can be within max_distance of the home.
        clear_anchors = self._clear.where(F.col("dist") <= margin + radius).select(
            *self._scope, *PAIR_KEY, *HOME, *VIEWPOINT
        )
        homes, skewed_homes = split_skewed_probes(
            tiling.holding(
                with_projected_feet(clear_anchors, self._crs, PROBE, HOME), PROBE
            ).drop(*PROBE)
        )
        anchors = with_projected_feet(
            tiling.deal(homes), self._crs, PROBE, VIEWPOINT
        ).withColumnRenamed("req_gid", "anchor")
        points = tiling.deal(tiling.near(self._points, TARGET, TARGET).drop(*TARGET))
        points = with_projected_feet(points, self._crs, TARGET, VIEWPOINT)
        candidates = radius_join(
            anchors.drop(*VIEWPOINT), points, radius, [TILE_COLUMN, *self._scope]
        )
        with allow_copartitioned_joins(spark):
            lines = materialize_sightlines(
                self._lines(
                    candidates.drop(*PROBE, *TARGET, "dist"), max_distance, TILE_COLUMN
                )
            )
        if skewed_homes is None:
            return lines
        skewed_lines = materialize(
            self._lines(self._around(skewed_homes, radius), max_distance)
        )
        return Segments(lines.rows.unionByName(skewed_lines), HOME, VIEWPOINT)

    def _around(self, clear_anchors: DataFrame, radius: float) -> DataFrame:
        """Join each home to the points within ``radius`` of its anchors. Shared anchors are searched only once."""
        anchors = clear_anchors.selectExpr(
            *self._scope, "req_gid AS anchor", *VIEWPOINT
        ).distinct()
        anchors = with_projected_feet(anchors, self._crs, PROBE, VIEWPOINT).drop(
            *VIEWPOINT
        )
        neighbors = radius_join(anchors, self._points, radius, self._scope).drop(
            *PROBE, *TARGET, "dist"
        )
        homes = clear_anchors.selectExpr(
            *self._scope, "req_gid AS anchor", "addr_gid", *HOME
        )
        return homes.join(neighbors, ["anchor", *self._scope])


def find_closest_points_in_district(
    district: DataFrame,
    addresses: DataFrame,
    points: ViewpointSource,
    streets: DataFrame,
    buildings: FootprintSource,
    crs: int | Projection,
) -> DataFrame:
    """Compute :meth:`Anchors.closest_points` for the addresses in a ``district`` that is a small part of a large map.

    Addresses are filtered by the district's bounding box. For indexed layers, only the tiles that can contain an
    anchor and the cells along the sightlines are read. Without an index, all points are scanned, since the nearest
    on a street can be anywhere; all buildings are also scanned if an unobstructed sightline leaves the padded box.
    """
    spark = addresses.sparkSession
    bbox = compute_layer_bbox(district) or BoundingBox(0, 0, 0, 0)
    nearby_addresses = filter_by_bbox(addresses, bbox)
    padded_bbox = bbox.padded(DISTRICT_MARGIN)

    def build_candidate_grid() -> PointGrid:
        if isinstance(points, TiledPoints):
            return points.around(build_anchor_probes(nearby_addresses, crs))
        targets = _prepare_named_points(points, streets, crs).selectExpr(
            "* EXCEPT (street_name)", SEARCH_KEYS_SQL
        )
        return _build_anchor_grid(
            materialize(
                prune_targets(
                    targets, build_anchor_probes(nearby_addresses, crs), ["search"]
                )
            )
        )

    def build_footprint_grid() -> PolygonGrid:
        return (
            buildings.for_small_areas()
            if is_indexed
            else footprint_grid(filter_by_bbox(buildings, padded_bbox))
        )

    is_indexed = isinstance(buildings, PolygonGrid)
    targets, (homes, home_count), footprints = run_concurrently(
        spark,
        build_candidate_grid,
        lambda: materialize_with_count(
            filter_by_neighborhood(nearby_addresses, district)
        ),
        build_footprint_grid,
    )
    with tune_shuffle_for_rows(
        spark, 2 * home_count + targets.most_targets + footprints.loose_edges
    ):
        clear_anchors = filter_clear_sightlines(
            _find_nearest_sightlines(build_anchor_probes(homes, crs), targets, crs),
            footprints,
            _ANCHOR_KEY,
        )
    outside_anchors = clear_anchors.where(~padded_bbox.holds(VIEWPOINT))
    if not is_indexed and not outside_anchors.isEmpty():
        rechecked_anchors = filter_clear_sightlines(
            outside_anchors,
            footprint_grid(prune_buildings_by_sightlines(buildings, outside_anchors)),
            _ANCHOR_KEY,
        )
        clear_anchors = clear_anchors.where(padded_bbox.holds(VIEWPOINT)).unionByName(
            rechecked_anchors
        )
    return build_closest_point_table(homes, clear_anchors)


def build_closest_point_table(
    addresses: DataFrame, anchors: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Pivot the unobstructed ``anchors`` into one row per address, with nulls for missing anchors."""
    pivoted_anchors = aggregate(
        anchors.withColumnRenamed("addr_gid", "gid"),
        [*scope, "gid"],
        req_gid="max(req_gid) FILTER (WHERE NOT on_street)",
        dist="max(dist) FILTER (WHERE NOT on_street)",
        req_gid_on_st="max(req_gid) FILTER (WHERE on_street)",
        dist_on_st="max(dist) FILTER (WHERE on_street)",
    )
    return addresses.select(*scope, "gid", "address").join(
        pivoted_anchors.hint("merge"), [*scope, "gid"], "left"
    )


def build_anchor_probes(
    addresses: DataFrame, crs: int | Projection, scope: Sequence[str] = ()
) -> DataFrame:
    """Explode each address into one probe per ``search`` key: nearest point overall and nearest on its own street."""
    homes = to_homes(
        addresses.withColumn("street_name", street_key("address")),
        crs,
        "street_name",
        *scope,
    )
    return homes.selectExpr("* EXCEPT (street_name)", SEARCH_KEYS_SQL)


def _prepare_named_points(
    points: DataFrame,
    streets: DataFrame,
    crs: int | Projection,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add street names to points, then project them. Projecting after the join halves the coordinates shuffled."""
    named_points = with_street_name(
        to_viewpoints(points, None, "street_gid", *scope), streets, scope
    )
    return with_projected_feet(named_points.drop("street_gid"), crs, TARGET, VIEWPOINT)


def _build_anchor_grid(
    targets: DataFrame, scope: Sequence[str] = (), limit: float = math.inf
) -> PointGrid:
    return PointGrid(targets, "req_gid", ["search", *scope], limit=limit)


def _find_nearest_sightlines(
    probes: DataFrame, targets: PointGrid, crs: int | Projection
) -> DataFrame:
    """Return the sightlines to each home's nearest point overall and ``on_street``."""

    def project_position(df: DataFrame, position: XY) -> DataFrame:
        return with_projected_feet(
            df, crs, position, HOME if position == PROBE else VIEWPOINT
        )

    nearest = targets.nearest(
        probes,
        ["addr_gid"],
        keep_positions=False,
        together=["search"],
        locate=project_position,
    )
    return nearest.selectExpr("* EXCEPT (search, place)", "search != '' AS on_street")
