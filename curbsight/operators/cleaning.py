"""Clean and deduplicate raw address points into one residential address per building."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.names import build_address, has_zero_house_number
from curbsight.functions.projection import Projection, projection_in_feet
from curbsight.operators.buildings import Stacks
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    estimate_partitions,
    union_all,
)
from curbsight.operators.layers import deduplicate_geometries, deduplicate_points
from curbsight.operators.measures import compute_polygon_measures
from curbsight.operators.nearest import top_k_per_key
from curbsight.operators.polygon_grid import (
    FOOTPRINT_CELL_SIZE,
    ZONE_CELL_SIZE,
    PolygonGrid,
)
from curbsight.operators.sightlines import FootprintSource, footprint_grid
from curbsight.operators.tiles import allow_copartitioned_joins
from curbsight.operators.zones import is_non_residential
from curbsight.schemas import require_columns
from curbsight.session import run_concurrently
from curbsight.settings import ADDRESS_COLUMNS, CitySettings, validate_length
from curbsight.sources.scratch import materialize


def with_address_text(
    raw_df: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Add ``address``, built from the raw house number, street name and street type ``columns``."""
    require_columns(raw_df, "addresses_raw", ["gid", "geom", *columns])
    return raw_df.withColumn("address", build_address(*columns))


def with_building(addresses: DataFrame, footprints: PolygonGrid) -> DataFrame:
    """Add ``building_gid``, the lowest gid among the footprints that an address intersects, or null."""
    return footprints.summarize(
        addresses.drop("building_gid"), building_gid="min(building_gid)"
    )


def snap_to_centroid(
    addresses: DataFrame, buildings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Move each address to the centroid of its ``building_gid``. Addresses without a building are unchanged."""
    joined_df = join_summary(
        addresses,
        _building_centroids(buildings, scope),
        [*scope, "building_gid"],
        "left",
    )
    return joined_df.withColumn("geom", F.coalesce("centroid", "geom")).select(
        *addresses.columns
    )


def deduplicate_by_centroid(
    addresses: DataFrame, buildings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Snap addresses to the centroid of their ``building_gid``, and keep the highest gid at each point."""
    building_key = [*scope, "building_gid"]
    other_cols = [
        name for name in addresses.columns if name not in (*building_key, "gid", "geom")
    ]
    max_gid_df = addresses.groupBy(*building_key).agg(
        F.max(F.struct("gid", *other_cols)).alias("highest")
    )
    # Repartition the buildings by key so that they are aggregated and joined without another shuffle.
    num_partitions = estimate_partitions(buildings.sparkSession, buildings.count())
    centroids = _building_centroids(
        buildings.repartition(num_partitions, *scope, "gid"), scope
    )
    snapped_df = max_gid_df.join(centroids.hint("merge"), building_key).selectExpr(
        *building_key, "highest.*", "centroid AS geom"
    )
    return deduplicate_points(snapped_df, scope=scope).drop("merged")


class BuildingDistances:
    """Computes distances from addresses to building footprints, up to ``reach`` in the units of the local CRS."""

    def __init__(
        self,
        buildings: FootprintSource,
        crs: int | Projection,
        reach: float,
        scope: Sequence[str] = (),
    ):
        validate_length("tolerance", reach)
        self._crs = projection_in_feet(crs)
        self._reach = reach
        self._key = [*scope, "gid"]
        self._footprints = footprint_grid(buildings, scope)

    def nearest_building(self, addresses: DataFrame) -> DataFrame:
        """Return addresses within ``reach`` of a footprint, with the nearest one's ``building_gid`` and ``touching``."""
        touching_df = self._footprints.join(addresses).selectExpr(
            "*", "0D AS gap", "true AS touching"
        )
        nearby_df = self._gaps(addresses).selectExpr("*", "false AS touching")
        candidates = touching_df.unionByName(nearby_df).repartition(*self._key)
        distances = aggregate(
            candidates,
            [*self._key, "building_gid"],
            gap="min(gap)",
            touching="bool_or(touching)",
        )
        nearest_df = top_k_per_key(distances, self._key, "building_gid", dist="gap")
        return addresses.join(
            nearest_df.select(*self._key, "building_gid", "touching").hint("merge"),
            self._key,
        )

    def least_gaps(self, addresses: DataFrame) -> DataFrame:
        """Return whether each address is ``touching`` a footprint and, if not, its distance to the nearest edge.

        The distance is returned as ``gap`` and is null beyond ``reach``.
        """
        flagged_df = with_building(
            addresses.select(*self._key, "geom"), self._footprints
        )
        flagged_df = materialize(
            flagged_df.selectExpr(
                *self._key, "geom", "building_gid IS NOT NULL AS touching"
            )
        )
        distances = aggregate(
            self._gaps(flagged_df.where("NOT touching")), self._key, gap="min(gap)"
        )
        return flagged_df.drop("geom").join(distances, self._key, "left")

    def _gaps(self, addresses: DataFrame) -> DataFrame:
        return self._footprints.gaps(addresses, self._crs, self._reach)


class ResidentialAddressFilter:
    """Identifies residential addresses with a single join against the neighborhood, land use and building layers.

    Without ``neighborhoods``, no address is rejected as outside. ``buildings`` can be supplied later through
    :meth:`with_footprints`. With ``for_batches``, only the parts of the layers near the input addresses are read.
    """

    def __init__(
        self,
        neighborhoods: DataFrame | None,
        landuse: DataFrame,
        buildings: DataFrame | None,
        allowed: Sequence[str],
        scope: Sequence[str] = (),
        for_batches: bool = False,
    ):
        layers = {
            "hood": neighborhoods,
            "veto": landuse.where(is_non_residential(allowed)),
            "house": buildings,
        }
        layers = {role: df for role, df in layers.items() if df is not None}
        self._clips = neighborhoods is not None
        shapes = union_all(
            df.selectExpr(*scope, f"'{role}' AS role", "gid", "geom")
            for role, df in layers.items()
        )
        cell_size_sql = f"IF(role = 'house', {double(FOOTPRINT_CELL_SIZE)}, {double(ZONE_CELL_SIZE)})"
        distinct_shapes = deduplicate_geometries(
            shapes, "shape_gid", [*scope, "role"]
        ).drop("copies")
        self._shapes = PolygonGrid(
            distinct_shapes, cell_size_sql, scope, for_batches=for_batches
        )

    def with_footprints(self, footprints: PolygonGrid) -> ResidentialAddressFilter:
        """Return a copy of this filter that reuses a footprint grid built for another step."""
        address_filter = copy.copy(self)
        address_filter._shapes = self._shapes.including(
            footprints, role="'house'", shape_gid="building_gid"
        )
        return address_filter

    def judge(
        self, addresses: DataFrame, at_most: float = math.inf, by_tile: bool = False
    ) -> DataFrame:
        """Add ``hood_gid``, ``building_gid`` and ``refusal``, the first validation rule that an address fails.

        ``at_most`` is the number of addresses, if known. ``by_tile`` improves performance inside
        ``allow_copartitioned_joins``.
        """
        summarize = (
            self._shapes.summarize_by_tile
            if by_tile
            else partial(self._shapes.summarize, at_most=at_most)
        )
        joined_df = summarize(
            addresses,
            hood_gid="min(shape_gid) FILTER (WHERE role = 'hood')",
            building_gid="min(shape_gid) FILTER (WHERE role = 'house')",
            vetoed="bool_or(role = 'veto')",
        )
        rejection_reason = (
            F.when(F.isnull("geom"), "no_point")
            .when(F.isnull("hood_gid") & self._clips, "outside")
            .when(has_zero_house_number("address"), "unnumbered")
            .when(F.col("vetoed"), "non_residential")
            .when(F.isnull("building_gid"), "no_building")
        )
        return joined_df.withColumn("refusal", rejection_reason).drop("vetoed")


def clean_addresses(
    addresses: DataFrame,
    neighborhoods: DataFrame | None,
    landuse: DataFrame,
    buildings: DataFrame,
    settings: CitySettings,
    scope: Sequence[str] = (),
    stacked: Callable[[], Stacks] | None = None,
) -> list[DataFrame]:
    """Return the addresses that pass the residential filter and the building overlap report, both materialized.

    Addresses are snapped to their building's centroid, deduplicated by point and stripped of unit numbers. With a
    ``snap_tolerance``, an address rejected only for having no building is matched to the nearest one within that
    distance. Buildings are indexed once for all steps. Pass ``stacked`` to supply ``Stacks`` shared with later steps.
    """
    spark = addresses.sparkSession
    columns = [*scope, "gid", "address", "geom"]
    address_filter, stacks = run_concurrently(
        spark,
        lambda: ResidentialAddressFilter(
            neighborhoods, landuse, None, settings.residential_classes, scope
        ),
        stacked or partial(Stacks, buildings, scope),
    )

    def clean() -> DataFrame:
        validated_df = address_filter.with_footprints(stacks.footprints).judge(
            addresses.select(*columns), by_tile=True
        )
        recovered_dfs = []
        if settings.snap_tolerance:
            validated_df = materialize(validated_df)
            distances = BuildingDistances(
                stacks.footprints, settings.crs, settings.snap_tolerance, scope
            )
            recovered_dfs.append(
                distances.nearest_building(
                    validated_df.where("refusal = 'no_building'").select(*columns)
                )
            )
        residential_df = union_all(
            [validated_df.where("refusal IS NULL"), *recovered_dfs]
        ).select(*columns, "building_gid")
        deduped_df = deduplicate_by_centroid(residential_df, buildings, scope)
        return materialize(
            deduped_df.withColumn("address", settings.names.strip_unit("address"))
        )

    with allow_copartitioned_joins(spark):
        return run_concurrently(
            spark, clean, lambda: materialize(stacks.overlap_report())
        )


def _building_centroids(buildings: DataFrame, scope: Sequence[str]) -> DataFrame:
    return compute_polygon_measures(buildings, [*scope, "gid"]).selectExpr(
        *scope, "gid AS building_gid", "centroid"
    )
