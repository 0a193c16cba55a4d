"""Jobs that load and clean addresses, either one rule at a time or as a full pipeline.

All except :func:`reproject_addresses` publish a new ``addresses`` table. Results give points as ``x`` and ``y``.
When run in place, deleting an address cascades to its pairs and unlinks its screenshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import XY
from curbsight.functions.names import NormalizationRules, has_zero_house_number
from curbsight.functions.projection import TransverseMercator, local_projection
from curbsight.operators.cleaning import (
    BuildingDistances,
    clean_addresses,
    snap_to_centroid,
    with_address_text,
    with_building,
)
from curbsight.operators.frames import union_all
from curbsight.operators.keys import assign_ids
from curbsight.operators.layers import (
    deduplicate_geometries,
    deduplicate_points,
    with_lon_lat,
    with_projected_xy,
)
from curbsight.operators.polygon_grid import FOOTPRINT_CELL_SIZE, PolygonGrid
from curbsight.operators.sightlines import footprint_grid
from curbsight.operators.spatial_join import spatial_join
from curbsight.operators.upsert import upsert_addresses
from curbsight.operators.zones import clip_to_neighborhoods, is_non_residential
from curbsight.schemas import conform_to_schema, require_columns
from curbsight.settings import (
    ADDRESS_COLUMNS,
    LOCAL_CRS,
    RESIDENTIAL_CLASSES,
    CitySettings,
)
from curbsight.sources.changes import Tables
from curbsight.sources.linked import publish_linked
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, input_token, read_table, read_tables

_FLAT_COLUMNS = ("gid", "address", "geom.x", "geom.y")


def load_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = ADDRESS_COLUMNS,
) -> DataFrame:
    """Load the raw points that lie in a neighborhood, building their address text and assigning surrogate keys.

    ``columns`` names the raw house number, street name and street type columns. Addresses with house number 0
    are dropped. Returns the loaded addresses with their ``raw_gid``; new gids are assigned in that order.
    """
    raw = with_address_text(TableFolder(spark, data_dir).read("addresses_raw"), columns)
    valid_addresses = conform_to_schema(raw, "addresses").where(
        ~has_zero_house_number("address")
    )
    clipped = clip_to_neighborhoods(
        valid_addresses, read_table(spark, data_dir, "neighborhoods")
    )
    out_store = TableFolder(spark, out_dir)
    loaded = assign_ids(
        clipped.withColumnRenamed("gid", "raw_gid"),
        ["raw_gid"],
        start=out_store.highest_key("addresses") + 1,
    )
    publish_linked(
        out_store,
        {"addresses": conform_to_schema(loaded, "addresses")},
        renumbered=["addresses"],
    )
    return loaded.select("raw_gid", *_FLAT_COLUMNS)


def drop_non_residential(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: Sequence[str] = RESIDENTIAL_CLASSES,
) -> DataFrame:
    """Delete addresses on non-residential land and return the rest.

    An address is deleted if it intersects any polygon whose class is not ``allowed``, even where an
    allowed polygon overlaps it. Polygons with a null class are ignored.
    """
    addresses, landuse = read_tables(spark, data_dir, "addresses", "landuse_raw")
    residential = spatial_join(
        addresses, landuse.where(is_non_residential(allowed)), "anti"
    )
    return (
        publish_linked(TableFolder(spark, out_dir), {"addresses": residential})
        .read("addresses")
        .select(*_FLAT_COLUMNS)
    )


def drop_non_residential_by_footprint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: Sequence[str] = RESIDENTIAL_CLASSES,
) -> DataFrame:
    """Delete addresses based on the use class of building footprints, for cities without a land-use layer.

    Returns every address with a ``removed`` flag and, if removed, the lowest-gid building that caused it.
    """
    addresses, buildings = read_tables(spark, data_dir, "addresses", "buildings")
    non_residential = require_columns(buildings, "buildings", ["use_class"]).where(
        is_non_residential(allowed)
    )
    footprints = PolygonGrid(
        deduplicate_geometries(non_residential, "building_gid", ["use_class"]),
        FOOTPRINT_CELL_SIZE,
    )
    flagged = materialize(
        footprints.summarize(addresses, veto="min(struct(building_gid, use_class))")
    )
    publish_linked(
        TableFolder(spark, out_dir),
        {"addresses": flagged.where("veto IS NULL").drop("veto")},
    )
    return flagged.selectExpr("gid", "veto IS NOT NULL AS removed", "veto.*")


def drop_without_building(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete addresses that intersect no footprint, such as those of demolished houses, and return the rest."""
    addresses, buildings = read_tables(spark, data_dir, "addresses", "buildings")
    matched = spatial_join(addresses, buildings, "semi", FOOTPRINT_CELL_SIZE)
    return (
        publish_linked(TableFolder(spark, out_dir), {"addresses": matched})
        .read("addresses")
        .select(*_FLAT_COLUMNS)
    )


def snap_to_building_centroid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snap each address to the centroid of its building, since footprints are the more accurate layer.

    Returns every address with ``building_gid``, the lowest gid among the buildings it intersects.
    Addresses without a building keep their location.
    """
    addresses, buildings = read_tables(spark, data_dir, "addresses", "buildings")
    snapped = materialize(
        snap_to_centroid(with_building(addresses, footprint_grid(buildings)), buildings)
    )
    TableFolder(spark, out_dir).publish(
        {"addresses": snapped.select(*addresses.columns)}
    )
    return snapped.select("gid", "address", "building_gid", "geom.x", "geom.y")


def snap_with_tolerance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = 10.0,
    crs: int = LOCAL_CRS,
) -> DataFrame:
    """Snap each address to the nearest building within ``tolerance``, and delete unmatched ones as demolished.

    Returns the remaining addresses at their building's centroid, and whether they were ``touching`` the building.
    """
    addresses, buildings = read_tables(spark, data_dir, "addresses", "buildings")
    matched = BuildingDistances(buildings, crs, tolerance).nearest_building(addresses)
    snapped = materialize(snap_to_centroid(matched, buildings))
    publish_linked(
        TableFolder(spark, out_dir), {"addresses": snapped.select(*addresses.columns)}
    )
    return snapped.select(
        "gid", "address", "building_gid", "touching", "geom.x", "geom.y"
    )


def dedupe_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate addresses by location, keeping the highest gid, so that a multi-unit building is photographed once.

    Returns the remaining addresses, each with the number of rows ``merged`` into it.
    """
    deduplicated = materialize(
        deduplicate_points(read_table(spark, data_dir, "addresses"))
    )
    publish_linked(
        TableFolder(spark, out_dir), {"addresses": deduplicated.drop("merged")}
    )
    return deduplicated.select(*_FLAT_COLUMNS, "merged")


def normalize_match_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: NormalizationRules = NormalizationRules(),
) -> DataFrame:
    """Add normalized names, without units or compass prefixes, to addresses and streets so that they can be joined.

    Publishes both tables and returns the new columns of both. ``clean_name`` is for display and
    ``match_name`` is the join key. ``needs_review`` flags addresses that may still end in a unit.
    """
    addresses, streets = read_tables(spark, data_dir, "addresses", "streets")
    clean_address = names.strip_unit("address")
    clean_street = names.strip_compass("street_name")
    new_columns = ("clean_name", "match_name", "needs_review")
    tables = {
        "addresses": addresses.withColumns(
            dict(
                zip(
                    new_columns,
                    (
                        clean_address,
                        names.match_name("address"),
                        names.is_doubtful(clean_address),
                    ),
                )
            )
        ),
        "streets": streets.withColumns(
            dict(zip(new_columns, (clean_street, clean_street, F.lit(False))))
        ),
    }
    published = TableFolder(spark, out_dir).publish(tables)
    return union_all(
        published.read(name).selectExpr(f"'{name}' AS layer", "gid", *new_columns)
        for name in tables
    )


def clean_city_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CitySettings = CitySettings(),
) -> DataFrame:
    """Clean the raw layers into one residential address per building, located at its centroid.

    A raw point must lie in a neighborhood, have a house number, not be on non-residential land, and
    intersect a building. Points are deduplicated by centroid, keeping the highest gid and stripping its unit.

    Also publishes the report of overlapping buildings and the streets without compass prefixes.
    Returns the cleaned addresses, keyed by their raw gids, with their buildings.
    """
    raw, neighborhoods, landuse, buildings, streets = read_tables(
        spark,
        data_dir,
        "addresses_raw",
        "neighborhoods",
        "landuse_raw",
        "buildings",
        "streets",
    )
    cleaned, overlaps = clean_addresses(
        with_address_text(raw), neighborhoods, landuse, buildings, settings
    )
    tables = {
        "addresses": conform_to_schema(cleaned, "addresses"),
        "streets": streets.withColumn(
            "street_name", settings.names.strip_compass("street_name")
        ),
        "overlapping_buildings": overlaps,
    }
    publish_linked(TableFolder(spark, out_dir), tables, renumbered=["addresses"])
    return cleaned.select("gid", "address", "building_gid", "geom.x", "geom.y")


def merge_address_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    match_distance: float = 150.0,
) -> DataFrame:
    """Upsert a new delivery into the existing addresses, preserving their gids although the two share no key.

    An existing address takes the location of the latest record with the same text within ``match_distance``.
    Unmatched records are inserted, and those with a null geometry are quarantined. Returns every resulting address
    with its ``action`` and source record. Idempotent: a merge already applied to ``out_dir`` is skipped.
    """
    existing, raw = read_tables(spark, data_dir, "addresses", "addresses_raw")
    out_store = TableFolder(spark, out_dir)

    def build_merged_tables() -> Tables:
        incoming = with_address_text(raw.where("geom IS NOT NULL"))
        merged = materialize(
            upsert_addresses(
                existing,
                incoming,
                crs,
                match_distance,
                out_store.highest_key("addresses"),
            )
        )
        return {
            "addresses": conform_to_schema(merged, "addresses"),
            "address_merge_record": merged,
            "addresses_quarantine": raw.where("geom IS NULL").withColumn(
                "reason", F.lit("no_point")
            ),
        }

    # When run in place, the existing table is this job's own output, so it is excluded from the idempotency token.
    token = input_token(
        [raw] if out_store.is_at(data_dir) else [raw, existing], crs, match_distance
    )
    merge_log = out_store.run_stage("merge_delivery", token, build_merged_tables).read(
        "address_merge_record"
    )
    return merge_log.select(
        "action", "source_gid", "gid", "raw_gid", "address", "geom.x", "geom.y"
    )


def reproject_addresses(
    spark: SparkSession,
    data_dir: str,
    systems: Sequence[int] = (3734, 2270, 3747),
    zone_width: float = 4.0,
) -> DataFrame:
    """Project each address into several local coordinate systems, as ``x_<srid>`` and ``y_<srid>``.

    Transverse Mercator coordinates are null more than ``zone_width`` degrees from the central meridian.
    ``back_x`` and ``back_y`` are the inverse projection of the first system's coordinates, as a round-trip check.
    """
    projections = {srid: local_projection(srid) for srid in systems}
    coord_cols = {srid: XY(f"x_{srid}", f"y_{srid}") for srid in systems}
    points = read_table(spark, data_dir, "addresses").select("gid", "geom")
    for srid, projection in projections.items():
        points = with_projected_xy(points, projection, coord_cols[srid])
        if isinstance(projection, TransverseMercator):
            in_zone = F.abs(F.col("geom.x") - projection.origin_lon) <= zone_width
            points = points.withColumns(
                {axis: F.when(in_zone, F.col(axis)) for axis in coord_cols[srid]}
            )
    return with_lon_lat(
        points, systems[0], XY.named("back"), coord_cols[systems[0]]
    ).drop("geom")
